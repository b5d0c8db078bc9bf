"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or create_local_fallback_dir(sc.master))
    return sc.getCheckpointDir()


def create_local_fallback_dir(master: str) -> str:
    """Create a temporary fallback checkpoint directory, removed at exit. Local mode only."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="farelex-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is slower to write but faster to read repeatedly.

    The optimizer also gets the table's actual size, whereas a plain checkpoint inherits its plan's
    size estimate. In iterative self-joins that estimate is squared on every iteration, until
    query planning takes longer than execution.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Read plain UTF-8 text as lines, from files or from a table of uploaded files.

All readers treat CRLF, LF and CR as line endings and strip a file's leading byte order mark.

Directories are read recursively. Following Spark's convention, files and directories whose names
start with ``_`` or ``.``, such as ``_SUCCESS``, are treated as metadata and skipped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, posexplode

from farelex.functions.text import lines_of
from farelex.operators.checkpoints import checkpoint
from farelex.operators.lookup import Lookup


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files in a directory, into a single ``line`` column."""
    return spark.read.text(str(path), recursiveFileLookup=True).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``file``, ``line_no`` (1-based) and ``line`` columns.

    Large files are read in parallel blocks. Lines are numbered within each block and offset by the
    line count of the preceding blocks, which avoids shuffling the text.
    """
    lines = checkpoint(
        spark.read.text(str(path), recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        F.max("id").alias("last"), count("*").alias("n")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file").orderBy("block"))
    offsets = blocks.select(
        "file", "block", (last_line_no - col("last")).alias("shift")
    )
    with_offsets = Lookup(offsets, ["file", "block"]).attach(lines)
    return with_offsets.select(
        "file", (col("id") + col("shift")).alias("line_no"), "line"
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep one row per ``upload_id``, dropping duplicate deliveries."""
    return uploads.dropDuplicates(["upload_id"])


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``raw_text`` into one row per ``line``, with a 1-based ``line_no``."""
    other_cols = [name for name in files.columns if name != "raw_text"]
    lines = files.select(
        *other_cols, posexplode(lines_of("raw_text")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no").cast("long") + 1)

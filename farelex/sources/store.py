"""Versioned Parquet table store with atomic multi-table commits.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails
mid-write loses data, and two tables cannot be updated atomically. Here every write goes to a new
directory, a *run*, and a version manifest, written last, lists the active runs::

    STORE/trips/write=w1f0c.../file_month=3/part-*.parquet
    STORE/_versions/00000002.json

Keyed tables are merge-on-read: an update adds a run that contains only the changed keys and
supersedes their rows in older runs. Files are never deleted. Concurrent writers are not supported.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from farelex.operators.frames import create_empty_df, union_all
from farelex.operators.lookup import Lookup
from farelex.sources.folders import Folder

# A run is compacted with all newer runs once their total size reaches this multiple of its size.
MERGE_RATIO = 3

PartitionValues = Collection[int | str]
Run = dict[str, Any]

_UNPARTITIONED = ""
_STAMP, _TOMBSTONE = "_stamp", "_tombstone"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table: its name, layout and update granularity.

    Rows are replaced either by partition, a value of the non-null integer column ``split_by``, or
    by ``key``, which need not be unique. Files are sorted by the key and then by ``sort_by``, so
    selective lookups can skip most files. A table with a ``schema`` reads as empty until written.
    """

    name: str
    split_by: str | None = None
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    schema: str | None = None


class TableStore:
    """The latest snapshot of the tables under a root path, along with job progress metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._state = {"version": 0, "stamp": 0, "tables": {}, "notes": {}}
        if latest_version := self._latest_version():
            self._state = json.loads(
                self.folder.read_text(_get_version_path(latest_version))
            )
        self._updating = False

    @property
    def notes(self) -> dict[str, Any]:
        """JSON metadata committed with the tables, such as which inputs have been processed."""
        return self._state["notes"]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._state["tables"]

    def paths(self, table: Table, parts: PartitionValues | None = None) -> list[str]:
        """Return the Parquet directories of the active runs of a table or the given partitions."""
        return [self.folder.child(run["folder"]) for run in self._runs(table, parts)]

    def read(self, table: Table, parts: PartitionValues | None = None) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given partitions."""
        return _filter_live_rows(table, self._newest(table, self._runs(table, parts)))

    def look_up(self, table: Table, keys: Lookup) -> DataFrame:
        """Read the current rows of a keyed table whose leading key columns match ``keys``."""
        return _filter_live_rows(table, self._newest(table, self._runs(table), keys))

    @contextmanager
    def update(self) -> Iterator[None]:
        """Commit the block's writes and ``notes`` as one version, or roll back on failure."""
        previous_state = copy.deepcopy(self._state)
        self._updating = True
        try:
            yield
            self._state["version"] += 1
            self.folder.create_text(
                _get_version_path(self._state["version"]), json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._updating = False

    def replace(
        self, table: Table, df: DataFrame, parts: PartitionValues | None = None
    ) -> None:
        """Overwrite the table or the given partitions with ``df``. Must run inside ``update``."""
        if not self._updating:
            raise RuntimeError("Tables change only inside `with store.update():`")
        if table.key:
            self._state["stamp"] += 1
            meta_columns = {
                _STAMP: lit(self._state["stamp"]).cast("long"),
                _TOMBSTONE: lit(False),
            }
            df = df.withColumns(
                {name: meta_columns[name] for name in meta_columns.keys() - df.columns}
            )
        schema, retained = df.schema, {}
        if parts is not None and self.has(table):
            replaced = set(map(str, parts))
            retained = {
                partition: runs
                for partition, runs in self._parts(table).items()
                if partition not in replaced
            }
            schema = _merge_schemas(self._schema(table), schema)
        self._state["tables"][table.name] = {
            "schema": schema.jsonValue(),
            "parts": retained,
        }
        self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append a run to the table, compacting if needed. Must run inside ``update``.

        Compaction is size-tiered, so both the number of runs and write amplification grow
        logarithmically with table size.
        """
        self.replace(table, df, parts=())
        for runs in self._parts(table).values():
            sizes = [run["bytes"] for run in runs]
            candidates = [
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= MERGE_RATIO * size
            ]
            if candidates:
                merged = self._newest(table, runs[candidates[0] :])
                del runs[candidates[0] :]
                drop_tombstones = table.key and not runs
                self._write(
                    table,
                    merged.filter(~col(_TOMBSTONE)) if drop_tombstones else merged,
                )

    def upsert(
        self, table: Table, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for the keys in ``df`` or ``cleared`` with the rows of ``df``."""
        if cleared is not None:
            tombstones = cleared.select(*table.key, lit(True).alias(_TOMBSTONE))
            df = union_all([df.withColumn(_TOMBSTONE, lit(False)), tombstones])
        self.append(table, df)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an entire table in its own transaction and return the stored rows."""
        with self.update():
            self.replace(table, df)
        return self.read(table)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by earlier or failed writes, for a retention job."""
        unused = []
        for name in self._state["tables"]:
            used = {run["folder"].split("/")[1] for run in self._runs(Table(name))}
            unused += [
                f"{name}/{write_dir}"
                for write_dir in self.folder.names(name)
                if write_dir not in used
            ]
        return sorted(map(self.folder.child, unused))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_get_version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _parts(self, table: Table) -> dict[str, list[Run]]:
        if not self.has(table) and table.schema is None:
            raise FileNotFoundError(f"{self.folder.path} holds no table {table.name}")
        return self._state["tables"].get(table.name, {}).get("parts", {})

    def _runs(self, table: Table, parts: PartitionValues | None = None) -> list[Run]:
        runs_by_partition = self._parts(table)
        partitions = runs_by_partition if parts is None else map(str, parts)
        return [
            run
            for partition in partitions
            for run in runs_by_partition.get(partition, [])
        ]

    def _schema(self, table: Table) -> StructType:
        if not self.has(table):
            return StructType.fromDDL(table.schema)
        return StructType.fromJson(self._state["tables"][table.name]["schema"])

    def _scan(self, table: Table, runs: list[Run], keys: Lookup | None) -> DataFrame:
        schema = self._schema(table)
        if not runs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.child(table.name)
        )
        df = reader.parquet(*(self.folder.child(run["folder"]) for run in runs))
        filtered = df if keys is None else keys.select_from(df)
        return filtered.select(*(f"`{name}`" for name in schema.names))

    def _newest(
        self, table: Table, runs: list[Run], keys: Lookup | None = None
    ) -> DataFrame:
        """Return rows not superseded by a newer run. The large base run supersedes nothing."""
        df = self._scan(table, runs, keys)
        if not table.key or len(runs) < 2:
            return df
        updates_by_key = self._scan(table, runs[1:], keys).groupBy(*table.key)
        latest_stamps = Lookup(
            updates_by_key.agg(F.max(_STAMP).alias("_latest")),
            table.key,
            match_nulls=True,
        )
        is_latest = col(_STAMP) == coalesce("_latest", _STAMP)
        return latest_stamps.attach(df, "left").filter(is_latest).select(*df.columns)

    def _write(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` to a new directory and register a run for each partition written."""
        write_dir = f"{table.name}/write=w{uuid.uuid4().hex}"
        sort_columns = table.key + table.sort_by
        sorted_df = df.orderBy(*sort_columns) if sort_columns else df
        sorted_df.write.parquet(
            self.folder.child(write_dir), partitionBy=table.split_by
        )
        partition_dirs = {_UNPARTITIONED: write_dir}
        if table.split_by:
            prefix = f"{table.split_by}="
            names = (
                name for name in self.folder.names(write_dir) if name.startswith(prefix)
            )
            partition_dirs = {
                name.removeprefix(prefix): f"{write_dir}/{name}" for name in names
            }
        for partition, name in partition_dirs.items():
            run = {"folder": name, "bytes": self.folder.size(name)}
            self._parts(table).setdefault(partition, []).append(run)


def _get_version_path(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _filter_live_rows(table: Table, df: DataFrame) -> DataFrame:
    if table.key and _TOMBSTONE in df.columns:
        return df.filter(~col(_TOMBSTONE)).drop(_STAMP, _TOMBSTONE)
    return df


def _merge_schemas(existing: StructType, new: StructType) -> StructType:
    """Append new columns to the existing schema. Columns missing from a file are read as null."""
    for field in new:
        if (
            field.name in existing.names
            and field.simpleString() != existing[field.name].simpleString()
        ):
            raise TypeError(
                f"The column {field.simpleString()} is saved with another type"
            )
    return StructType(
        [*existing, *(field for field in new if field.name not in existing.names)]
    )

"""Upsert helpers for keyed tables. Only the changed keys are looked up and written."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelex.operators.checkpoints import checkpoint
from farelex.operators.lookup import Lookup
from farelex.sources.store import Table, TableStore

Conversion = Callable[[DataFrame], DataFrame]


def union_with_existing(
    store: TableStore,
    table: Table,
    changes: DataFrame,
    convert: Conversion = lambda df: df,
) -> DataFrame:
    """Union ``changes`` with existing rows for the same keys; ``convert`` aligns their schema."""
    if not store.has(table):
        return changes
    changes = checkpoint(changes)
    changed_keys = Lookup(
        changes.select(*table.key).distinct(), table.key, match_nulls=True
    )
    return changes.unionByName(convert(store.look_up(table, changed_keys)))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums).select(*df.columns)


def upsert_totals(
    store: TableStore, table: Table, changes: DataFrame, keep: Column | None = None
) -> None:
    """Add ``changes`` to the stored totals by key, deleting keys whose new totals fail ``keep``."""
    totals = sum_by_key(union_with_existing(store, table, changes), table.key)
    if keep is None:
        store.upsert(table, totals)
    else:
        totals = checkpoint(totals)
        store.upsert(table, totals.filter(keep), cleared=totals.filter(~keep))

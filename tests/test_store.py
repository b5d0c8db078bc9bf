"""Tests for the table store: overwrites, upserts, compaction and rollback on failure."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from farelex.operators.lookup import Lookup
from farelex.sources.folders import Folder
from farelex.sources.store import Table, TableStore
from farelex.sources.upserts import upsert_totals
from tests.builders import collect_multiset, make_df, count_rows_on_disk

MONTHS_TABLE = Table("months", split_by="month")
COUNTS_TABLE = Table("counts", key=("key",))


def reopen_store(store):
    return TableStore(store.spark, store.folder.path)


def make_months_df(spark, *data):
    return make_df(spark, "month int, name string", data)


def test_republishing_replaces_rows_without_deleting_files(spark, store):
    first_version = store.publish(
        MONTHS_TABLE, make_months_df(spark, (1, "a"), (2, "b"))
    )
    store.publish(MONTHS_TABLE, make_months_df(spark, (2, "c")))
    assert collect_multiset(reopen_store(store).read(MONTHS_TABLE)) == Counter(
        [(2, "c")]
    )
    assert collect_multiset(first_version) == Counter([(1, "a"), (2, "b")])
    (superseded,) = store.superseded_folders()
    assert all(superseded in file for file in first_version.inputFiles())


def test_replace_overwrites_or_clears_only_specified_partitions(spark, store):
    store.publish(MONTHS_TABLE, make_months_df(spark, (1, "a"), (2, "b"), (3, "c")))
    original_files = store.read(MONTHS_TABLE, [1]).inputFiles()
    with store.update():
        store.replace(MONTHS_TABLE, make_months_df(spark, (2, "new")), parts=[2, 3])
    assert collect_multiset(store.read(MONTHS_TABLE)) == Counter([(1, "a"), (2, "new")])
    assert store.read(MONTHS_TABLE, [1]).inputFiles() == original_files


def test_append_allows_new_or_missing_columns_but_rejects_type_changes(spark, store):
    store.publish(MONTHS_TABLE, make_months_df(spark, (1, "a")))
    with store.update():
        store.append(MONTHS_TABLE, make_df(spark, "fee double, month int", [(1.5, 1)]))
    assert collect_multiset(store.read(MONTHS_TABLE)) == Counter(
        [(1, "a", None), (1, None, 1.5)]
    )
    with pytest.raises(TypeError, match="name"), store.update():
        store.append(MONTHS_TABLE, make_df(spark, "month int, name int", [(1, 1)]))


def test_failed_update_rolls_back(spark, store):
    store.publish(MONTHS_TABLE, make_months_df(spark, (1, "a")))
    with pytest.raises(KeyboardInterrupt), store.update():
        store.replace(MONTHS_TABLE, make_months_df(spark, (1, "lost")))
        store.replace(Table("other"), make_months_df(spark, (1, "lost")))
        store.notes["done"] = True
        raise KeyboardInterrupt
    for reader in (store, reopen_store(store)):
        assert collect_multiset(reader.read(MONTHS_TABLE)) == Counter([(1, "a")])
        assert not reader.has(Table("other")) and reader.notes == {}


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = reopen_store(store)
    store.publish(MONTHS_TABLE, make_months_df(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.publish(MONTHS_TABLE, make_months_df(spark, (1, "second")))
    assert collect_multiset(reopen_store(store).read(MONTHS_TABLE)) == Counter(
        [(1, "first")]
    )


def test_reading_missing_table_or_writing_outside_update_raises(spark, store):
    with pytest.raises(FileNotFoundError, match="months"):
        store.read(MONTHS_TABLE)
    with pytest.raises(RuntimeError, match="update"):
        store.replace(MONTHS_TABLE, make_months_df(spark))


def test_publish_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = Path(tmp_path, "notes.txt")
    unrelated_file.write_text("mine")
    for _ in range(2):
        TableStore(spark, str(tmp_path)).publish(
            MONTHS_TABLE, make_months_df(spark, (1, "a"))
        )
    assert unrelated_file.read_text() == "mine"


def add(store, deltas):
    batch = make_df(store.spark, "key int, n long", deltas)
    with store.update():
        upsert_totals(store, COUNTS_TABLE, batch, keep=col("n") > 0)


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_upsert_totals_writes_only_changed_keys(store, size):
    add(store, [(key, 1) for key in [None, *range(size)]])
    count_before = count_rows_on_disk(store.folder.path)
    add(store, [(None, 4), (7, -1), (size, 2)])
    expected = {key: 1 for key in range(size) if key != 7} | {None: 5, size: 2}
    assert collect_multiset(store.read(COUNTS_TABLE)) == Counter(expected.items())
    assert count_rows_on_disk(store.folder.path) - count_before == 3


@pytest.mark.usefixtures("as_if_large")
def test_minor_compaction_preserves_deletes_without_rewriting_base(store):
    rng = random.Random(0)
    expected = Counter(range(50_000))
    add(store, expected.items())
    (base_path,) = store.paths(COUNTS_TABLE)
    for _ in range(6):
        deltas = {key: rng.choice([-1, -1, 1]) for key in rng.sample(range(12), 4)}
        add(store, deltas.items())
        expected += deltas
    assert collect_multiset(store.read(COUNTS_TABLE)) == Counter(expected.items())
    assert (
        store.paths(COUNTS_TABLE)[0] == base_path
        and len(store.paths(COUNTS_TABLE)) <= 4
    )


@pytest.mark.parametrize("pushed_values", [1, 10])
def test_upsert_replaces_all_rows_for_key_in_reads_and_lookups(
    store, monkeypatch, pushed_values
):
    monkeypatch.setattr("farelex.operators.lookup.PUSHED_VALUES", pushed_values)
    spark = store.spark
    table = Table("names", key=("month",), sort_by=("name",))
    store.publish(
        table,
        make_months_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")),
    )
    with store.update():
        store.upsert(
            table,
            make_months_df(spark, (1, "new")),
            cleared=make_months_df(spark, (1, ""), (2, "")),
        )
    assert collect_multiset(store.read(table)) == Counter(
        [(1, "new"), (3, "d"), (None, "e")]
    )
    keys = Lookup(
        make_df(spark, "month long", zip([1, 2, 9, None])), ["month"], match_nulls=True
    )
    assert collect_multiset(store.look_up(table, keys)) == Counter(
        [(1, "new"), (None, "e")]
    )


@pytest.mark.parametrize("log", [Table("log"), MONTHS_TABLE])
def test_many_appends_are_compacted(spark, store, log):
    for name in "abcde":
        with store.update():
            store.append(log, make_months_df(spark, (1, name)))
    assert collect_multiset(store.read(log)) == Counter((1, name) for name in "abcde")
    assert len(store.paths(log)) <= 2


def test_finds_latest_version_without_directory_listing(store, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for i in range(40):
        with store.update():
            store.notes["last"] = i
        assert reopen_store(store).notes == {"last": i}


def test_replacing_the_only_partition_preserves_existing_columns(spark, store):
    store.publish(MONTHS_TABLE, make_months_df(spark, (1, "a")))
    with store.update():
        store.replace(
            MONTHS_TABLE, make_df(spark, "fee double, month int", [(1.5, 1)]), parts=[1]
        )
    assert collect_multiset(store.read(MONTHS_TABLE)) == Counter([(1, None, 1.5)])

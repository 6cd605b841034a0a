"""Tests that writes to stored tables are atomic."""

import random
from datetime import date

import pytest

from payloom.sources import tables
from payloom.sources.tables import KeyedTable, StoredTable
from tests.support import assert_rows_equal, make_df, stopping_at

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
ROWS = [(FIRST, 1), (SECOND, 2), (None, 3)]
SCHEMA = "day date, value long"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="day")
    table.append(make_df(spark, ROWS, SCHEMA), step=1)
    return table


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    snapshot_df = table.read()
    untouched_files = table.read([FIRST]).inputFiles()
    table.replace(make_df(spark, [(None, 4)], SCHEMA), [SECOND, None])

    reopened = StoredTable(spark, table.path)
    assert_rows_equal(reopened.read(), [(FIRST, 1), (None, 4)])
    assert reopened.read([FIRST]).inputFiles() == untouched_files
    assert_rows_equal(snapshot_df, ROWS)


def test_failed_commit_preserves_rows_and_progress(spark, table):
    with stopping_at("versions"):
        table.replace(make_df(spark, [(FIRST, 9)], SCHEMA), step=2)
    reopened = StoredTable(spark, table.path)
    assert_rows_equal(reopened.read(), ROWS)
    assert reopened.progress == {"step": 1}


def test_conflicting_concurrent_write_is_rejected(spark, table):
    StoredTable(spark, table.path).append(make_df(spark, [(FIRST, 8)], SCHEMA))
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, [(FIRST, 9)], SCHEMA))
    assert_rows_equal(StoredTable(spark, table.path).read(), [*ROWS, (FIRST, 8)])


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_WIDTH", 2)
    table = StoredTable(spark, str(tmp_path))
    for value in range(9):
        table.fold()
        table.append(make_df(spark, [(value,)], "value long"))

    earlier_df, last_append_df = table.split_at_last_append()
    assert len(table.folders) == 2
    assert_rows_equal(earlier_df, zip(range(8)))
    assert_rows_equal(last_append_df, [(8,)])


def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_WIDTH", 3)
    rng, expected = random.Random(0), {}
    for step in range(8):
        deleted_key, *upserted_keys = rng.sample([None, "", "a", "b", "c", "d"], 3)
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, step)
        table = KeyedTable(spark, str(tmp_path), ["key"])
        updates_df = make_df(
            spark, [(key, step) for key in upserted_keys], "key string, step long"
        )
        table.upsert(updates_df, remove=make_df(spark, [(deleted_key,)], "key string"))
        assert_rows_equal(table.read(), expected.items())

"""Tests for the table store: atomic multi-table commits, merges and compaction."""

from datetime import timedelta

import pytest

from tests.builders import table
from tests.compare import rows


def pairs(spark, *records):
    return table(spark, "id long, v string", records)


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.transaction() as txn:
        txn.replace("a", pairs(spark, (1, "old")))

    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace("a", pairs(spark, (1, "new")))
        txn.replace("b", pairs(spark, (1, "new")))
        raise ZeroDivisionError

    assert rows(store.read("a")) == [(1, "old")]
    with pytest.raises(KeyError, match="No table 'b'"):
        store.read("b")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.transaction() as txn:
        txn.replace("a", pairs(spark, (1, "old")))
    snapshot_df = store.read("a")

    with store.transaction() as txn:
        txn.replace("a", snapshot_df.selectExpr("id + 1 AS id", "v"))

    assert (rows(snapshot_df), rows(store.read("a"))) == ([(1, "old")], [(2, "old")])


def test_rejects_conflicting_concurrent_commit(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("a", pairs(spark, (1, "first")))
    second_txn.replace("a", pairs(spark, (1, "second")))

    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    first_txn.commit()
    store.reclaim(timedelta(0))
    with pytest.raises(FileExistsError):
        second_txn.commit()

    assert rows(store.read("a")) == [(1, "first")]


def test_merge_rewrites_only_affected_files(spark, store):
    with store.transaction() as txn:
        affected_files = txn.append(
            "a", pairs(spark, (1, "a"), (2, "b")).coalesce(1)
        ).inputFiles()
        unaffected_files = txn.append(
            "a", pairs(spark, (3, "c"), (4, "d")).coalesce(1)
        ).inputFiles()

    with store.transaction() as txn:
        source_df = pairs(spark, (2, "B"), (3, "c"), (9, "i"))
        changed_df = txn.merge(
            "a", source_df, ["id"], lambda m: m.where("NOT v <=> stored.v")
        )

    files = set(store.read("a").inputFiles())
    assert rows(changed_df) == [(2, "B", "updated"), (9, "i", "inserted")]
    assert rows(store.read("a")) == [(1, "a"), (2, "B"), (3, "c"), (4, "d"), (9, "i")]
    assert files.issuperset(unaffected_files) and files.isdisjoint(affected_files)
    assert store.snapshot().unused_files().count() == len(affected_files)


def test_append_new_skips_existing_keys_and_empty_batches_are_noops(spark, store):
    with store.transaction() as txn:
        txn.append_new("a", pairs(spark, (1, "a"), (1, "a")), ["id"])
        inserted_df = txn.append_new("a", pairs(spark, (1, "again"), (2, "b")), ["id"])
        txn.append_new("a", pairs(spark), ["id"])
        txn.merge("a", pairs(spark), ["id"])
        txn.absorb(
            "a",
            pairs(spark),
            ["id"],
            lambda existing_df, _: existing_df.limit(0),
            lambda df: df,
        )

    assert rows(inserted_df) == [(2, "b")]
    assert rows(store.read("a")) == [(1, "a"), (2, "b")]


@pytest.mark.usefixtures("large_scale_strategies")
def test_merge_at_both_ends_of_key_range_skips_middle_files(spark, store):
    with store.transaction() as txn:
        original_df = txn.replace(
            "a", spark.range(0, 4000, 1, 40).selectExpr("id", "'old' AS v")
        )
    upsert_keys = [*range(30), *range(3990, 4010)]

    with store.transaction() as txn:
        txn.merge(
            "a",
            table(spark, "id int, v string", [(key, "new") for key in upsert_keys]),
            ["id"],
        )

    assert rows(store.read("a")) == [
        (key, "new" if key in upsert_keys else "old") for key in range(4010)
    ]
    assert len(set(original_df.inputFiles()) - set(store.read("a").inputFiles())) == 2


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    for key in (3, 1, 2):
        with store.transaction() as txn:
            txn.merge("a", pairs(spark, (key, "v")), ["id"])

    store.compact("a", "id")

    assert [row.id for row in store.read("a").collect()] == [1, 2, 3]
    assert len(store.read("a").inputFiles()) == 1
    assert store.snapshot().unused_files().count() == 3

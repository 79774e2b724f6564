from pyspark.sql import functions as F

from shoalmesh.jobs.archive import merge_fields
from tests.compare import rows


def test_initial_merge_deduplicates_and_sorts_in_one_shuffle(store, fields, written):
    with store.transaction() as txn:
        changes = merge_fields(
            txn, fields.union(fields.withColumn("revision", F.lit(2)))
        )

    assert sum(plan.count("Exchange") for _, plan in written) == 1
    assert rows(changes.groupBy("revision", "outcome").count()) == [
        (2, "inserted", 12_000)
    ]

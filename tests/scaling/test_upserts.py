from pyspark.sql import functions as F

from tests.compare import rows


def test_upsert_shuffles_rewritten_rows_once(store, fields, written):
    updates = fields.where("node_id % 100 = 0").withColumn("revision", F.lit(2))
    for batch in (fields, updates):
        with store.transaction() as txn:
            txn.merge("wave_fields", batch, ["time_id", "node_id"])

    assert written[-1].plan.count("Exchange") == 1
    assert rows(store.read("wave_fields").groupBy("revision").count()) == [
        (1, 11_880),
        (2, 120),
    ]

from typing import NamedTuple

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shoalmesh.session import session_settings
from tests.compare import physical_plan


class CapturedWrite(NamedTuple):
    columns: list[str]
    plan: str


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Target 1,000 rows per task and disable auto-broadcast, which small test tables would trigger."""
    settings = {
        "spark.shoalmesh.taskRows": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written(monkeypatch) -> list[CapturedWrite]:
    """Capture the columns and physical plan of each DataFrame write, in order."""
    captured = []
    original_write = DataFrame.write.fget

    def capture_write(df: DataFrame):
        captured.append(CapturedWrite(df.columns, physical_plan(df, "simple")))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_write))
    return captured


@pytest.fixture
def fields(spark):
    """Return wave heights of 0, 1, 2 and 3 m at time steps 0 to 3 for each of 3,000 nodes."""
    return spark.range(12_000).selectExpr(
        "id div 4 AS node_id",
        "id % 4 AS time_id",
        "1 AS revision",
        "double(id % 4) AS hs",
        "5D tp",
    )


@pytest.fixture
def nodes(spark):
    """Return the 3,000 nodes of `fields` on a one-degree grid of 50 rows by 60 columns."""
    coordinate_exprs = "double(id % 60) AS lon", "double(id div 60) AS lat"
    return spark.range(3000).selectExpr("id AS node_id", *coordinate_exprs)


@pytest.fixture
def times(spark):
    """Return the four time steps of `fields`, 366 days apart and all in January."""
    return spark.range(4).selectExpr(
        "id time_id", "timestamp_seconds(id * 366 * 86400) time_utc"
    )

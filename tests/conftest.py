import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shoalmesh.session import build_session, session_settings
from shoalmesh.sources.store import TableStore
from tests.awkward_tables import write_edge_case_tables
from tests.compare import physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="a folder under TEST_DATA_DIR, or 'awkward', to run the query tests on; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("dataset", None) or ["sf0.001", "awkward"]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("given_tables") / request.param)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def large_scale_strategies(spark):
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    limits = {"spark.shoalmesh.broadcastRows": "20", "spark.shoalmesh.taskRows": "150"}
    with session_settings(spark, limits):
        yield


@pytest.fixture
def only_scalable_plans(monkeypatch):
    """Fail if any written or collected plan contains a cross join or a row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(df: DataFrame):
            plan = physical_plan(df, "simple")
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ], plan
            return action(df)

        return wrapper

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )

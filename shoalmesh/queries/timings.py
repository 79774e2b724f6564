"""Queries over benchmark timings of range counts."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.operators import timings
from shoalmesh.sources.inputs import read_input

_RUNS = "runs AS (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) AS us FROM query_timings)"


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and mean runtime per range, method and result size, standard ranges first."""
    return timings.summarize_runs(read_input(spark, data_dir, "query_timings"))


TIMING_SUMMARY_SQL = f"""
    WITH {_RUNS}
    SELECT range_name, method, n_nodes, round(median(us)) / 1000 AS median_ms,
           round(sum(us)::DOUBLE / count(us)) / 1000 AS avg_ms
    FROM runs GROUP BY ALL
"""


def timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three methods' median runtimes per range, with the bbox-to-tabular ratio."""
    return timings.compare_methods(read_input(spark, data_dir, "query_timings"))


TIMING_COMPARISON_SQL = f"""
    WITH {_RUNS},
    t AS (SELECT range_name, n_nodes, median(us) AS us FROM runs WHERE method = 'tabular'
          GROUP BY ALL),
    b AS (SELECT range_name, median(us) AS us FROM runs WHERE method = 'bbox' GROUP BY ALL),
    i AS (SELECT range_name, median(us) AS us FROM runs WHERE method = 'intersects' GROUP BY ALL)
    SELECT range_name, n_nodes, round(t.us) / 1000 AS tabular_ms, round(b.us) / 1000 AS bbox_ms,
           round(i.us) / 1000 AS intersects_ms,
           round(100 * b.us / nullif(t.us, 0)) / 100 AS bbox_vs_tabular_x
    FROM t JOIN b USING (range_name) JOIN i USING (range_name)
"""


def fit_query_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each method's fixed cost and cost per node, to choose a method by result size."""
    return timings.fit_cost_model(read_input(spark, data_dir, "query_timings"))


FIT_QUERY_COST_SQL = f"""
    WITH {_RUNS},
    usable AS (
        SELECT method, n_nodes, us / 1000 AS ms FROM runs WHERE us >= 0 AND n_nodes IS NOT NULL),
    lines AS (
        SELECT method, regr_intercept(ms, n_nodes) AS intercept_ms,
               regr_slope(ms, n_nodes) AS ms_per_node
        FROM usable GROUP BY ALL HAVING count(DISTINCT n_nodes) > 1)
    SELECT method, count(*) AS n_runs, intercept_ms, ms_per_node,
           sqrt(avg(pow(ms - intercept_ms - ms_per_node * n_nodes, 2))) AS rmse_ms
    FROM usable LEFT JOIN lines USING (method) WHERE method IS NOT NULL GROUP BY ALL
"""

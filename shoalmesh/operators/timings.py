"""Reports on range query benchmark runs.

Durations are handled as integer microseconds, so medians, means and ratios are rounded from their
exact values. Duplicate rows are all counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.instants import elapsed_micros, elapsed_ms
from shoalmesh.functions.numeric import label_rank, rounded_ratio
from shoalmesh.operators.ranges import METHODS
from shoalmesh.plans.joins import lookup_join
from shoalmesh.plans.ordering import compute_exact_percentiles
from shoalmesh.plans.scratch import materialize
from shoalmesh.regions import STANDARD_RANGES

_GROUP_KEY = ["range_name", "method", "n_nodes"]


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return median and mean milliseconds per range, method and result size, standard ranges first."""
    mean_aggs = {
        "total": F.sum(F.col("micros").cast("decimal(28,0)")),
        "n": F.count("micros"),
    }
    return (
        _compute_doubled_medians(runs, _GROUP_KEY, mean_aggs)
        .select(
            *_GROUP_KEY,
            _median_ms("doubled_median").alias("median_ms"),
            rounded_ratio(F.col("total"), F.col("n") * 1000, 3).alias("avg_ms"),
        )
        .orderBy(_range_order(), label_rank("method", METHODS), *_GROUP_KEY)
    )


def compare_methods(runs: DataFrame) -> DataFrame:
    """Pivot median durations by method, for ranges that were run with all three methods.

    Each range has one row per result size recorded for the tabular method.
    """
    size_if_tabular = F.when(F.col("method") == "tabular", F.col("n_nodes"))
    comparable_runs = runs.where(
        F.isnotnull("range_name") & F.col("method").isin(*METHODS)
    )
    medians = materialize(
        _compute_doubled_medians(
            comparable_runs.withColumn("n_nodes", size_if_tabular), _GROUP_KEY
        )
    )
    tabular, bbox, intersects = (
        medians.where(F.col("method") == method).withColumnRenamed(
            "doubled_median", method
        )
        for method in METHODS
    )
    return (
        tabular.join(bbox.select("range_name", "bbox"), "range_name")
        .join(intersects.select("range_name", "intersects"), "range_name")
        .select(
            "range_name",
            "n_nodes",
            *(_median_ms(method).alias(f"{method}_ms") for method in METHODS),
            rounded_ratio(F.col("bbox"), F.col("tabular"), 2).alias(
                "bbox_vs_tabular_x"
            ),
        )
        .orderBy(_range_order(), "range_name", "n_nodes")
    )


def fit_cost_model(runs: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on result size per method, and report its RMSE.

    Residuals are computed in a second pass, which stays accurate when the fit is nearly perfect.
    """
    durations = runs.select(
        "method", "n_nodes", elapsed_ms("started_at", "ended_at").alias("ms")
    )
    durations = durations.dropna().where(F.col("ms") >= 0)
    sizes_vary = F.min("n_nodes") < F.max("n_nodes")
    coefficients = durations.groupBy("method").agg(
        F.count("*").alias("n_runs"),
        F.when(sizes_vary, F.regr_intercept("ms", "n_nodes")).alias("intercept_ms"),
        F.when(sizes_vary, F.regr_slope("ms", "n_nodes")).alias("ms_per_node"),
    )
    residual = F.expr("ms - (intercept_ms + ms_per_node * n_nodes)")
    return (
        lookup_join(durations, coefficients, ["method"], "inner")
        .groupBy("method")
        .agg(
            *(F.first(name).alias(name) for name in coefficients.columns[1:]),
            F.sqrt(F.avg(residual * residual)).alias("rmse_ms"),
        )
    )


def _compute_doubled_medians(
    runs: DataFrame, keys: Sequence[str], extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return twice each group's median duration in microseconds, which is always an integer."""
    durations = runs.select(
        *keys, elapsed_micros("started_at", "ended_at").alias("micros")
    )
    medians = compute_exact_percentiles(
        durations, keys, "micros", {"median": 0.5}, extra_aggs
    )
    return medians.withColumn(
        "doubled_median", (F.col("median") * 2).cast("long")
    ).drop("median")


def _median_ms(doubled_micros_col: str) -> Column:
    return rounded_ratio(F.col(doubled_micros_col), F.lit(2000), 3)


def _range_order() -> Column:
    return label_rank("range_name", list(STANDARD_RANGES))

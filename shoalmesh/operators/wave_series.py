"""Per-node statistics over time series of valid wave values.

A window partition over a node's series holds at most one row per known time step, so its size is
bounded by the length of the time axis regardless of how many raw rows the node has.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.instants import (
    epoch_hour,
    month_label,
    utc_date,
    utc_month_start,
)
from shoalmesh.functions.numeric import is_valid_measurement
from shoalmesh.operators.fields import HIGH_WAVES_M
from shoalmesh.plans.ordering import compute_exact_percentiles
from shoalmesh.plans.scratch import materialize

PERCENTILES = {"hs_p50": 0.5, "hs_p90": 0.9, "hs_p99": 0.99}

_EULER_GAMMA = 0.5772156649
# Deep-water wave power is rho g^2 / (64 pi) times hs squared times the energy period, which is
# assumed to be 0.9 times the peak period. This is the factor for sea water, in kW per metre of crest.
_POWER_FACTOR = 1025 * 9.81**2 / (64 * math.pi) * 0.9 / 1000
# The mean direction is undefined when the mean resultant length is below this threshold.
_MIN_RESULTANT = 1e-6
# Trends below this magnitude, in metres per year, are treated as rounding noise.
_MIN_TREND = 1e-9
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_HLL_BITS = 14
_PERCENTILE_ACCURACY = 2_000


def compute_monthly_climate(values: DataFrame) -> DataFrame:
    """Compute mean and max hs and mean period, wind and direction per node and UTC calendar month."""
    east = F.avg(F.sin(F.radians("dir_deg")))
    north = F.avg(F.cos(F.radians("dir_deg")))
    direction = F.round(
        F.pmod(F.round(F.degrees(F.atan2(east, north)), 3), F.lit(360.0)), 3
    )
    return values.groupBy(
        "node_id", F.month(utc_date("time_utc")).alias("month_no")
    ).agg(
        F.count("*").alias("n_values"),
        F.avg("hs").alias("mean_hs"),
        F.max("hs").alias("max_hs"),
        F.avg("tp").alias("mean_tp"),
        F.avg("wind_speed").alias("mean_wind"),
        F.when(F.hypot(east, north) >= _MIN_RESULTANT, direction).alias("mean_dir_deg"),
    )


def compute_height_percentiles(
    values: DataFrame, high_m: float = HIGH_WAVES_M
) -> DataFrame:
    """Compute the exact median and upper percentiles of hs and the high-wave fraction per node."""
    extra_aggs = {
        "n_values": F.count("*"),
        "share_high": F.avg((F.col("hs") >= high_m).cast("int")),
    }
    heights = materialize(values.select("node_id", "hs"))
    return compute_exact_percentiles(
        heights, ["node_id"], "hs", PERCENTILES, extra_aggs
    ).select("node_id", "n_values", *PERCENTILES, "share_high")


def detect_storms(
    values: DataFrame, high_m: float = HIGH_WAVES_M, min_hours: int = 3
) -> DataFrame:
    """Find each node's runs of consecutive high-wave hours, with their duration and peak."""
    row_number = F.row_number().over(Window.partitionBy("node_id").orderBy("time_utc"))
    return (
        values.where(F.col("hs") >= high_m)
        .withColumn("run", epoch_hour("time_utc") - row_number)
        .groupBy("node_id", "run")
        .agg(
            F.min("time_utc").alias("start_utc"),
            F.max("time_utc").alias("end_utc"),
            F.count("*").alias("n_hours"),
            F.max("hs").alias("peak_hs"),
            F.min(F.struct(-F.col("hs"), "time_utc"))["time_utc"].alias("peak_utc"),
            F.avg("hs").alias("mean_hs"),
        )
        .where(F.col("n_hours") >= min_hours)
        .drop("run")
    )


def summarize_calm_windows(
    values: DataFrame, calm_m: float = 1.5, min_hours: int = 6
) -> DataFrame:
    """Summarize each node's weather windows: at least `min_hours` consecutive hours below `calm_m`.

    `workable_share` is the fraction of the node's values that fall within these windows.
    """
    row_number = F.row_number().over(
        Window.partitionBy("node_id").orderBy("calm", "time_utc")
    )
    window_hours = F.when(F.col("calm") & (F.col("count") >= min_hours), F.col("count"))
    return (
        values.withColumn("calm", F.col("hs") < calm_m)
        .withColumn("run", epoch_hour("time_utc") - row_number)
        .groupBy("node_id", "calm", "run")
        .count()
        .groupBy("node_id")
        .agg(
            F.sum("count").alias("n_values"),
            F.count(window_hours).alias("n_windows"),
            F.max(window_hours).alias("longest_hours"),
            (F.sum(window_hours.otherwise(0)) / F.sum("count")).alias("workable_share"),
        )
    )


def compute_energy_resource(values: DataFrame) -> DataFrame:
    """Compute mean and peak wave power per node in kW per metre, ignoring rows with a null period.

    `monthly_variability` is the range of the calendar-month means divided by the overall mean.
    """
    power = _POWER_FACTOR * F.col("hs") * F.col("hs") * F.col("tp")
    overall_mean = F.sum("total") / F.sum("n")
    monthly_mean = F.col("total") / F.col("n")
    return (
        values.where(F.isnotnull("tp"))
        .groupBy("node_id", F.month(utc_date("time_utc")))
        .agg(
            F.count("*").alias("n"),
            F.sum(power).alias("total"),
            F.max(power).alias("peak"),
        )
        .groupBy("node_id")
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_months"),
            overall_mean.alias("mean_kw_per_m"),
            F.max("peak").alias("max_kw_per_m"),
            F.try_divide(F.max(monthly_mean) - F.min(monthly_mean), overall_mean).alias(
                "monthly_variability"
            ),
        )
    )


def find_time_gaps(values: DataFrame) -> DataFrame:
    """Find gaps of missing hours between consecutive values of each node."""
    previous_time = F.lag("time_utc").over(
        Window.partitionBy("node_id").orderBy("time_utc")
    )
    return (
        values.select(
            "node_id",
            previous_time.alias("last_before"),
            F.expr("time_utc AS first_after"),
        )
        .withColumn(
            "missing_hours", epoch_hour("first_after") - epoch_hour("last_before") - 1
        )
        .where(F.col("missing_hours") > 0)
    )


def estimate_return_levels(
    values: DataFrame, periods: tuple[int, ...] = (10, 100), min_years: int = 5
) -> DataFrame:
    """Estimate return levels per node from a method-of-moments Gumbel fit to its annual maxima."""
    scale = F.stddev_samp("peak") * math.sqrt(6) / math.pi
    location = F.avg("peak") - _EULER_GAMMA * scale
    return_levels = (
        (location - scale * math.log(-math.log(1 - 1 / years))).alias(f"hs_{years}y")
        for years in periods
    )
    return (
        values.groupBy("node_id", F.year(utc_date("time_utc")))
        .agg(F.max("hs").alias("peak"))
        .groupBy("node_id")
        .agg(
            F.count("*").alias("n_years"),
            location.alias("location_m"),
            scale.alias("scale_m"),
            *return_levels,
        )
        .where(F.col("n_years") >= min_years)
    )


def compute_height_trends(values: DataFrame) -> DataFrame:
    """Compute seasonal Sen slopes of monthly mean and peak heights per node, in metres per year.

    Each month is paired with the same month of every earlier year, which removes seasonality.
    The number of pairs is bounded by the length of the time axis. `kendall_s` is the number of
    pairs whose peak increased minus the number whose peak decreased. Nodes with no pairs are omitted.
    """
    day = utc_date("time_utc")
    month_window = Window.partitionBy("node_id", "month").orderBy("year")
    prior_year_stats = F.collect_list(F.struct("year", "mean", "peak")).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def sen_slope(metric: str) -> Column:
        slope = F.median(
            F.expr(f"({metric} - earlier.{metric}) / (year - earlier.year)")
        )
        return (
            F.when(F.abs(slope) < _MIN_TREND, 0.0)
            .otherwise(slope)
            .alias(f"{metric}_trend")
        )

    return (
        values.groupBy(
            "node_id", F.year(day).alias("year"), F.month(day).alias("month")
        )
        .agg(F.avg("hs").alias("mean"), F.max("hs").alias("peak"))
        .withColumn("n_months", F.count("*").over(Window.partitionBy("node_id")))
        .withColumn("earlier", prior_year_stats)
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("node_id", "n_months")
        .agg(
            F.count("*").alias("n_pairs"),
            sen_slope("mean"),
            sen_slope("peak"),
            F.expr("sum(bigint(signum(peak - earlier.peak))) AS kendall_s"),
        )
    )


def compute_approximate_profile(fields: DataFrame, times: DataFrame) -> DataFrame:
    """Profile raw rows with row counts, approximate node counts and approximate percentiles.

    Returns one row per month plus an 'all' total. Scans once and shuffles only bounded-size sketches.
    """
    months = times.select("time_id", utc_month_start("time_utc").alias("month"))
    hs_percentiles = F.percentile_approx(
        "hs", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        fields.where(is_valid_measurement("hs"))
        .join(months, "time_id")
        .rollup("month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("node_id", _HLL_BITS)).alias(
                "approx_nodes"
            ),
            hs_percentiles.alias("heights"),
        )
        .select(
            F.coalesce(month_label("month"), F.lit("all")).alias("year_month"),
            "n_rows",
            "approx_nodes",
            *(
                F.col("heights")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )

"""Time series queries on the wave archive."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.operators import wave_series
from shoalmesh.operators.fields import (
    summarize_rerun_changes,
    get_timestamped_values,
    get_valid_values,
)
from shoalmesh.operators.sea_states import typical_states
from shoalmesh.operators.variability import compute_leading_modes
from shoalmesh.plans.scratch import keeps_only_result
from shoalmesh.queries.shared_sql import WAVE_VALUES_CTE, valid_measure_sql, to_utc_sql
from shoalmesh.sources.inputs import read_input, read_inputs


def monthly_wave_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's monthly climatology of height, period, wind speed and mean direction."""
    return wave_series.compute_monthly_climate(_load_timed_values(spark, data_dir))


MONTHLY_WAVE_CLIMATE_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    months AS (
        SELECT node_id, month({to_utc_sql("time_utc")})::INT AS month_no, count(*) AS n_values,
               avg(hs) AS mean_hs, max(hs) AS max_hs, avg(tp) AS mean_tp,
               avg(wind_speed) AS mean_wind,
               avg(sin(radians(dir_deg))) AS east, avg(cos(radians(dir_deg))) AS north
        FROM timed GROUP BY ALL)
    SELECT * EXCLUDE (east, north),
           CASE WHEN sqrt(east * east + north * north) >= 1e-6
                THEN (round(degrees(atan2(east, north)), 3) + 360) % 360 END AS mean_dir_deg
    FROM months
"""


@keeps_only_result
def node_wave_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's exact p50, p90 and p99 wave height, and its fraction of high waves."""
    return wave_series.compute_height_percentiles(
        get_valid_values(read_input(spark, data_dir, "wave_fields"))
    )


NODE_WAVE_PERCENTILES_SQL = f"""
    WITH {WAVE_VALUES_CTE}
    SELECT node_id, count(*) AS n_values, quantile_cont(hs, 0.5) AS hs_p50,
           quantile_cont(hs, 0.9) AS hs_p90, quantile_cont(hs, 0.99) AS hs_p99,
           avg((hs >= 2.5)::INT) AS share_high
    FROM valid GROUP BY ALL
"""


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each node's storms, defined as three or more consecutive hours of high waves."""
    return wave_series.detect_storms(_load_timed_values(spark, data_dir))


STORM_EVENTS_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    marked AS (
        SELECT *, epoch(time_utc) - lag(epoch(time_utc)) OVER (
            PARTITION BY node_id ORDER BY time_utc) IS DISTINCT FROM 3600 AS begins
        FROM timed WHERE hs >= 2.5),
    numbered AS (
        SELECT *, sum(begins::INT) OVER (PARTITION BY node_id ORDER BY time_utc) AS storm
        FROM marked)
    SELECT node_id, min(time_utc) AS start_utc, max(time_utc) AS end_utc, count(*) AS n_hours,
           max(hs) AS peak_hs, first(time_utc ORDER BY hs DESC, time_utc) AS peak_utc,
           avg(hs) AS mean_hs
    FROM numbered GROUP BY node_id, storm HAVING count(*) >= 3
"""


def calm_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's workable weather windows: six or more consecutive hours below 1.5 m."""
    return wave_series.summarize_calm_windows(_load_timed_values(spark, data_dir))


CALM_WEATHER_WINDOWS_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    marked AS (
        SELECT *, epoch(time_utc) - lag(epoch(time_utc)) OVER (
            PARTITION BY node_id ORDER BY time_utc) IS DISTINCT FROM 3600 AS begins
        FROM timed WHERE hs < 1.5),
    windows AS (
        SELECT node_id, count(*) AS hours
        FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY node_id ORDER BY time_utc) AS calm
              FROM marked)
        GROUP BY node_id, calm HAVING hours >= 6)
    SELECT node_id, n_values, count(hours) AS n_windows, max(hours) AS longest_hours,
           coalesce(sum(hours), 0) / n_values AS workable_share
    FROM (SELECT node_id, count(*) AS n_values FROM timed GROUP BY ALL)
    LEFT JOIN windows USING (node_id) GROUP BY node_id, n_values
"""


def wave_energy_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's mean and peak wave power, and its monthly variability."""
    return wave_series.compute_energy_resource(_load_timed_values(spark, data_dir))


WAVE_ENERGY_RESOURCE_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    powers AS (
        SELECT node_id, month({to_utc_sql("time_utc")}) AS month_no,
               1025 * 9.81::DOUBLE ** 2 * hs ** 2 * 0.9 * tp / (64000 * pi()) AS kw
        FROM timed WHERE tp IS NOT NULL)
    SELECT node_id, count(*) AS n_values, count(DISTINCT month_no) AS n_months,
           avg(kw) AS mean_kw_per_m, max(kw) AS max_kw_per_m,
           (max(of_month) - min(of_month)) / nullif(avg(kw), 0) AS monthly_variability
    FROM (SELECT *, avg(kw) OVER (PARTITION BY node_id, month_no) AS of_month FROM powers)
    GROUP BY node_id
"""


def rerun_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wave heights fixed or invalidated by each day's reruns, with mean and max change."""
    return summarize_rerun_changes(read_input(spark, data_dir, "wave_fields"))


RERUN_IMPACT_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    firsts AS (
        SELECT node_id, time_id, revision AS first_revision, {valid_measure_sql("hs")} AS old_hs
        FROM wave_fields
        QUALIFY row_number() OVER (PARTITION BY node_id, time_id ORDER BY revision) = 1)
    SELECT revision, {to_utc_sql("written_at")}::DATE AS written_on, count(*) AS n_values,
           count(new_hs) FILTER (old_hs IS NULL) AS n_repaired,
           count(old_hs) FILTER (new_hs IS NULL) AS n_spoiled,
           avg(new_hs - old_hs) AS mean_change_m, max(abs(new_hs - old_hs)) AS max_change_m
    FROM (SELECT *, {valid_measure_sql("hs")} AS new_hs FROM latest) JOIN firsts USING (node_id, time_id)
    WHERE first_revision < revision GROUP BY ALL
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between valid values in each node's time series."""
    return wave_series.find_time_gaps(_load_timed_values(spark, data_dir))


SERIES_GAPS_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    steps AS (
        SELECT node_id, time_utc AS last_before,
               lead(time_utc) OVER (PARTITION BY node_id ORDER BY time_utc) AS first_after
        FROM timed)
    SELECT *, (epoch_us(first_after) - epoch_us(last_before)) // 3600000000 - 1 AS missing_hours
    FROM steps WHERE missing_hours > 0
"""


def wave_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's 10- and 100-year wave height from a Gumbel fit to annual maxima."""
    return wave_series.estimate_return_levels(_load_timed_values(spark, data_dir))


WAVE_RETURN_LEVELS_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    maxima AS (SELECT node_id, year({to_utc_sql("time_utc")}), max(hs) AS peak FROM timed GROUP BY ALL),
    fits AS (
        SELECT node_id, count(*) AS n_years, avg(peak) AS mean,
               stddev_samp(peak) * sqrt(6) / pi() AS scale_m
        FROM maxima GROUP BY ALL HAVING count(*) >= 5)
    SELECT node_id, n_years, mean - 0.5772156649 * scale_m AS location_m, scale_m,
           location_m - scale_m * ln(-ln(0.9)) AS hs_10y,
           location_m - scale_m * ln(-ln(0.99)) AS hs_100y
    FROM fits
"""


def wave_height_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's seasonally adjusted long-term trend in monthly mean and peak height."""
    return wave_series.compute_height_trends(_load_timed_values(spark, data_dir))


WAVE_HEIGHT_TRENDS_SQL = f"""
    WITH {WAVE_VALUES_CTE},
    months AS (
        SELECT node_id, year({to_utc_sql("time_utc")}) AS y, month({to_utc_sql("time_utc")}) AS m,
               avg(hs) AS mean, max(hs) AS peak
        FROM timed GROUP BY ALL),
    slopes AS (
        SELECT node_id, count(*) AS n_pairs, median((b.mean - a.mean) / (b.y - a.y)) AS of_mean,
               median((b.peak - a.peak) / (b.y - a.y)) AS of_peak,
               sum(sign(b.peak - a.peak))::BIGINT AS kendall_s
        FROM months a JOIN months b USING (node_id, m) WHERE a.y < b.y GROUP BY ALL)
    SELECT node_id, n_months, n_pairs, if(abs(of_mean) < 1e-9, 0, of_mean) AS mean_trend,
           if(abs(of_peak) < 1e-9, 0, of_peak) AS peak_trend, kendall_s
    FROM slopes JOIN (SELECT node_id, count(*) AS n_months FROM months GROUP BY ALL) USING (node_id)
"""


def approx_monthly_wave_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw archive by month: row count, approximate node count and height percentiles."""
    tables = read_inputs(spark, data_dir, "wave_fields", "time_steps")
    return wave_series.compute_approximate_profile(*tables)


@keeps_only_result
def cluster_sea_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive into six (height, period) sea states, with the frequency of each."""
    return typical_states(get_valid_values(read_input(spark, data_dir, "wave_fields")))


@keeps_only_result
def wave_variability_modes(
    spark: SparkSession, data_dir: str, n_modes: int = 3
) -> DataFrame:
    """Compute the leading modes of wave height variability as spatial patterns and time series.

    Rows where `part` is 'pattern' have a node id and coordinates; 'series' rows have a time step.
    """
    nodes, time_steps = read_inputs(spark, data_dir, "mesh_nodes", "time_steps")
    values = _load_timed_values(spark, data_dir).join(nodes, "node_id", "left_semi")
    patterns, series = compute_leading_modes(values, n_modes)
    pattern_rows = patterns.join(nodes, "node_id").selectExpr("*", "'pattern' AS part")
    series_rows = series.join(time_steps, "time_id").selectExpr("*", "'series' AS part")
    return pattern_rows.unionByName(series_rows, allowMissingColumns=True).select(
        "mode_no",
        "explained_share",
        "part",
        *nodes.columns,
        *time_steps.columns,
        "value",
    )


def _load_timed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_values(
        *read_inputs(spark, data_dir, "wave_fields", "time_steps")
    )

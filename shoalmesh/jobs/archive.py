"""Jobs that convert, load, merge, extract and remap the wave archive.

The wave_fields table is clustered by time and then by node. A time range maps to few files, while
a time step that covers the whole mesh is still distributed across many.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box
from shoalmesh.functions.instants import month_label, utc_date, utc_month_start
from shoalmesh.functions.numeric import is_valid_measurement
from shoalmesh.operators.fields import (
    FIELD_KEY,
    get_latest_revisions,
    resolve_revisions,
    get_valid_values,
    get_values_in_region,
    nullify_fill_values,
)
from shoalmesh.operators.mesh import Mesh, require_single_mesh
from shoalmesh.operators.remapping import remap_heights
from shoalmesh.operators.validation import (
    get_accepted_rows,
    validate_keys,
    validate_nodes,
)
from shoalmesh.plans.joins import broadcast_if_small, prefilter_by_keys
from shoalmesh.plans.layout import partition_by_key_ranges, cluster_by_keys
from shoalmesh.plans.scratch import materialize, materialize_with_count, staging
from shoalmesh.sources.decoders import Decoder, decode_npz
from shoalmesh.sources.field_files import read_field_files
from shoalmesh.sources.formats import write_parquet
from shoalmesh.sources.store import TableStore, Transaction

_ARCHIVE_KEY = ["time_id", "node_id"]


def convert_field_folder(
    input_folder: str,
    variable: str,
    output_folder: str,
    times: DataFrame,
    decoder: Decoder = decode_npz,
) -> DataFrame:
    """Convert a folder of matrix files to the long-format `fields` table, overwriting prior output.

    Each non-NaN cell of `variable` becomes a row (node_id, time_id, time_utc, hs). Invalid files
    are written to `bad_files` with the reason. Writes and returns `completeness`, which holds the
    value count, NaN count, mean and peak per node and UTC day.
    """
    spark = times.sparkSession
    day = utc_date("time_utc").alias("day_utc")
    with staging(spark):
        rows, n_rows = materialize_with_count(
            read_field_files(spark, input_folder, variable, decoder)
        )
        write_parquet(
            rows.select("path", "problem").dropna(), output_folder, "bad_files"
        )
        cells = rows.where(F.isnull("problem")).join(times, "time_id", "left")
        cells = cells.selectExpr(*FIELD_KEY, "time_utc", "value AS hs")
        values = cluster_by_keys(
            cells.where(F.isnotnull("hs")), n_rows, "time_utc", "node_id"
        )
        daily_stats = (
            write_parquet(values, output_folder, "fields")
            .union(cells.where(F.isnull("hs")))
            .groupBy("node_id", day)
            .agg(
                F.count("hs").alias("n_values"),
                F.count_if(F.isnull("hs")).alias("n_missing"),
                F.avg("hs").alias("mean_hs"),
                F.max("hs").alias("max_hs"),
                F.expr(
                    "min_by(time_utc, if(hs IS NULL, NULL, (-hs, time_utc))) AS peak_utc"
                ),
            )
        )
        return write_parquet(daily_stats, output_folder, "completeness")


def load_fields(
    store: TableStore, raw: DataFrame, nodes: DataFrame, times: DataFrame
) -> DataFrame:
    """Overwrite the archive with the latest revisions that pass validation, adding time_utc.

    Latest revisions with an unknown node, an unknown time step or an invalid hs are written to
    quarantined_fields. Writes and returns field_load_report, with counts per month and status.
    """
    first_revision_aggs = F.min("revision").alias("first_revision"), F.min_by(
        "tp", "revision"
    ).alias("first_tp")
    columns = [*raw.columns, "time_utc"]
    with staging(store.spark), store.transaction() as changes:
        validated = _add_validation_status(
            get_latest_revisions(raw, *first_revision_aggs), nodes, times
        )
        latest, n_latest = materialize_with_count(validated)
        valid = nullify_fill_values(latest.where("status = 'loaded'").select(columns))
        loaded = changes.replace(
            "wave_fields", cluster_by_keys(valid, n_latest, "time_utc", "node_id")
        )
        invalid = latest.where("status != 'loaded'").select(*columns, "status")
        quarantined = changes.replace("quarantined_fields", invalid)
        report_rows = (
            _select_report_columns(loaded, F.lit("loaded"))
            .union(_select_report_columns(quarantined, F.col("status")))
            .union(
                _select_report_columns(
                    _get_superseded_revisions(raw, latest), F.lit("superseded")
                )
            )
        )
        return changes.replace("field_load_report", _monthly_counts(report_rows))


def update_fields(
    store: TableStore, raw: DataFrame, nodes: DataFrame, times: DataFrame
) -> DataFrame:
    """Validate new raw rows and upsert them into an existing archive. Returns (outcome, n).

    Invalid rows are appended to quarantined_fields. A newer revision with an invalid hs sets the
    stored hs to null, and an older revision is never used as a fallback for a quarantined one.
    """
    with store.transaction() as changes:
        quarantined = changes.read("quarantined_fields").select(raw.columns)
        quarantined_matches = quarantined.join(
            raw.select(*FIELD_KEY).distinct(), FIELD_KEY, "left_semi"
        )
        latest = materialize(
            _add_validation_status(
                get_latest_revisions(raw.unionByName(quarantined_matches)), nodes, times
            )
        )
        invalid = latest.where("status != 'loaded'")
        changes.append_new("quarantined_fields", invalid, [*_ARCHIVE_KEY, "revision"])
        changed = changes.merge(
            "wave_fields",
            nullify_fill_values(
                latest.where("status IN ('loaded', 'bad_hs')").drop("status")
            ),
            _ARCHIVE_KEY,
            lambda matched: matched.where(
                "coalesce(revision > stored.revision, hs IS NOT NULL)"
            ),
        )
    return changed.groupBy("outcome").agg(F.count("*").alias("n"))


def merge_fields(changes: Transaction, raw: DataFrame) -> DataFrame:
    """Upsert raw rows without validation, keeping the highest revision. Returns the changed rows.

    The initial load deduplicates revisions in the same shuffle that range-partitions the archive.
    Later batches compare only keys and revisions, so the comparison reads no stored measurements.
    """
    if "wave_fields" not in changes:
        latest = resolve_revisions(
            partition_by_key_ranges(raw, raw.count(), *_ARCHIVE_KEY)
        )
        stored = changes.replace(
            "wave_fields", latest.sortWithinPartitions(*_ARCHIVE_KEY)
        )
        return stored.withColumn("outcome", F.lit("inserted"))
    return changes.merge(
        "wave_fields",
        get_latest_revisions(raw),
        _ARCHIVE_KEY,
        lambda matched: matched.where(
            "stored.node_id IS NULL OR revision > stored.revision"
        ),
    )


def extract_fields(
    fields: DataFrame,
    nodes: DataFrame,
    times: DataFrame,
    box: Box,
    start: datetime,
    end: datetime,
    output_folder: str,
) -> DataFrame:
    """Write and return field_extract: the valid values in a bounding box during [start, end)."""
    extract = get_values_in_region(fields, nodes, times, box, start, end)
    return write_parquet(extract, output_folder, "field_extract")


def remap_fields(
    fields: DataFrame, old_mesh: Mesh, staged_mesh: Mesh, output_folder: str
) -> DataFrame:
    """Remap wave heights onto the staged mesh's valid faces. Writes and returns remapped_fields."""
    with staging(fields.sparkSession):
        nodes = materialize(get_accepted_rows(validate_nodes(staged_mesh.nodes)))
        new_mesh = Mesh(
            nodes, get_accepted_rows(validate_keys(staged_mesh.faces, "face_id"))
        )
        remapped = remap_heights(get_valid_values(fields), old_mesh, new_mesh)
        return write_parquet(remapped, output_folder, "remapped_fields")


def _add_validation_status(
    latest: DataFrame, nodes: DataFrame, times: DataFrame
) -> DataFrame:
    """Add time_utc and a `status` column holding the first failed check, or 'loaded' if valid."""
    require_single_mesh(nodes)
    status = (
        F.when(F.isnull("known_node"), "unknown_node")
        .when(F.isnull("time_utc"), "unknown_time")
        .when(~is_valid_measurement("hs"), "bad_hs")
        .otherwise("loaded")
    )
    return (
        latest.join(
            nodes.select("node_id", F.lit(True).alias("known_node")), "node_id", "left"
        )
        .join(broadcast_if_small(times), "time_id", "left")
        .select(*latest.columns, "time_utc", status.alias("status"))
    )


def _get_superseded_revisions(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the node_id, time_utc and tp of each revision superseded by a higher one.

    First revisions are already available in `latest`. Only intermediate revisions are looked up in
    `raw`, which keeps most raw rows out of the shuffle.
    """
    revised = latest.where("first_revision < revision")
    revision_ranges = revised.where("first_revision + 1 < revision").selectExpr(
        *FIELD_KEY, "time_utc", "first_revision", "revision AS last_revision"
    )
    min_revision, n_ranges = revision_ranges.agg(
        F.min("first_revision"), F.count("*")
    ).first()
    candidates = raw.where(F.col("revision") > F.lit(min_revision)).select(
        *FIELD_KEY, "revision", "tp"
    )
    intermediate_revisions = (
        prefilter_by_keys(candidates, revision_ranges, n_ranges, FIELD_KEY)
        .distinct()
        .join(revision_ranges, FIELD_KEY)
        .where("first_revision < revision AND revision < last_revision")
    )
    first_revisions = revised.selectExpr("node_id", "time_utc", "first_tp AS tp")
    return first_revisions.unionByName(
        intermediate_revisions.select(first_revisions.columns)
    )


def _select_report_columns(df: DataFrame, status: Column) -> DataFrame:
    month = utc_month_start("time_utc").alias("month")
    return df.select(month, status.alias("status"), "node_id", "tp")


def _monthly_counts(df: DataFrame) -> DataFrame:
    counts = df.groupBy("month", "status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("node_id").alias("n_nodes"),
        F.count_if(is_valid_measurement("tp")).alias("n_with_tp"),
    )
    year_month = F.coalesce(month_label("month"), F.lit("unknown")).alias("year_month")
    return counts.select(year_month, *counts.columns[1:])

"""Command-line interface. Each command runs one job and prints or saves the resulting DataFrame."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoalmesh import sql
from shoalmesh.functions.boxes import Box
from shoalmesh.jobs import (
    archive,
    conversion,
    exports,
    loading,
    lookups,
    merging,
    publishing,
)
from shoalmesh.jobs.end_to_end import convert_load_query
from shoalmesh.operators.mesh import Mesh
from shoalmesh.operators.ranges import METHODS, filter_nodes_in_box, estimate_scan_costs
from shoalmesh.operators.reports import table_counts
from shoalmesh.operators.time_axis import HINDCAST_AXIS, TimeAxis
from shoalmesh.operators.zones import ZoneIndex
from shoalmesh.queries.catalog import QUERIES
from shoalmesh.regions import EXAMPLE_REGION, STANDARD_RANGES
from shoalmesh.session import build_session
from shoalmesh.sources.decoders import DECODERS
from shoalmesh.sources.deliveries import read_delivery
from shoalmesh.sources.inputs import read_input, read_inputs
from shoalmesh.sources.store import TableStore
from shoalmesh.streaming import meshes, observations, waves
from shoalmesh.streaming.arrivals import read_input_stream

# The input table that each streaming job reads.
_STREAM_INPUTS = {
    "chunks": "mesh_chunks",
    "fields": "wave_fields",
    "ranges": "wave_fields",
    "zones": "observations",
    "spells": "observations",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code, which is 1 if a load rejected its delivery."""
    options = vars(_build_parser().parse_args(argv))
    command, save_path, n_rows = (
        options.pop(name) for name in ("command", "save", "rows")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoalmesh").setLevel(logging.INFO)
    try:
        result = command(SparkSession.getActiveSession() or build_session(), **options)
    except loading.DeliveryRefused as error:
        print(error, file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=False)
    return 0


def _convert(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    axis: list[int],
    strict: bool,
) -> DataFrame:
    """Convert a folder of delivered files to Parquet."""
    decoder = DECODERS[file_format]
    return conversion.convert_folder(
        spark, source, output, decoder, TimeAxis(*axis), strict
    )


def _convert_files(
    spark: SparkSession,
    node_file: str,
    time_file: str,
    output: str,
    file_format: str,
    axis: list,
) -> DataFrame:
    """Convert one node file and its time file to Parquet, as mesh 1."""
    files = read_delivery(spark, node_file, time_file, mesh_id=1)
    return conversion.convert_files(
        files, output, DECODERS[file_format], TimeAxis(*axis)
    )


def _convert_new(
    spark: SparkSession, source: str, store: str, file_format: str
) -> DataFrame:
    """Incrementally add the nodes of deliveries that have not been processed yet."""
    conversion.convert_new_deliveries(
        TableStore(spark, store), source, DECODERS[file_format]
    )
    return conversion.get_conversion_history(TableStore(spark, store))


def _load(
    spark: SparkSession, source: str, store: str, mesh_id: int | None
) -> DataFrame:
    """Load the output of the convert command and add geometry columns."""
    return loading.load_converted(TableStore(spark, store), source, mesh_id)


def _load_staged(
    spark: SparkSession, source: str, store: str, strict: bool
) -> DataFrame:
    """Reload the mesh from nodes_staging, faces_staging and time_steps."""
    nodes, faces, times = read_inputs(
        spark, source, "nodes_staging", "faces_staging", "time_steps"
    )
    if not strict:
        return loading.load_mesh(TableStore(spark, store), nodes, faces, times)
    loading.load_strict(TableStore(spark, store), nodes, faces, times)
    return _count_table_rows(TableStore(spark, store))


def _merge(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Merge nodes_staging and faces_staging into the loaded mesh."""
    staging_dfs = read_inputs(spark, source, "nodes_staging", "faces_staging")
    return merging.merge_delivery(TableStore(spark, store), *staging_dfs)


def _list_nodes(
    spark: SparkSession,
    store: str,
    box: list[float] | None,
    method: str,
    face_counts: bool,
) -> DataFrame:
    """List the loaded nodes in a box, which defaults to the example region."""
    if face_counts:
        return lookups.region_with_face_counts(
            TableStore(spark, store), _resolve_box(box), method
        )
    return filter_nodes_in_box(
        TableStore(spark, store).read("nodes"), _resolve_box(box), method
    ).drop("geom")


def _run(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str,
    box: list[float] | None,
) -> DataFrame:
    """Run the end-to-end pipeline: convert, load and list the nodes in a box."""
    return convert_load_query(
        spark, source, output, _resolve_box(box), DECODERS[file_format]
    )


def _cluster(spark: SparkSession, store: str) -> DataFrame:
    """Cluster the loaded nodes and faces by location, so that box lookups skip most files."""
    lookups.cluster_store(TableStore(spark, store))
    return _count_table_rows(TableStore(spark, store))


def _report_scan_costs(
    spark: SparkSession, store: str, box: list[float] | None
) -> DataFrame:
    """Show the worst-case node table scan cost for a box, or by default for each standard range."""
    ranges = {"box": Box(*box)} if box else STANDARD_RANGES
    return estimate_scan_costs(TableStore(spark, store).read("nodes"), ranges)


def _compact(spark: SparkSession, store: str, table: str, keys: list[str]) -> DataFrame:
    """Compact a table, sorted by key, and list the files that the store no longer references."""
    TableStore(spark, store).compact(table, *keys)
    return TableStore(spark, store).snapshot().unused_files()


def _list_unused_files(spark: SparkSession, store: str) -> DataFrame:
    """List the data files that the store no longer references."""
    return TableStore(spark, store).snapshot().unused_files()


def _export_layers(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export the loaded mesh as CSV layers with WKT geometry."""
    snapshot = TableStore(spark, store).snapshot()
    mesh = Mesh(
        snapshot.read("nodes").drop("geom"), snapshot.read("mesh_faces").drop("geom")
    )
    return table_counts(exports.export_layers(mesh, output)._asdict())


def _load_fields(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Validate wave_fields against the loaded mesh and write them to the store."""
    target = TableStore(spark, store)
    raw_df = read_input(spark, source, "wave_fields")
    return archive.load_fields(
        target, raw_df, target.read("nodes"), target.read("times")
    )


def _update_fields(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Validate new wave_fields, including reruns, and upsert them into the store."""
    target = TableStore(spark, store)
    raw_df = read_input(spark, source, "wave_fields")
    return archive.update_fields(
        target, raw_df, target.read("nodes"), target.read("times")
    )


def _extract_fields(
    spark: SparkSession,
    store: str,
    output: str,
    start: datetime,
    end: datetime,
    box: list | None,
) -> DataFrame:
    """Export the stored wave values for a box and a time range."""
    tables = map(
        TableStore(spark, store).snapshot().read, ("wave_fields", "nodes", "times")
    )
    return archive.extract_fields(*tables, _resolve_box(box), start, end, output)


def _convert_fields(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    variable: str,
    file_format: str,
) -> DataFrame:
    """Convert a folder of wave field matrices to long format, using the loaded time axis."""
    times = TableStore(spark, store).read("times")
    return archive.convert_field_folder(
        source, variable, output, times, DECODERS[file_format]
    )


def _publish(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the loaded mesh as plain Parquet folders that external tools can read."""
    return table_counts(publishing.publish_mesh(TableStore(spark, store), output))


def _run_sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run Spark SQL on the tables of a store, or on the output of the publish command."""
    sql.register_functions(spark)
    if TableStore(spark, store).snapshot().version:
        sql.register_views(TableStore(spark, store))
    else:
        sql.register_tables(publishing.read_published_tables(spark, store))
    return spark.sql(statement)


def _run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    store: str,
    tables: str,
    interval: str | None,
) -> DataFrame:
    """Run a streaming job on a folder of incoming Parquet files."""
    stream_df = read_input_stream(spark, source, _STREAM_INPUTS[job])
    target = TableStore(spark, store)
    if job == "chunks":
        query = meshes.start_chunk_ingestion(stream_df, target, interval)
    elif job == "fields":
        query = waves.start_field_upsert(stream_df, target, interval)
    elif job == "ranges":
        static_dfs = read_inputs(spark, tables, "mesh_nodes", "time_steps")
        query = waves.start_range_aggregation(stream_df, *static_dfs, target, interval)
    elif job == "zones":
        zones = ZoneIndex(read_input(spark, tables, "sea_zones"))
        query = observations.start_zone_aggregation(stream_df, zones, target, interval)
    else:
        query = observations.start_spell_tracking(stream_df, target, interval)
    query.awaitTermination()
    return _count_table_rows(target)


def _run_query(
    spark: SparkSession,
    name: str,
    source: str,
    box: list[float] | None,
    output_dir: str | None,
) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    options = {"box": box and Box(*box), "output_dir": output_dir}
    query_kwargs = {option: value for option, value in options.items() if value}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise SystemExit(
            f"The query {name} takes no {' and no '.join(sorted(unsupported))}."
        )
    return QUERIES[name](spark, source, **query_kwargs)


def _resolve_box(bounds: list[float] | None) -> Box:
    return Box(*bounds) if bounds else EXAMPLE_REGION


def _count_table_rows(store: TableStore) -> DataFrame:
    snapshot = store.snapshot()
    if not snapshot.version:
        raise SystemExit(f"Nothing has been published in {store.root}.")
    return table_counts({name: snapshot.read(name) for name in snapshot})


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_COMMANDS = {
    "convert": _convert,
    "convert-files": _convert_files,
    "convert-new": _convert_new,
    "load": _load,
    "load-staged": _load_staged,
    "merge": _merge,
    "nodes": _list_nodes,
    "run": _run,
    "cluster": _cluster,
    "scan-costs": _report_scan_costs,
    "compact": _compact,
    "unused-files": _list_unused_files,
    "export-layers": _export_layers,
    "load-fields": _load_fields,
    "update-fields": _update_fields,
    "extract-fields": _extract_fields,
    "convert-fields": _convert_fields,
    "publish": _publish,
    "sql": _run_sql,
    "stream": _run_stream,
    "query": _run_query,
}

# argparse settings for each command parameter, keyed by parameter name.
_POSITIONAL_ARGS = {
    "source": {"help": "the input folder"},
    "output": {"help": "the output folder"},
    "node_file": {"help": "the file with the coordinates and the face matrix"},
    "time_file": {"help": "the file with the time variable"},
    "store": {"help": "the folder of the table store"},
    "table": {"help": "the name of a table in the store"},
    "keys": {"nargs": "+", "help": "the columns to sort by"},
    "start": {
        "type": _parse_timestamp,
        "help": "the first instant, in ISO form; UTC unless it says",
    },
    "end": {
        "type": _parse_timestamp,
        "help": "the instant before which the period ends",
    },
    "statement": {"help": "the SQL text"},
    "job": {"choices": _STREAM_INPUTS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of %(choices)s"},
}
_OPTIONAL_ARGS = {
    "file_format": {"choices": DECODERS, "default": "npz"},
    "axis": {
        "nargs": 3,
        "type": int,
        "default": HINDCAST_AXIS,
        "metavar": TimeAxis._fields,
    },
    "strict": {
        "action": "store_true",
        "help": "stop on a fault instead of working around it",
    },
    "box": {
        "nargs": 4,
        "type": float,
        "metavar": Box._fields,
        "help": "a box of your own",
    },
    "output_dir": {
        "metavar": "FOLDER",
        "help": "keep the tables that the query writes here",
    },
    "mesh_id": {
        "type": int,
        "help": "load only this mesh, ready for merges and wave values",
    },
    "method": {"choices": METHODS, "default": "tabular"},
    "face_counts": {
        "action": "store_true",
        "help": "also count the faces at each node",
    },
    "variable": {"default": "HS", "help": "the name of the matrix in the files"},
    "tables": {"default": ".", "help": "the folder of the static input tables"},
    "interval": {"help": "such as '1 minute'; without it, stop when caught up"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoalmesh", description="Spark jobs for coastal meshes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            if parameter in _POSITIONAL_ARGS:
                subparser.add_argument(parameter, **_POSITIONAL_ARGS[parameter])
            else:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONAL_ARGS[parameter]
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
    return parser

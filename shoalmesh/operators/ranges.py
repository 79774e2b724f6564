"""Range queries on nodes: one box, the standard ranges, or a whole table of requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import (
    BOUNDS,
    Box,
    bbox_overlaps,
    box_within,
    boxes_intersect,
    intersects_interior,
    extent,
    float32_search_box,
    in_range,
    intersects_box,
    is_reversed,
    normalize_box,
)
from shoalmesh.functions.geometry import make_envelope, point_bounds
from shoalmesh.functions.numeric import parse_decimal
from shoalmesh.operators.mesh import NODE_COLUMNS
from shoalmesh.plans.grid import join_points_to_boxes
from shoalmesh.plans.joins import join_with_known_right_count, lookup_join
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tiles import TILE_BOUNDS, TileTree
from shoalmesh.regions import FULL_MESH, STANDARD_RANGES

METHODS = ("tabular", "bbox", "intersects")
# The method label reported for an unfiltered count.
FULL_TABLE = "full_table"

_SEARCH_BOX = Box.named("reach_")
_POINT_BOX = Box("lon", "lat", "lon", "lat")


def filter_nodes_in_box(
    nodes: DataFrame, box: Box, method: str = "tabular"
) -> DataFrame:
    """Filter nodes by the range predicate for `method`. Bounds are pushed down to the scan."""
    return nodes.where(range_predicate(nodes, box, method))


def range_predicate(nodes: DataFrame, box: Box, method: str) -> Column:
    """Build the range predicate for `method`. Geometric methods use `geom` if `nodes` has it."""
    _check_method(method)
    if method == "tabular":
        return in_range("lon", "lat", box)
    point = (
        F.col("geom")
        if "geom" in nodes.columns
        else F.expr("struct(lon AS x, lat AS y)")
    )
    if method == "bbox":
        return bbox_overlaps(point_bounds(point), box)
    return intersects_box(point, box)


def build_range_predicates(
    ranges: Mapping[str, Box] = STANDARD_RANGES,
) -> dict[str, Column]:
    """Return a lon/lat containment predicate for each named range and for the full mesh."""
    predicates = {name: in_range("lon", "lat", box) for name, box in ranges.items()}
    return {**predicates, FULL_MESH: F.lit(True)}


def explode_by_range(
    df: DataFrame, ranges: Mapping[str, Box] = STANDARD_RANGES
) -> DataFrame:
    """Repeat each row per containing range, labelled `range_name`, in one scan with no join."""
    range_names = F.array(
        *(
            F.when(predicate, name)
            for name, predicate in build_range_predicates(ranges).items()
        )
    )
    labelled = df.select(F.explode(range_names).alias("range_name"), "*")
    return labelled.where(F.isnotnull("range_name"))


def count_nodes_by_range(
    nodes: DataFrame, ranges: Mapping[str, Box] = STANDARD_RANGES
) -> DataFrame:
    """Return node counts (rng, n) for each range and the full mesh, sorted by name, in one scan."""
    predicates = {
        (name,): predicate for name, predicate in build_range_predicates(ranges).items()
    }
    return _count_by_predicate(nodes, predicates).toDF("rng", "n").orderBy("rng")


def count_nodes_by_range_and_method(
    nodes: DataFrame, ranges: Mapping[str, Box] = STANDARD_RANGES
) -> DataFrame:
    """Count nodes for each range and method, and for the full mesh, in one scan."""
    predicates = {
        (name, method): range_predicate(nodes, box, method)
        for name, box in ranges.items()
        for method in METHODS
    }
    predicates[FULL_MESH, FULL_TABLE] = F.lit(True)
    return _count_by_predicate(nodes, predicates).toDF(
        "range_name", "method", "n_nodes"
    )


def estimate_scan_costs(
    stored_nodes: DataFrame, ranges: Mapping[str, Box] = STANDARD_RANGES
) -> DataFrame:
    """Return each range's node count and upper bounds on the files, bytes and rows it scans.

    A file counts as fully read if its bounds intersect the range. A real query also prunes
    columns and skips row groups within files.
    """
    match_counts = F.array(
        *(F.count_if(in_range("lon", "lat", box)) for box in ranges.values())
    )
    file_stats = (
        stored_nodes.select("lon", "lat", "_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .agg(
            F.count("*").alias("n_rows"),
            match_counts.alias("found"),
            *extent("lon", "lat").aliased(),
        )
    )

    def build_cost_struct(index: int, name: str) -> Column:
        is_read = boxes_intersect(BOUNDS, ranges[name])
        return F.struct(
            F.lit(name).alias("range_name"),
            F.count("*").alias("n_files"),
            F.count_if(is_read).alias("files_read"),
            F.sum(F.when(is_read, F.col("file_size"))).alias("bytes_read"),
            F.sum(F.when(is_read, F.col("n_rows"))).alias("rows_read"),
            F.sum(F.col("found")[index]).alias("n_nodes"),
        )

    all_costs = F.array(
        *(build_cost_struct(index, name) for index, name in enumerate(ranges))
    )
    return file_stats.agg(all_costs.alias("costs")).select(F.inline("costs")).fillna(0)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse string bounds as doubles without reordering them. Malformed bounds become null."""
    return requests.withColumns({bound: parse_decimal(bound) for bound in BOUNDS})


def get_valid_boxes(requests: DataFrame) -> DataFrame:
    """Parse bounds as doubles without reordering them, and drop requests with a malformed bound."""
    return parse_requests(requests).dropna(subset=list(BOUNDS))


def build_request_envelopes(requests: DataFrame) -> DataFrame:
    """Return each request's `status` (ok, reversed or malformed) and envelope (null if malformed)."""
    is_malformed = (
        F.isnull("xmin") | F.isnull("ymin") | F.isnull("xmax") | F.isnull("ymax")
    )
    status = (
        F.when(is_malformed, "malformed")
        .when(is_reversed(BOUNDS), "reversed")
        .otherwise("ok")
    )
    envelope = F.when(~is_malformed, make_envelope(BOUNDS))
    return parse_requests(requests).select(
        "box_id", "range_name", status.alias("status"), envelope.alias("envelope")
    )


def join_boxes_to_nodes(
    boxes: DataFrame, nodes: DataFrame, method: str = "tabular"
) -> DataFrame:
    """Return one row (box_id, node_id) per box and node that match under `method`."""
    _check_method(method)
    boxes = boxes.select("box_id", *BOUNDS)
    nodes = nodes.select(*NODE_COLUMNS)
    if method == "bbox":
        candidates = join_points_to_boxes(
            nodes, _build_envelopes(boxes), box=_SEARCH_BOX
        )
        return _filter_bbox_matches(candidates).select("box_id", "node_id")
    if method == "tabular":
        boxes = boxes.where(~is_reversed(BOUNDS))
    normalized_boxes = materialize(
        boxes.select("box_id", *normalize_box(BOUNDS).aliased())
    )
    return join_points_to_boxes(nodes, normalized_boxes).select("box_id", "node_id")


def build_node_tile_tree(nodes: DataFrame) -> TileTree:
    """Index nodes in a tile tree, so that a large box need not scan every node inside it."""
    return TileTree(nodes.select(*NODE_COLUMNS), _POINT_BOX, "node_id")


def count_box_nodes_by_method(boxes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the nodes in each box under each method, including zero counts.

    Boxes are deduplicated by bounds, and their interiors use pre-aggregated tile counts.
    """
    boxes = _build_envelopes(boxes.select("box_id", "range_name", *BOUNDS))
    distinct_boxes = boxes.select(*BOUNDS, *_SEARCH_BOX).distinct()
    interior_tiles, boundary_nodes = build_node_tile_tree(nodes).cover(
        distinct_boxes, _SEARCH_BOX, box_within(TILE_BOUNDS, BOUNDS)
    )
    counts = (
        interior_tiles.selectExpr(
            *BOUNDS, "n_members AS bbox", "n_members AS intersects"
        )
        .union(
            _filter_bbox_matches(boundary_nodes).selectExpr(
                *BOUNDS, "1L", "bigint(inside)"
            )
        )
        .groupBy(*BOUNDS)
        .agg(F.sum("bbox").alias("bbox"), F.sum("intersects").alias("intersects"))
    )
    return (
        lookup_join(boxes, counts, BOUNDS)
        .fillna(0, ["bbox", "intersects"])
        .withColumn(
            "tabular", F.when(F.col("reversed"), 0).otherwise(F.col("intersects"))
        )
        .unpivot(["box_id", "range_name"], list(METHODS), "method", "n_nodes")
        .select("box_id", "method", "range_name", "n_nodes")
    )


def find_method_disagreements(boxes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the box-node pairs that match under some methods but not others, with the cause.

    Duplicate boxes are evaluated once. Unless a box's bounds are reversed, all methods agree on
    its interior, so the interior is skipped.
    """
    boxes = _build_envelopes(boxes.select("box_id", *BOUNDS))
    join_keys = [*BOUNDS, "reversed"]
    cause = F.when(F.col("inside"), "reversed_bounds").otherwise("float_margin")
    methods_agree = box_within(TILE_BOUNDS, BOUNDS) & ~F.col("reversed")
    _, candidates = build_node_tile_tree(nodes).cover(
        boxes.drop("box_id").distinct(), _SEARCH_BOX, methods_agree
    )
    disagreements, n_disagreements = materialize_with_count(
        _filter_bbox_matches(candidates)
        .where(F.col("reversed") | ~F.col("inside"))
        .select(*join_keys, *NODE_COLUMNS, cause.alias("cause"))
    )
    box_disagreements = join_with_known_right_count(
        boxes.drop(*_SEARCH_BOX), disagreements, n_disagreements, join_keys
    )
    return box_disagreements.select("box_id", *NODE_COLUMNS, "cause")


def _count_by_predicate(
    df: DataFrame, predicates: Mapping[tuple[str, ...], Column]
) -> DataFrame:
    """Return one row per predicate, with its labels and the number of matching rows."""
    counts = (
        F.struct(*map(F.lit, labels), F.count_if(predicate))
        for labels, predicate in predicates.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"Unknown range method '{method}'; choose from {', '.join(METHODS)}."
        )


def _build_envelopes(boxes: DataFrame) -> DataFrame:
    """Normalize box bounds, and add a `reversed` flag and a single-precision search box."""
    normalized_boxes = boxes.withColumns(
        {"reversed": is_reversed(BOUNDS), **normalize_box(BOUNDS)._asdict()}
    )
    return materialize(
        normalized_boxes.select("*", *float32_search_box(BOUNDS).aliased("reach_"))
    )


def _filter_bbox_matches(pairs: DataFrame) -> DataFrame:
    """Keep pairs matching the bbox predicate, the least strict one; `inside` flags exact matches."""
    is_inside = in_range("lon", "lat", BOUNDS)
    return pairs.where(intersects_interior(_POINT_BOX, _SEARCH_BOX)).withColumn(
        "inside", is_inside
    )

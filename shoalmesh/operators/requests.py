"""Wave statistics for a table of requests, each with its own box and time period.

Joining every request to all of its values would replicate a long time series for each box that
contains it, and a frequently requested box for each period. Three pre-aggregations avoid that:

- Time is bucketed into blocks. A request reads individual values only in the first and last block
  of its period, and block totals in between. Each of those three parts is a *slot*.
- Nodes are grouped into tiles. A box reads individual nodes only along its boundary.
- A box's nodes are aggregated once per slot, however many requests share that slot.

Distinct node counts remain additive: every value carries the timestamp of its node's previous
value, and a node is counted only at the value that has no predecessor within the period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, box_within, is_reversed
from shoalmesh.operators.ranges import build_node_tile_tree
from shoalmesh.plans.joins import lookup_join, prefilter_by_keys, sized_join
from shoalmesh.plans.limits import repartition_by_row_count
from shoalmesh.plans.scratch import materialize, materialize_with_count
from shoalmesh.plans.tiles import TILE_BOUNDS

# A block of 2**40 microseconds spans about 305 hours. That is near the square root of the length
# of a multi-year hourly series, which balances the number of blocks against their size.
_BLOCK_BITS = 40
# Sentinel slot for block totals; no timestamp maps to this block number.
_TOTALS_SLOT = 2**62
_EARLIEST, _LATEST = -(2**63), 2**63 - 1

_REQUEST_KEY = [*BOUNDS, "from_us", "to_us"]
_PART_KEY = [*BOUNDS, "slot"]


def compute_request_statistics(
    boxes: DataFrame, nodes: DataFrame, values: DataFrame
) -> DataFrame:
    """Return each box's value count, distinct node count, and mean and max hs over its period."""
    boxes = boxes.select(
        "box_id",
        *BOUNDS,
        F.coalesce(F.unix_micros("time_from"), F.lit(_EARLIEST)).alias("from_us"),
        F.coalesce(F.unix_micros("time_to"), F.lit(_LATEST)).alias("to_us"),
    )
    boxes = materialize(boxes)
    request_slots, n_request_slots = materialize_with_count(
        _explode_request_slots(boxes)
    )
    partial_stats, n_partial_stats = materialize_with_count(
        _aggregate_parts(request_slots.select(_PART_KEY), nodes, values)
    )

    is_first_in_period = F.isnull("previous_us") | (
        F.col("previous_us") < F.col("from_us")
    )
    request_stats = (
        sized_join(
            request_slots, n_request_slots, partial_stats, n_partial_stats, _PART_KEY
        )
        .where(_is_in_period())
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.sum(F.when(is_first_in_period, F.col("n_nodes"))).alias("n_nodes"),
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("mean_hs"),
            F.max("peak").alias("max_hs"),
        )
    )
    return (
        lookup_join(boxes, request_stats, _REQUEST_KEY)
        .drop(*_REQUEST_KEY)
        .fillna(0, ["n_nodes", "n_values"])
    )


def _explode_request_slots(boxes: DataFrame) -> DataFrame:
    """Return one row per distinct request and required `slot`, dropping requests that can't match."""
    first_block = _time_block("from_us")
    last_block = _time_block("to_us")
    slots = F.array(
        F.when(last_block - first_block > 1, F.lit(_TOTALS_SLOT)),
        F.when(F.col("from_us") > _EARLIEST, first_block),
        F.when((F.col("to_us") < _LATEST) & (last_block > first_block), last_block),
    )
    return (
        boxes.where(~is_reversed(BOUNDS) & (F.col("from_us") <= F.col("to_us")))
        .select(_REQUEST_KEY)
        .distinct()
        .withColumn("slot", F.explode(F.array_compact(slots)))
    )


def _aggregate_parts(
    box_slots: DataFrame, nodes: DataFrame, values: DataFrame
) -> DataFrame:
    """Aggregate the values of each box and slot across the nodes in that box.

    A tile is aggregated only for the slots in which some box uses the whole tile.
    """
    tree = build_node_tile_tree(nodes)
    tile_keys = ["level", "tile", "slot"]
    time_keys = ["at_us", "previous_us"]
    interior_tiles, boundary_nodes = tree.cover(
        materialize(box_slots.distinct()), BOUNDS, box_within(TILE_BOUNDS, BOUNDS)
    )
    interior_tiles, n_tiles = materialize_with_count(
        interior_tiles.select(*BOUNDS, *tile_keys)
    )
    slot_values, n_slot_values = materialize_with_count(
        _assign_slots(values)
        .join(tree.members.select("node_id", "place"), "node_id")
        .drop("node_id")
    )
    slot_values = slot_values.withColumn("n_nodes", F.lit(1))
    metrics = {name: F.sum(name) for name in ("n_nodes", "n", "total")} | {
        "peak": F.max("peak")
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]

    tile_values = slot_values.select("*", tree.memberships()).where("level > 0")
    filtered_values = repartition_by_row_count(
        prefilter_by_keys(tile_values, interior_tiles, n_tiles, tile_keys),
        n_slot_values,
        *tile_keys,
        *time_keys,
    )
    interior_stats = interior_tiles.join(
        filtered_values.groupBy(*tile_keys, *time_keys).agg(*agg_exprs).hint("merge"),
        tile_keys,
    )
    boundary_stats = boundary_nodes.join(
        repartition_by_row_count(slot_values, n_slot_values, "place", "slot").hint(
            "merge"
        ),
        ["place", "slot"],
    )
    columns = [*_PART_KEY, *time_keys, *metrics]
    combined_stats = interior_stats.select(columns).union(
        boundary_stats.select(columns)
    )
    return combined_stats.groupBy(*_PART_KEY, *time_keys).agg(*agg_exprs)


def _assign_slots(values: DataFrame) -> DataFrame:
    """Assign each node's values to their block's slot, and its block totals to the totals slot.

    `at_us` is the value's timestamp or the block's start. `previous_us` is the timestamp of the
    node's last value before that, if any.
    """
    block = _time_block("micros")
    node_window = Window.partitionBy("node_id").orderBy("micros")
    slots = F.stack(
        F.lit(2), block, "micros", F.lit(_TOTALS_SLOT), F.shiftleft(block, _BLOCK_BITS)
    )
    return (
        values.select("node_id", "hs", F.unix_micros("time_utc").alias("micros"))
        .withColumn("previous_us", F.lag("micros").over(node_window))
        .select("*", slots.alias("slot", "at_us"))
        .groupBy("node_id", "slot", "at_us")
        .agg(
            F.min_by("previous_us", "micros").alias("previous_us"),
            F.count("*").alias("n"),
            F.sum("hs").alias("total"),
            F.max("hs").alias("peak"),
        )
    )


def _is_in_period() -> Column:
    block = _time_block("at_us")
    is_totals_slot = F.col("slot") == _TOTALS_SLOT
    is_interior_block = (block > _time_block("from_us")) & (
        block < _time_block("to_us")
    )
    return F.when(is_totals_slot, is_interior_block).otherwise(
        F.expr("at_us BETWEEN from_us AND to_us")
    )


def _time_block(micros_column: str) -> Column:
    return F.shiftright(micros_column, _BLOCK_BITS)

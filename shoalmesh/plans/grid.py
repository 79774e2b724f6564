"""Spatial joins implemented as equi-joins on grid cells.

No single cell size suits a mesh whose triangles vary a thousandfold in size, or queries that range
from a pier to the whole world. A histogram of box sizes therefore selects a small hierarchy of
square grids. Each box is indexed on the grid that fits it (the build side, `hosts`), and points
and smaller boxes probe those grids (the probe side, `guests`). Each pair matches in exactly one
cell, so the result needs no deduplication.

The histogram also gives an upper bound on the rows per grid. Grids with few build rows, such as
those holding a handful of huge boxes, are broadcast. Only the remaining grids shuffle their probe
rows, with hot cells salted. Probe rows that would be replicated across several grids are first
prefiltered to the cells present on the build side.

Boxes are specified by column names and must have min <= max on each axis. Inputs are read more
than once, so pass materialized tables with fixed-width rows and distinct column names.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import BOUNDS, Box, boxes_intersect, in_range
from shoalmesh.plans.joins import prefilter_by_keys, sized_join
from shoalmesh.plans.limits import limit

# A box of size class k is at most 2**k degrees wide and high; grid k has cells of that size.
_FINEST_CLASS = -26
# Coordinates beyond this are clamped to the outermost cells, keeping cell indexes within 64 bits.
_MAP_EDGE = 512
# A box is never assigned to a grid more than this many classes finer than its own size class.
_MAX_REFINEMENT = 5
# Each grid adds one more copy of the probe side. To avoid an extra grid, size classes may share
# one within a budget of this many cells per box in the join, plus a fixed allowance.
_CELLS_PER_BOX_AMONG_BOXES = 2
_CELLS_PER_BOX_AMONG_POINTS = 8
_FREE_CELLS = 10_000
# A cell key keeps this many bits of the column and row indexes. Cells with colliding keys are too
# far apart for their contents to intersect, and the join only has one integer to sort or hash.
_KEY_BITS = 29


def join_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    x: str = "lon",
    y: str = "lat",
    box: Box = BOUNDS,
) -> DataFrame:
    """Join each point to every box that contains it, boundary included."""
    (box_table,) = _with_size_histograms((boxes, box))
    hosts = _GridHierarchy(box_table.sizes, _CELLS_PER_BOX_AMONG_POINTS).hosts(
        box_table
    )

    def assign_point_cells(grids: list[int]) -> DataFrame:
        replicated = points.withColumn(
            "_grid", F.expr(f"explode({_int_array_sql(grids)})")
        )
        return replicated.withColumn("_cell", _cell_key(_cell(x), _cell(y))).drop(
            "_grid"
        )

    spark = points.sparkSession
    grids = list(hosts.bounds)
    if hosts.bounds.total() <= limit(spark, "broadcastRows"):
        candidates = assign_point_cells(grids).join(
            F.broadcast(hosts.on(grids)), "_cell"
        )
    else:
        n_points = points.count()
        n_boxes = box_table.sizes.total()
        if n_points < n_boxes and n_points * len(grids) > limit(spark, "broadcastRows"):
            # Replicated points are cheaper to shuffle than boxes here, so use more grids.
            hosts = _GridHierarchy(box_table.sizes, n_points / n_boxes).hosts(box_table)
        candidates = _join_on_cell(
            spark,
            hosts,
            _GridJoinSide(
                assign_point_cells, Counter(dict.fromkeys(hosts.bounds, n_points))
            ),
        )
    return candidates.where(in_range(x, y, box)).select(*points.columns, *boxes.columns)


def join_intersecting_boxes(
    left: DataFrame,
    left_box: Box,
    right: DataFrame,
    right_box: Box,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join left and right rows that have equal `keys` and whose boxes overlap or touch."""
    left_boxes, right_boxes = _with_size_histograms(
        (left, left_box), (right, right_box)
    )
    hierarchy = _GridHierarchy(
        left_boxes.sizes + right_boxes.sizes, _CELLS_PER_BOX_AMONG_BOXES
    )
    left_build_pairs = hierarchy.pairs(
        left_boxes, right_boxes, same_grid=True, keys=keys
    )
    right_build_pairs = hierarchy.pairs(
        right_boxes, left_boxes, same_grid=False, keys=keys
    )
    columns = dict.fromkeys(left.columns + right.columns)
    return left_build_pairs.unionByName(right_build_pairs).select(*columns)


def self_join_intersecting_boxes(
    table: DataFrame, id_col: str, right_prefix: str
) -> DataFrame:
    """Return each unordered pair of distinct rows whose boxes overlap or touch, exactly once.

    Boxes are in the columns xmin to ymax. The second row's columns are prefixed with `right_prefix`.
    """
    (left_boxes,) = _with_size_histograms((table, BOUNDS))
    renamed = table.toDF(*(right_prefix + name for name in table.columns))
    right_boxes = _BoxTable(renamed, Box.named(right_prefix), left_boxes.sizes)
    pairs = _GridHierarchy(left_boxes.sizes, _CELLS_PER_BOX_AMONG_BOXES).pairs(
        left_boxes, right_boxes, same_grid=True
    )
    is_canonical_pair = F.col("_away") | (F.col(id_col) < F.col(right_prefix + id_col))
    return pairs.where(is_canonical_pair).select(*table.columns, *renamed.columns)


class _BoxTable(NamedTuple):
    """A table of boxes with its row count per size class."""

    table: DataFrame
    box: Box
    sizes: Counter


class _GridJoinSide(NamedTuple):
    """One side of a grid join.

    `on` returns its rows keyed by `_cell` for the given grids. `bounds` holds an upper bound on
    the row count per grid.
    """

    on: Callable[[list[int]], DataFrame]
    bounds: Counter


class _GridHierarchy:
    """Assigns each size class to the grid on which its boxes are indexed."""

    def __init__(self, sizes: Counter, cells_per_box: float):
        cell_budget = _FREE_CELLS + cells_per_box * sizes.total()
        self._homes: dict[int, int] = {}
        size_group: list[int] = []
        for size in sorted(sizes, reverse=True):
            grid = size + 1
            n_cells = sum(
                sizes[member] * _max_cells(member, grid)
                for member in [*size_group, size]
            )
            if size_group and (
                n_cells > cell_budget or size_group[0] - grid > _MAX_REFINEMENT
            ):
                size_group = []
            size_group.append(size)
            self._homes.update(dict.fromkeys(size_group, grid))

    def hosts(self, boxes: _BoxTable) -> _GridJoinSide:
        """Return the build side, with each box exploded into the cells of its assigned grid."""

        def assign_build_cells(grids: list[int]) -> DataFrame:
            gridded = self._on_grids(
                boxes, grids, lambda assigned_grid, grid: grid == assigned_grid
            )
            return _explode_to_cells(gridded, boxes.box, "_host_past").drop("_away")

        row_bounds = Counter()
        for size, count in boxes.sizes.items():
            row_bounds[self._homes[size]] += count * _max_cells(size, self._homes[size])
        return _GridJoinSide(assign_build_cells, row_bounds)

    def pairs(
        self,
        build_boxes: _BoxTable,
        probe_boxes: _BoxTable,
        same_grid: bool,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return intersecting pairs whose probe box is assigned to a finer grid than the build box.

        If `same_grid` is set, pairs assigned to the same grid are included too.
        """

        def should_probe(assigned_grid: int, grid: int) -> bool:
            return grid > assigned_grid or (same_grid and grid == assigned_grid)

        def assign_probe_cells(grids: list[int]) -> DataFrame:
            gridded = self._on_grids(probe_boxes, grids, should_probe)
            return _explode_to_cells(gridded, probe_boxes.box, "_guest_past")

        hosts = self.hosts(build_boxes)
        row_bounds = Counter()
        for size, count in probe_boxes.sizes.items():
            for grid in hosts.bounds:
                row_bounds[grid] += (
                    should_probe(self._homes[size], grid)
                    * count
                    * _max_cells(size, grid)
                )
        # To avoid duplicates, keep only the first shared cell: the only one where, on each axis,
        # at least one of the two boxes starts.
        is_first_shared_cell = F.expr("_host_past & _guest_past = 0")
        candidates = _join_on_cell(
            build_boxes.table.sparkSession,
            hosts,
            _GridJoinSide(assign_probe_cells, row_bounds),
            keys,
        )
        return candidates.where(
            is_first_shared_cell & boxes_intersect(build_boxes.box, probe_boxes.box)
        )

    def _on_grids(
        self,
        boxes: _BoxTable,
        grids: list[int],
        include_grid: Callable[[int, int], bool],
    ) -> DataFrame:
        """Return one row per box and `_grid` for which `include_grid(assigned_grid, grid)` is true.

        `_away` flags rows whose `_grid` is not the box's assigned grid.
        """
        size_classes = range(_FINEST_CLASS, max(self._homes, default=_FINEST_CLASS) + 1)
        assigned_grids = [self._homes.get(size, size) for size in size_classes]
        grids_sql = ", ".join(
            _int_array_sql(g for g in grids if include_grid(assigned, g))
            for assigned in assigned_grids
        )
        return (
            boxes.table.withColumn("_class", _size_class(boxes.box) - _FINEST_CLASS)
            .withColumn("_grid", F.expr(f"explode_outer(array({grids_sql})[_class])"))
            .where("_grid IS NOT NULL")
            .withColumn(
                "_away", F.expr(f"_grid != {_int_array_sql(assigned_grids)}[_class]")
            )
            .drop("_class")
        )


def _join_on_cell(
    spark: SparkSession,
    hosts: _GridJoinSide,
    guests: _GridJoinSide,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join the build and probe sides on `_cell`, broadcasting the sparsest grids when worthwhile."""

    def join_grids(grids: list[int]) -> DataFrame:
        n_build, n_probe = (
            sum(side.bounds[grid] for grid in grids) for side in (hosts, guests)
        )
        build_df = hosts.on(grids)
        probe_df = guests.on(grids)
        if len(grids) > 1 and limit(spark, "broadcastRows") < n_build < n_probe:
            probe_df = prefilter_by_keys(probe_df, build_df, n_build, ["_cell"])
        return sized_join(probe_df, n_probe, build_df, n_build, ["_cell", *keys])

    grids = sorted(hosts.bounds, key=hosts.bounds.get)
    running_totals = accumulate(hosts.bounds[grid] for grid in grids)
    n_sparse = sum(total <= limit(spark, "broadcastRows") for total in running_totals)
    if 0 < n_sparse < len(grids) and guests.bounds.total() > limit(spark, "taskRows"):
        return join_grids(grids[:n_sparse]).unionByName(join_grids(grids[n_sparse:]))
    return join_grids(grids)


def _with_size_histograms(*sides: tuple[DataFrame, Box]) -> list[_BoxTable]:
    """Count each table's boxes per size class (at most 37 classes) in a single job."""
    size_class_dfs = (
        table.select(F.lit(index).alias("side"), _size_class(box).alias("size"))
        for index, (table, box) in enumerate(sides)
    )
    box_tables = [_BoxTable(table, box, Counter()) for table, box in sides]
    histogram = reduce(DataFrame.union, size_class_dfs).groupBy("side", "size").count()
    for side, size, count in histogram.collect():
        box_tables[side].sizes[size] = count
    return box_tables


def _max_cells(size: int, grid: int) -> int:
    return (2 ** max(size - grid, 0) + 1) ** 2


def _explode_to_cells(table: DataFrame, box: Box, flags_col: str) -> DataFrame:
    """Explode each box into one row per cell it covers.

    `flags_col` is a bitmask: 1 marks cells after the box's first column, 2 after its first row.
    """
    cell_range = Box.named("_cell_")
    return (
        table.withColumns(
            {name: F.expr(_cell(bound)) for name, bound in zip(cell_range, box)}
        )
        .withColumn("_column", F.explode(F.sequence(cell_range.xmin, cell_range.xmax)))
        .withColumn("_row", F.explode(F.sequence(cell_range.ymin, cell_range.ymax)))
        .withColumns(
            {
                "_cell": _cell_key("_column", "_row"),
                flags_col: F.expr(
                    f"int(_column > {cell_range.xmin}) + 2 * int(_row > {cell_range.ymin})"
                ),
            }
        )
        .drop("_grid", "_column", "_row", *cell_range)
    )


def _size_class(box: Box) -> Column:
    xmin, ymin, xmax, ymax = map(_clamp_coordinate_sql, box)
    size = f"greatest({xmax} - {xmin}, {ymax} - {ymin}, pow(2, {_FINEST_CLASS}))"
    return F.expr(f"int(ceil(log2({size})))")


def _cell_key(column: str, row: str) -> Column:
    mask = 2**_KEY_BITS - 1
    grid_bits = f"shiftleft(bigint(_grid), {2 * _KEY_BITS})"
    return F.expr(
        f"{grid_bits} | shiftleft({column} & {mask}, {_KEY_BITS}) | ({row} & {mask})"
    )


def _cell(coordinate: str) -> str:
    finest_index = f"floor({_clamp_coordinate_sql(coordinate)} * {2**-_FINEST_CLASS})"
    return f"shiftright({finest_index}, _grid + {-_FINEST_CLASS})"


def _clamp_coordinate_sql(coordinate: str) -> str:
    return f"least(greatest({coordinate}, -{_MAP_EDGE}D), {_MAP_EDGE}D)"


def _int_array_sql(values: Iterable[int]) -> str:
    return f"cast(array({', '.join(map(str, values))}) AS array<int>)"

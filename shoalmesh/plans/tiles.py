"""A hierarchical spatial index for aggregating over large boxes without scanning their contents.

Members are ordered along a Hilbert curve and recursively grouped into tiles, each with a bounding
box and precomputed sums. A query box uses the sums of the largest tiles it fully contains, and
tests individual members only in tiles on its boundary. Query cost therefore scales with the box's
perimeter rather than the number of members inside it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalmesh.functions.boxes import Box, boxes_intersect, union_extent
from shoalmesh.plans.curve import with_hilbert_index
from shoalmesh.plans.grid import join_intersecting_boxes
from shoalmesh.plans.joins import join_with_known_right_count
from shoalmesh.plans.ordering import assign_row_numbers
from shoalmesh.plans.scratch import materialize

TILE_BOUNDS = Box.named("tile_")
_SEARCH_BOUNDS = Box.named("_reach_")

# Each tile has up to 2**6 children. Levels are added until the top one fits in _MAX_TOP_TILES.
_BITS_PER_LEVEL = 6
_MAX_TOP_TILES = 2048


class TileTree:
    """A tile hierarchy over a table of points or boxes, with bounds given as columns or names.

    `members` is the input table with its Hilbert-order row number in `place`. Each tile has a
    `level` (starting at 1), an ID in `tile`, the `TILE_BOUNDS` columns, a member count in
    `n_members` and the sums of the columns listed in `summed`.
    """

    def __init__(
        self, table: DataFrame, bounds: Box, id_col: str, summed: Sequence[str] = ()
    ):
        xmin, ymin, xmax, ymax = bounds.columns()
        centroids_df = table.withColumns(
            {"_x": (xmin + xmax) / 2, "_y": (ymin + ymax) / 2}
        )
        indexed_df = with_hilbert_index(centroids_df, "_curve", "_x", "_y").drop(
            "_x", "_y"
        )
        ranked_df, self._n_members = assign_row_numbers(
            indexed_df, ["_curve", id_col], "place"
        )
        self.members = ranked_df.drop("_curve")
        self._bounds = bounds

        sums = [F.sum(name).alias(name) for name in ("n_members", *summed)]
        leaf_cols = (
            F.expr("place AS tile"),
            F.expr("1L AS n_members"),
            *bounds.aliased("tile_"),
        )
        level_df = self.members.select(*leaf_cols, *summed)
        self._levels: dict[int, DataFrame] = {}
        while not self._levels or self._n_tiles(len(self._levels)) > _MAX_TOP_TILES:
            by_parent = level_df.groupBy(_parent_tile_id("tile").alias("tile"))
            level_df = materialize(
                by_parent.agg(*union_extent(TILE_BOUNDS).aliased("tile_"), *sums)
            )
            self._levels[len(self._levels) + 1] = level_df

    def cover(
        self, boxes: DataFrame, search_bounds: Box, is_contained: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return boxes joined to fully contained tiles, and to the remaining intersecting members.

        `search_bounds` names each box's ordered (min <= max) bounds, and `is_contained` is a
        predicate on the box columns and `TILE_BOUNDS`. Each member is covered at most once per
        box. `boxes` is scanned more than once.
        """
        top_level = len(self._levels)
        matches_df = join_intersecting_boxes(
            boxes, search_bounds, self._levels[top_level], TILE_BOUNDS
        )
        contained_dfs = []
        for level in range(top_level, 0, -1):
            matches_df = materialize(matches_df)
            contained_dfs.append(
                matches_df.where(is_contained).withColumn("level", F.lit(level))
            )
            matches_df = self._descend(
                matches_df.where(~is_contained).select(*boxes.columns, "tile"),
                search_bounds,
                level,
            )
        return reduce(DataFrame.unionByName, contained_dfs), matches_df

    def touching(
        self, shapes: DataFrame, search_bounds: Box, tile_filter: Column | None = None
    ) -> DataFrame:
        """Join shapes to members whose bounds intersect theirs, shuffling each member once.

        `tile_filter` is a predicate on the shape columns and `TILE_BOUNDS`. Tiles that fail it are
        pruned, so a long, thin shape scans only nearby members instead of its whole bounding box.
        """
        top_level = len(self._levels)
        bounded_df = shapes.withColumns(
            dict(zip(_SEARCH_BOUNDS, search_bounds.columns()))
        )
        matches_df = join_intersecting_boxes(
            bounded_df, _SEARCH_BOUNDS, self._levels[top_level], TILE_BOUNDS
        )
        for level in range(top_level, 0, -1):
            candidates_df = (
                matches_df if tile_filter is None else matches_df.where(tile_filter)
            ).select(*shapes.columns, "tile")
            matches_df = self._descend(materialize(candidates_df), search_bounds, level)
        return matches_df

    def memberships(self) -> Column:
        """Return a generator column of (level, tile): `place` at level 0, then each ancestor."""
        shifts = (level * _BITS_PER_LEVEL for level in range(len(self._levels) + 1))
        tile_ids = F.array(*(F.shiftright("place", shift) for shift in shifts))
        return F.posexplode(tile_ids).alias("level", "tile")

    def _descend(
        self, candidates_df: DataFrame, search_bounds: Box, level: int
    ) -> DataFrame:
        """Join each row to the children of its `tile` at `level` that intersect `search_bounds`."""
        if level > 1:
            children_df = self._levels[level - 1].withColumn(
                "_parent", _parent_tile_id("tile")
            )
            bounds = TILE_BOUNDS
        else:
            children_df = self.members.withColumn("_parent", _parent_tile_id("place"))
            bounds = self._bounds
        candidates_df = candidates_df.withColumnRenamed("tile", "_parent")
        joined_df = join_with_known_right_count(
            candidates_df, children_df, self._n_tiles(level - 1), ["_parent"]
        )
        return joined_df.where(boxes_intersect(bounds, search_bounds)).drop("_parent")

    def _n_tiles(self, level: int) -> int:
        return (self._n_members >> level * _BITS_PER_LEVEL) + 1


def _parent_tile_id(id_col: str) -> Column:
    return F.shiftright(id_col, _BITS_PER_LEVEL)

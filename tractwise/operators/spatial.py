"""Points, bounding boxes and spatial joins between them.

A range join has no equi-join key, so Spark would compare every point with every box. Instead, both
sides are mapped to grid cells and joined on the cell, and the exact predicate is evaluated only on
the resulting candidate pairs.

No single cell size suits all boxes, since one outlier can stretch a box across the whole map. The
grid is therefore hierarchical, with each level eight times coarser than the previous one, and each
box is assigned to the level where it is a few cells wide. Regardless of its size, a box is thus
replicated a bounded number of times and yields few false positives. Each point probes one cell on
each level in use.

Box bounds are inclusive on all sides. Boxes may overlap or consist of a single point.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column, is_decimal, nan_to_null
from tractwise.operators.frames import union_all
from tractwise.operators.joins import salted_join
from tractwise.settings import BROADCAST_BYTES, CROWDED_CELL_BOXES
from tractwise.storage import materialize

POINT_COLUMNS = ["latitude", "longitude"]
BOUNDS_COLUMNS = ["min_lat", "max_lat", "min_long", "max_long"]

_CELL_KEY = ["_cell_size", "_row", "_column"]
_LEVEL_RATIO = 8.0

# Maximum cells a box spans per axis, and the higher lengthwise limit for very long, thin boxes.
_CELLS_ACROSS = 4
_MAX_CELLS_ALONG = 1024

# Size of one (box, cell) entry in a broadcast hash table, excluding the area name.
_CELL_ENTRY_BYTES = 112

# Coordinates beyond this limit are clamped to the outermost cells, which keeps cell indices within
# 64 bits. It also caps the grid at 20 levels.
_MAX_GRID_COORDINATE = 2.0**30
_MIN_CELL_SIZE = _LEVEL_RATIO**-8


def filter_valid_coordinates(events_df: DataFrame) -> DataFrame:
    """Keep events whose latitude and longitude are decimal strings, and cast both to double."""
    valid_df = events_df.filter(is_decimal("latitude") & is_decimal("longitude"))
    return valid_df.withColumns(
        {name: F.col(name).try_cast("double") for name in POINT_COLUMNS}
    )


def count_by_point(events_df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate events with string coordinates to a ``count`` per point and ``by``.

    Pre-aggregating before a spatial join reduces an address with millions of events to one row.
    """
    return filter_valid_coordinates(events_df).groupBy(*POINT_COLUMNS, *by).count()


def compute_bounding_boxes(points_df: DataFrame, area_col: Column | str) -> DataFrame:
    """Compute each area's point count and bounding box. The bounds ignore null and NaN."""
    latitude = nan_to_null("latitude")
    longitude = nan_to_null("longitude")
    return points_df.groupBy(area_col).agg(
        F.count("*").alias("point_count"),
        F.min(latitude).alias("min_lat"),
        F.max(latitude).alias("max_lat"),
        F.min(longitude).alias("min_long"),
        F.max(longitude).alias("max_long"),
    )


class BoxIndex:
    """Reusable grid index for joins against bounding boxes. Boxes with nulls are dropped."""

    def __init__(self, boxes_df: DataFrame, area_col: str):
        self.area = area_col
        self.boxes = materialize(boxes_df.select(area_col, *BOUNDS_COLUMNS).dropna())
        self._sized = self.boxes.withColumn("_cell_size", _choose_cell_size(self.boxes))

        entry_bytes = _CELL_ENTRY_BYTES + F.octet_length(
            as_column(area_col).cast("string")
        )
        level_stats = (
            _explode_to_cells(self._sized)
            .groupBy(*_CELL_KEY)
            .agg(F.sum(entry_bytes).alias("bytes"), F.count("*").alias("boxes"))
            .groupBy("_cell_size")
            .agg(F.sum("bytes").alias("bytes"), F.max("boxes"))
            .collect()
        )

        # Broadcast levels in ascending byte size while they fit the budget. This covers the few
        # very large boxes, whose cells contain most points. The remaining levels are shuffled, as
        # are levels with a skewed cell, whose candidate pairs must be spread across tasks.
        budget = BROADCAST_BYTES.get(boxes_df.sparkSession)
        self._broadcast_levels: list[float] = [] if level_stats else [_MIN_CELL_SIZE]
        self._shuffled_levels: list[float] = []
        for cell_size, size_bytes, max_boxes_per_cell in sorted(
            level_stats, key=lambda level: level.bytes
        ):
            if size_bytes <= budget and max_boxes_per_cell <= CROWDED_CELL_BOXES.get(
                boxes_df.sparkSession
            ):
                budget -= size_bytes
                self._broadcast_levels.append(cell_size)
            else:
                self._shuffled_levels.append(cell_size)

    def candidates(self, points_df: DataFrame) -> DataFrame:
        """Pair each point with the area and bounds of every box that shares a grid cell with it.

        If any level is shuffled, the points are read up to three times, so a pruned scan is a
        suitable input.
        """

        def build_probes(cell_sizes: list[float]) -> DataFrame:
            return points_df.withColumn(
                "_cell_size", F.explode(F.lit(cell_sizes))
            ).withColumns(
                {"_row": _cell_index("latitude"), "_column": _cell_index("longitude")}
            )

        return self._meet(build_probes).drop(*_CELL_KEY)

    def join_points(self, points_df: DataFrame) -> DataFrame:
        """Inner-join each point to every box that contains it, adding the box's area column."""
        return (
            self.candidates(points_df)
            .filter(F.col("latitude").between(F.col("min_lat"), F.col("max_lat")))
            .filter(F.col("longitude").between(F.col("min_long"), F.col("max_long")))
            .drop(*BOUNDS_COLUMNS)
        )

    def totals(self, counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the result of :func:`count_by_point` per area and ``by``.

        A point is counted in every box that contains it. Points outside all boxes are dropped.
        """
        joined_df = self.join_points(
            materialize(counts_df) if self._shuffled_levels else counts_df
        )
        return joined_df.groupBy(self.area, *by).agg(F.sum("count").alias("count"))

    def overlaps(self) -> DataFrame:
        """Return each pair of intersecting boxes as ``area_a`` < ``area_b`` and their intersection.

        Each box probes its own level and all coarser ones. A pair is kept only in the cell that
        contains the lower corner of the intersection, which avoids a shuffle to deduplicate.
        """
        probe_box = F.struct(
            as_column(self.area).alias("area"), "_cell_size", *BOUNDS_COLUMNS
        )

        def build_probes(cell_sizes: list[float]) -> DataFrame:
            box_levels_df = (
                self._sized.select(probe_box.alias("seeker"), *BOUNDS_COLUMNS)
                .withColumn("_cell_size", F.explode(F.lit(cell_sizes)))
                .filter(F.col("_cell_size") >= F.col("seeker._cell_size"))
            )
            return _explode_to_cells(box_levels_df).select("seeker", *_CELL_KEY)

        probe_area = F.col("seeker.area")
        indexed_area = as_column(self.area)
        intersections_df = (
            self._meet(build_probes)
            .filter(
                (F.col("_cell_size") > F.col("seeker._cell_size"))
                | (probe_area < indexed_area)
            )
            .select(
                F.least(probe_area, indexed_area).alias("area_a"),
                F.greatest(probe_area, indexed_area).alias("area_b"),
                F.greatest("seeker.min_lat", "min_lat").alias("min_lat"),
                F.least("seeker.max_lat", "max_lat").alias("max_lat"),
                F.greatest("seeker.min_long", "min_long").alias("min_long"),
                F.least("seeker.max_long", "max_long").alias("max_long"),
                *_CELL_KEY,
            )
        )
        return intersections_df.filter(
            (F.col("min_lat") <= F.col("max_lat"))
            & (F.col("min_long") <= F.col("max_long"))
            & (_cell_index("min_lat") == F.col("_row"))
            & (_cell_index("min_long") == F.col("_column"))
        ).drop(*_CELL_KEY)

    def _meet(self, build_probes: Callable[[list[float]], DataFrame]) -> DataFrame:
        """Join the rows from ``build_probes(cell_sizes)`` to the indexed boxes on the grid cell."""

        def build_box_cells(cell_sizes: list[float]) -> DataFrame:
            return _explode_to_cells(
                self._sized.filter(F.col("_cell_size").isin(cell_sizes))
            )

        joined_dfs = []
        if broadcast_levels := self._broadcast_levels:
            joined_dfs.append(
                build_probes(broadcast_levels).join(
                    F.broadcast(build_box_cells(broadcast_levels)), _CELL_KEY
                )
            )
        if shuffled_levels := self._shuffled_levels:
            # A floating-point join key would make Spark shuffle the salted probe side twice.
            level = F.round(F.log(_LEVEL_RATIO, "_cell_size")).cast("int")
            probes_df = build_probes(shuffled_levels).withColumn("_level", level)
            boxes_df = (
                build_box_cells(shuffled_levels)
                .withColumn("_level", level)
                .drop("_cell_size")
            )
            joined_dfs.append(
                salted_join(probes_df, boxes_df, ["_level", "_row", "_column"]).drop(
                    "_level"
                )
            )
        return union_all(joined_dfs)


def _choose_cell_size(boxes_df: DataFrame) -> Column:
    """Return the cell size of the grid level to assign each box to.

    The size scales with the box's longer side up to the median longer side, and with its shorter
    side beyond that. Otherwise a thin box spanning the map would get cells so large that every
    point became a candidate.
    """
    height = _clamp_to_grid("max_lat") - _clamp_to_grid("min_lat")
    width = _clamp_to_grid("max_long") - _clamp_to_grid("min_long")
    long_side = F.greatest(height, width)
    short_side = F.least(height, width)
    median_long_side = boxes_df.agg(
        F.percentile_approx(F.when(long_side > 0, long_side), 0.5, 100)
    ).first()[0]
    target_size = F.greatest(
        F.greatest(short_side, F.least(long_side, F.lit(median_long_side)))
        / _CELLS_ACROSS,
        long_side / _MAX_CELLS_ALONG,
        F.lit(_MIN_CELL_SIZE),
    )
    return F.pow(_LEVEL_RATIO, F.ceil(F.log(_LEVEL_RATIO, target_size)))


def _clamp_to_grid(coordinate: str) -> Column:
    return F.expr(
        f"greatest(least({coordinate}, {_MAX_GRID_COORDINATE}D), -{_MAX_GRID_COORDINATE}D)"
    )


def _cell_index(coordinate: str) -> Column:
    return F.floor(_clamp_to_grid(coordinate) / as_column("_cell_size"))


def _explode_to_cells(boxes_df: DataFrame) -> DataFrame:
    """Explode each box into one row per cell it intersects on the level given by ``_cell_size``."""
    row_indices = F.sequence(_cell_index("min_lat"), _cell_index("max_lat"))
    column_indices = F.sequence(_cell_index("min_long"), _cell_index("max_long"))
    return boxes_df.withColumn("_row", F.explode(row_indices)).withColumn(
        "_column", F.explode(column_indices)
    )

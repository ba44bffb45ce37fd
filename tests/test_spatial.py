import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tractwise.operators.frames import create_local_df
from tractwise.operators.spatial import BoxIndex, count_by_point
from tractwise.settings import BROADCAST_BYTES, CROWDED_CELL_BOXES, HOT_KEY_ROWS

BOX_SCHEMA = (
    "area string, min_lat double, max_lat double, min_long double, max_long double"
)
POINT_SCHEMA = "id int, latitude double, longitude double"


def generate_boxes_and_points(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate bounding boxes from zero-area to unbounded, and points that often lie on their edges."""
    rng = random.Random(seed)

    def random_interval() -> tuple[float, float]:
        low = rng.randrange(-64, 64) / 16
        return low, low + rng.choice([0, 0, 1e-9, 0.01, 1 / 16, 0.5, 0.5, 1, 4, 300])

    boxes = [
        (f"box{i:03d}", *random_interval(), *random_interval()) for i in range(150)
    ]
    boxes.append(("everything", -math.inf, math.inf, -1e300, 1e300))
    coords = [(rng.choice(box[1:3]), rng.choice(box[3:])) for box in boxes[:-1]]
    coords += [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(200)]
    coords += [(1e299, -1e299), (0.0, 1e301)]
    points = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    return boxes, points + points[:20]


@pytest.fixture(
    params=[2**30, 20_000, -1], ids=["all levels", "some levels", "no level"]
)
def broadcast_levels(request, configure):
    configure(BROADCAST_BYTES.key, request.param)


@pytest.mark.parametrize("seed", [1, 2])
def test_grid_join_matches_brute_force(spark, broadcast_levels, seed):
    boxes, points = generate_boxes_and_points(seed)
    index = BoxIndex(create_local_df(spark, boxes, BOX_SCHEMA), "area")
    joined_df = index.join_points(create_local_df(spark, points, POINT_SCHEMA))
    assert "NestedLoop" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        [
            (point_id, latitude, longitude, area)
            for point_id, latitude, longitude in points
            for area, south, north, west, east in boxes
            if south <= latitude <= north and west <= longitude <= east
        ],
    )


def test_overlaps_match_brute_force(spark, broadcast_levels):
    boxes, _ = generate_boxes_and_points(3)
    intersections = [
        (a[0], b[0], max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3]), min(a[4], b[4]))
        for a, b in combinations(sorted(boxes), 2)
    ]
    overlaps_df = BoxIndex(create_local_df(spark, boxes, BOX_SCHEMA), "area").overlaps()
    expected = [
        pair for pair in intersections if pair[2] <= pair[3] and pair[4] <= pair[5]
    ]
    assert_same_rows(overlaps_df, expected)


def test_skewed_cell_is_distributed_across_partitions(spark, configure, tmp_path):
    configure(CROWDED_CELL_BOXES.key, 100)
    configure(HOT_KEY_ROWS.key, 200)
    boxes = [(str(n), 0.01, 0.02 + n / 1e6, 0.01, 0.02) for n in range(1500)]
    points = [(n, 0.02 + n / 1e5, 0.015) for n in range(200)]
    create_local_df(spark, points, POINT_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "points")
    )
    index = BoxIndex(create_local_df(spark, boxes, BOX_SCHEMA), "area")
    joined_df = index.join_points(spark.read.parquet(str(tmp_path / "points")))
    assert "FileScan parquet" in get_physical_plan(joined_df)
    pairs_pdf = (
        joined_df.select("id", "area", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    expected = [
        (point[0], box[0]) for point in points for box in boxes if point[1] <= box[2]
    ]
    assert sorted(zip(pairs_pdf.id, pairs_pdf.area)) == sorted(expected)
    assert pairs_pdf.task.value_counts().max() < len(pairs_pdf) / 2


def test_index_yields_few_false_positive_candidates(spark):
    coords = [(float(row), float(column)) for row in range(40) for column in range(40)]
    tiles = [(south, south + 0.9, west, west + 0.9) for south, west in coords]
    point_boxes = [(south, south, west, west) for south, west in coords]
    thin_boxes = [(row + 0.4, row + 0.6, -200.0, 40.0) for row in range(40)]
    all_bounds = [*tiles, *point_boxes, *thin_boxes, (-1e6, 1e6, -1e6, 1e6)]
    boxes_df = create_local_df(
        spark, [(str(i), *bounds) for i, bounds in enumerate(all_bounds)], BOX_SCHEMA
    )
    points_df = create_local_df(
        spark, [(0, y + 0.5, x + 0.5) for y, x in coords], POINT_SCHEMA
    )
    index = BoxIndex(boxes_df, "area")
    assert index.join_points(points_df).count() == 3 * len(coords)
    assert index.candidates(points_df).count() <= 4 * len(coords)


def test_totals_count_event_in_every_containing_box(spark):
    boxes = [
        ("a", 0.0, 1.0, 0.0, 1.0),
        ("b", 1.0, 2.0, 1.0, 2.0),
        ("spot", 5.0, 5.0, 5.0, 5.0),
        ("incomplete", 0.0, 9.0, None, None),
        (None, 0.0, 9.0, 0.0, 9.0),
    ]
    raw_coords = [
        ("1", "1.000"),
        (" 1.0", "1"),
        ("0.5", "0"),
        ("5", "5"),
        ("7", "7"),
        ("N/A", "1"),
    ]
    points_df = count_by_point(
        create_local_df(spark, raw_coords, "latitude string, longitude string")
    )
    totals_df = BoxIndex(create_local_df(spark, boxes, BOX_SCHEMA), "area").totals(
        points_df
    )
    assert_same_rows(totals_df, [("a", 3), ("b", 2), ("spot", 1)])


def test_empty_index_returns_no_matches(spark):
    index = BoxIndex(create_local_df(spark, [], BOX_SCHEMA), "area")
    assert index.join_points(
        create_local_df(spark, [(1, 0.0, 0.0)], POINT_SCHEMA)
    ).isEmpty()
    assert index.overlaps().isEmpty()

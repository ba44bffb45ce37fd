"""Assign events to census tracts by their coordinates.

A tract is approximated by the bounding box of its block points. Boxes overlap and leave gaps, so
an event is counted in every tract whose box contains it, and is excluded if none does. Two of the
jobs here measure the impact of this approximation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import code_prefix, parse_decimal, parse_year, per_thousand
from tractwise.operators.frames import union_all
from tractwise.operators.periods import filter_by_year_span
from tractwise.operators.ranking import top_k
from tractwise.operators.reshape import pivot_sum
from tractwise.operators.spatial import (
    POINT_COLUMNS,
    BoxIndex,
    compute_bounding_boxes,
    filter_valid_coordinates,
    count_by_point,
)
from tractwise.plans.boroughs import label_complaints
from tractwise.plans.city import COMPLAINT_EVENTS, EVICTION_EVENTS, TRACT_CODE_LENGTH
from tractwise.sources.schemas import CENSUS, CENSUS_BLOCK, CRIME, EVICTIONS
from tractwise.sources.tables import read_table
from tractwise.sources.versions import save_table
from tractwise.storage import materialize, resolve_work_dir

NUM_LARGEST_TRACTS = 15


def compute_tract_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's bounding box. Points without a block code form a null tract."""
    tract = code_prefix("blockcode", TRACT_CODE_LENGTH).alias("census_tract")
    return compute_bounding_boxes(read_table(spark, data_dir, CENSUS_BLOCK), tract)


def build_tract_index(spark: SparkSession, data_dir: str) -> BoxIndex:
    """Build a spatial index of the tract bounding boxes for point-in-box joins."""
    return BoxIndex(compute_tract_bounding_boxes(spark, data_dir), "census_tract")


def evictions_by_tract_year(evictions: DataFrame, tracts: BoxIndex) -> DataFrame:
    """Count evictions per tract and calendar year. Unparseable dates yield a null year."""
    points = count_by_point(evictions, [parse_year(EVICTION_EVENTS.date).alias("year")])
    totals = tracts.totals(points, ["year"])
    return totals.withColumnRenamed("count", "annual_evictions_x_census_tract")


def count_complaints_by_tract_label(
    complaints: DataFrame, tracts: BoxIndex
) -> DataFrame:
    """Count complaints since 2017 per tract and label (year and offence level)."""
    points = count_by_point(label_complaints(complaints), ["year_w_complaint"])
    totals = tracts.totals(points, ["year_w_complaint"])
    return totals.withColumnRenamed("count", "annual_complaints_x_census_tract")


def eviction_pivot(evictions: DataFrame, tracts: BoxIndex) -> DataFrame:
    """Pivot eviction counts per tract into one ``evictions_<year>`` column per observed year."""
    counts = evictions_by_tract_year(evictions, tracts)
    return pivot_sum(
        counts, "census_tract", "year", {"annual_evictions_x_census_tract": "evictions"}
    )


def complaint_pivot(complaints: DataFrame, tracts: BoxIndex) -> DataFrame:
    """Pivot tract counts into one ``complaints_<year>_<level>`` column per observed label."""
    counts = count_complaints_by_tract_label(complaints, tracts)
    return pivot_sum(
        counts,
        "census_tract",
        "year_w_complaint",
        {"annual_complaints_x_census_tract": "complaints"},
    )


def tract_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bounding box per tract, ordered by descending block point count."""
    return compute_tract_bounding_boxes(spark, data_dir).orderBy(
        F.desc("point_count"), "census_tract"
    )


def largest_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 tracts by block point count, with their bounding boxes."""
    boxes = compute_tract_bounding_boxes(spark, data_dir).filter(
        F.col("census_tract").isNotNull()
    )
    return top_k(boxes, NUM_LARGEST_TRACTS, [F.desc("point_count"), "census_tract"])


def overlapping_tract_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping tract box pairs and their intersection, where events are counted twice."""
    overlaps = build_tract_index(spark, data_dir).overlaps()
    return overlaps.withColumnsRenamed({"area_a": "tract_a", "area_b": "tract_b"})


def eviction_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evictions per coordinate pair."""
    points = count_by_point(read_table(spark, data_dir, EVICTIONS))
    return points.withColumnRenamed("count", "eviction_count_x_lat_long")


def complaint_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints since 2017 per coordinate pair, year and offence level."""
    complaints = label_complaints(read_table(spark, data_dir, CRIME))
    points = count_by_point(complaints, ["year_w_complaint"])
    return points.withColumnRenamed("count", "complaint_count_x_lat_long")


def complaints_in_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complaint with valid coordinates to every tract whose box contains it."""
    complaints = filter_valid_coordinates(read_table(spark, data_dir, CRIME)).select(
        "cmplnt_num", *POINT_COLUMNS
    )
    return build_tract_index(spark, data_dir).join_points(complaints)


def tract_year_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evictions per tract and calendar year. Unparseable dates yield a null year."""
    evictions = read_table(spark, data_dir, EVICTIONS)
    return evictions_by_tract_year(evictions, build_tract_index(spark, data_dir))


def tract_label_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints since 2017 per tract and label, such as '2019 - FELONY'."""
    complaints = read_table(spark, data_dir, CRIME)
    return count_complaints_by_tract_label(
        complaints, build_tract_index(spark, data_dir)
    )


def tract_eviction_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot eviction counts into one row per tract and one column per observed calendar year."""
    return eviction_pivot(
        read_table(spark, data_dir, EVICTIONS), build_tract_index(spark, data_dir)
    )


def tract_complaint_pivot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the tract-by-label complaint pivot and return it in long format, including zeros."""
    complaints = read_table(spark, data_dir, CRIME)
    pivoted = save_table(
        complaint_pivot(complaints, build_tract_index(spark, data_dir)),
        f"{resolve_work_dir(spark, 'pivot', work_dir)}/tract_complaints",
    )
    fields = pivoted.schema.fields[1:]
    labels = F.lit([field.metadata["level"] for field in fields]).cast("array<string>")
    counts = F.array(*[field.name for field in fields]).cast("array<bigint>")
    return pivoted.select(
        "census_tract", F.posexplode(counts).alias("index", "complaints")
    ).select(
        "census_tract",
        F.get(labels, "index").alias("label"),
        (F.col("index") + 1).alias("position"),
        "complaints",
    )


def tract_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by number of matching boxes; ``box_count`` is null for invalid coordinates."""
    points = materialize(
        union_all(
            read_table(spark, data_dir, source)
            .groupBy(*[parse_decimal(name).alias(name) for name in POINT_COLUMNS])
            .count()
            .withColumn("source", F.lit(source.name))
            for source in (CRIME, EVICTIONS)
        )
    )
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # Each point's box count starts at 0 (null if a coordinate is missing) and adds 1 per match.
    matches = (
        build_tract_index(spark, data_dir).join_points(points).drop("census_tract")
    )
    return (
        points.withColumn("boxes", F.when(has_coordinates, 0))
        .unionByName(matches.withColumn("boxes", F.lit(1)))
        .groupBy("source", *POINT_COLUMNS, "count")
        .agg(F.sum("boxes").cast("int").alias("box_count"))
        .groupBy("source", "box_count")
        .agg(F.sum("count").alias("row_count"))
    )


def tract_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-year evictions and complaints per 1,000 residents for every tract.

    Rates are null for tracts without a bounding box.
    """
    event_types = {"evictions": EVICTION_EVENTS, "complaints": COMPLAINT_EVENTS}
    events = union_all(
        filter_by_year_span(
            read_table(spark, data_dir, spec.source), spec.date, spec.years
        ).select(*POINT_COLUMNS, F.lit(name).alias("kind"))
        for name, spec in event_types.items()
    )
    tracts = build_tract_index(spark, data_dir)
    event_counts = (
        tracts.join_points(count_by_point(events, ["kind"]))
        .groupBy("census_tract")
        .agg(
            *[
                F.sum(F.when(F.col("kind") == name, F.col("count"))).alias(name)
                for name in event_types
            ]
        )
    )
    tract_counts = (
        tracts.boxes.select("census_tract")
        .join(event_counts, "census_tract", "left")
        .fillna(0)
    )
    return (
        read_table(spark, data_dir, CENSUS)
        .select(F.col("censustract").alias("census_tract"), "totalpop")
        .join(tract_counts, "census_tract", "left")
        .withColumns(
            {f"{name}_per_1000": per_thousand(name, "totalpop") for name in event_types}
        )
    )

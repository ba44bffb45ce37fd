"""Tests for table jobs that have no single reference SQL query, checked against pandas."""

import math
from collections import Counter
from itertools import product

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    ALL_SOURCES,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    run_reference_sql,
    write_tables,
)
from tractwise.functions import safe_names
from tractwise.jobs import JOBS
from tractwise.plans import ingest
from tractwise.sources.catalog import Database
from tractwise.sources.schemas import CRIME, RAW_SOURCES, Source
from tractwise.sources.versions import load_table


@pytest.fixture(scope="module", params=["small_city", "awkward_city"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_expected_df(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas(types_mapper=pd.ArrowDtype)


def load_expected_pivot(data_dir: str, name: str, prefix: str) -> pd.DataFrame:
    counts = load_expected_df(data_dir, name).dropna()
    index, level, value = counts.columns
    wide = (
        counts.pivot(index=index, columns=level, values=value)
        .fillna(0)
        .sort_index(axis=1)
    )
    return wide.set_axis(safe_names(prefix, wide.columns), axis=1).reset_index()


@pytest.fixture(scope="module")
def wide_tables(data_dir) -> dict[str, pd.DataFrame]:
    tracts = load_expected_df(data_dir, "labelled_tracts")
    outcomes = load_expected_df(data_dir, "borough_outcome_pivot")
    tract_evictions = load_expected_pivot(data_dir, "tract_year_evictions", "evictions")
    tract_complaints = load_expected_pivot(
        data_dir, "tract_label_complaints", "complaints"
    )
    borough_complaints = load_expected_pivot(
        data_dir, "borough_label_complaints", "complaints"
    )
    by_borough = tracts.merge(
        load_expected_df(data_dir, "borough_eviction_pivot")
    ).merge(borough_complaints)
    by_tract = tracts.merge(tract_evictions, how="left").merge(
        tract_complaints, how="left"
    )
    return {
        "tract_eviction_pivot": tract_evictions,
        "borough_complaint_pivot": borough_complaints,
        "abt_borough_wide": by_borough.merge(outcomes),
        "abt_tract_wide": by_tract.merge(outcomes),
        "abt_panel": load_expected_df(data_dir, "abt_panel"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "tract_eviction_pivot",
        "borough_complaint_pivot",
        "abt_borough_wide",
        "abt_tract_wide",
    ],
)
def test_wide_tables(spark, data_dir, wide_tables, name):
    result = JOBS[name](spark, data_dir)
    assert result.columns == list(wide_tables[name].columns)
    assert_same_rows(result, wide_tables[name])


def test_null_audit(spark, data_dir, wide_tables):
    table = wide_tables["abt_tract_wide"]
    expected = [
        (name, null_count, null_count / len(table), null_count > 0.05 * len(table))
        for name, null_count in table.isna().sum().items()
        if null_count
    ]
    audit = JOBS["abt_null_audit"](spark, data_dir).collect()
    assert_same_rows(audit, expected)
    assert audit == sorted(audit, key=lambda row: -row.null_count)


def test_missingness_patterns(spark, data_dir, wide_tables):
    patterns = Counter(
        (name, ",".join(sorted(row.index[row])), int(row.sum()))
        for name in ("abt_borough_wide", "abt_tract_wide", "abt_panel")
        for _, row in wide_tables[name].isna().iterrows()
    )
    expected = [(*pattern, row_count) for pattern, row_count in patterns.items()]
    assert_same_rows(JOBS["abt_missingness_patterns"](spark, data_dir), expected)


def test_feature_schema_profile(spark, data_dir):
    features = (
        load_expected_df(data_dir, "abt_encoded_export")
        .iloc[:, 3:]
        .drop(columns="childpoverty")
    )
    types = {"int32": "int", "int64": "bigint", "double": "double"}
    numeric = features.astype(float)
    before = numeric.isna().sum()
    after = numeric.fillna(numeric.median()).isna().sum()
    expected = [
        (
            position,
            name,
            types[str(features[name].dtype.pyarrow_dtype)],
            before[name],
            after[name],
        )
        for position, name in enumerate(features.columns, start=1)
    ]
    assert_same_rows(JOBS["feature_schema_profile"](spark, data_dir), expected)


def test_one_hot_column_sums_match_category_counts(spark, data_dir):
    levels = load_expected_df(data_dir, "category_levels").sort_values("position")
    encoded = JOBS["abt_learned_encoding"](spark, data_dir).toArrow().to_pandas()
    assert (
        encoded.iloc[:, 3 : 3 + len(levels)].sum().tolist() == levels.row_count.tolist()
    )


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    table = run_reference_sql(data_dir, "abt_panel").to_pandas()
    medians = JOBS["approx_feature_medians"](spark, data_dir).collect()
    assert len(medians) == 36
    for name, count, median in medians:
        values = table[name].dropna()
        assert count == len(values) and (median is None) == values.empty
        if count:
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.501 * count + 1
            )


def test_approx_distinct_locations_is_exact_at_low_cardinality(spark, data_dir):
    events = load_expected_df(data_dir, "readable_events").dropna(
        subset=["year", "latitude", "longitude"]
    )
    events["point"] = list(zip(events.latitude, events.longitude))
    points = events.groupby(["source", "borough", "year"], dropna=False).point
    expected = points.agg(["size", "nunique"]).reset_index()
    assert_same_rows(JOBS["approx_distinct_locations"](spark, data_dir), expected)


def test_eviction_preview_returns_100_rows_with_dates(spark, data_dir):
    preview = JOBS["eviction_preview"](spark, data_dir).collect()
    assert len(preview) == 100 and all(row.executed_date for row in preview)
    evictions = pq.read_table(f"{data_dir}/evictions.parquet")
    assert Counter(to_sorted_rows(preview)) <= Counter(to_sorted_rows(evictions))


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("abt_eviction_totals", lambda row: row.censustract),
        ("outcomes_with_school", lambda row: row.census_tract),
        ("tract_bounding_boxes", lambda row: -row.point_count),
    ],
)
def test_job_output_is_sorted(spark, small_city, name, key):
    keys = list(map(key, JOBS[name](spark, small_city).collect()))
    assert keys == sorted(keys)


def test_crime_sample_is_deterministic_two_percent_of_complaints(spark, city, tmp_path):
    sample = JOBS["crime_sample_table"](spark, city, str(tmp_path)).toArrow()
    complaints = pq.read_table(f"{city}/crime.parquet").select(sample.schema.names)
    assert sample.schema.names[-2:] == ["law_cat_cd", "borough"]
    assert abs(len(sample) - 0.02 * len(complaints)) < 4 * math.sqrt(
        0.02 * len(complaints)
    )
    normalized = [
        (*row[:-2], row[-2] or None, row[-1] or None)
        for row in to_sorted_rows(complaints)
    ]
    assert Counter(to_sorted_rows(sample)) <= Counter(normalized)
    assert_same_rows(JOBS["crime_sample_table"](spark, city, str(tmp_path)), sample)
    assert (
        load_table(spark, str(tmp_path / "reports" / "sample_bronx_misdemeanors"))
        .first()
        .passed
    )

    for source in ALL_SOURCES:
        name = f"{source.name}.parquet"
        table = sample if source is CRIME else pq.read_table(f"{city}/{name}")
        pq.write_table(table, tmp_path / name)
    for sampled_job, full_job in [
        ("sampled_complaint_panel", "borough_year_complaints"),
        ("abt_sampled_panel", "abt_panel"),
    ]:
        assert_same_rows(
            JOBS[sampled_job](spark, city), run_reference_sql(str(tmp_path), full_job)
        )


def test_duplicate_complaints_are_sampled_independently(spark, tmp_path):
    complaint = {"cmplnt_num": "1", "cmplnt_fr_dt": "1/1/2020"}
    input_dir = write_tables(tmp_path, {"crime": [complaint] * 20_000})
    panel = JOBS["sampled_complaint_panel"](spark, input_dir)
    assert panel.first().annual_complaint_counts == pytest.approx(400, abs=80)


def test_catalog_listing_includes_all_registered_tables(spark, small_city, tmp_path):
    (tmp_path / "notes").write_text("header\r\né😀\r\n")
    notes = Source("notes", StructType().add("a", "string").add("b", "double"))
    Database(spark, "listed").register_delimited(
        notes, str(tmp_path), line_terminator="CRLF"
    )
    listing = JOBS["catalog_listing"](spark, small_city, database="listed").toPandas()
    assert_same_rows(
        listing[listing.table_name == "notes"],
        [
            ("listed", "notes", "CRLF", 1, "a", "string", 1, 0, 2),
            ("listed", "notes", "CRLF", 2, "b", "double", 1, 1, 0),
        ],
    )
    columns = ["table_name", "position", "column_name", "data_type", "row_count"]
    expected = run_reference_sql(small_city, "raw_column_profile").select(columns)
    assert len(expected) == sum(len(source.columns) for source in RAW_SOURCES)
    assert_same_rows(listing[listing.table_name != "notes"][columns], expected)


def test_register_raw_tables_raises_on_row_count_mismatch(
    spark, small_city, monkeypatch
):
    write = ingest.write_delimited
    monkeypatch.setattr(
        ingest, "write_delimited", lambda df, *args: write(df.limit(5), *args)
    )
    with pytest.raises(RuntimeError, match="has 5 rows"):
        JOBS["register_raw_tables"](spark, small_city)


def test_wide_table_profile_uses_whole_stage_codegen(spark, small_city, configure):
    configure("spark.sql.adaptive.enabled", False)
    plan = get_physical_plan(JOBS["raw_column_profile"](spark, small_city))
    assert plan.count("HashAggregate") == plan.count(") HashAggregate") > 0


def test_job_postings_are_deduplicated_and_assigned_to_first_borough(spark, tmp_path):
    postings = [
        ("1", "1 Main St, Queens ", "3"),
        ("1", "BRONX", "TBD"),
        ("1", "BRONX", "TBD"),
        ("2", "Bronx, Elsewhere", " 5 "),
        ("3", None, None),
    ]
    tables = {
        "census": [
            {
                "censustract": "1",
                "borough": "Bronx",
                "totalpop": 1500,
                "childpoverty": 20.0,
            },
            {"censustract": "2", "borough": "Queens", "totalpop": 0},
        ],
        "jobs": [
            dict(zip(["job_id", "work_location", "num_of_positions"], p))
            for p in postings
        ],
    }
    assert_same_rows(
        JOBS["borough_job_opportunities"](spark, write_tables(tmp_path, tables)),
        [
            ("bronx", 1, 3, 1500, 2.0, 20.0, None, 0.0, None),
            ("queens", 0, 0, 0, None, None, None, None, None),
            (None, 2, 5, None, None, None, None, None, None),
        ],
    )


def test_abt_panel_has_one_row_per_tract_year_and_offense_level(spark, tmp_path):
    years = range(-4, 1)
    levels = ["FELONY", "MISDEMEANOR", "VIOLATION"]
    tables = {
        "census": [
            {"censustract": tract, "borough": "Bronx", "childpoverty": label}
            for tract, label in [("a", 0.0), ("b", 31.5), ("unlabelled", None)]
        ],
        "evictions": [
            {"borough": "BRONX", "executed_date": f"1/5/{2022 + y}"} for y in years
        ]
        * 2,
        "crime": [
            {
                "borough": "bronx",
                "cmplnt_fr_dt": f"02/{day}/{2021 + y}",
                "law_cat_cd": level,
            }
            for y, level, day in product(range(-5, 2), levels, [28, 30])
        ],
        "hs_info": [{"dbn": "1", "borough": "Bronx"}],
        "grad_outcomes": [
            {
                "dbn": "1",
                "cohort": str(2006 + y),
                "total_grads_n": count,
                "dropped_out_n": "4",
            }
            for y, count in product(years, ["70", "s"])
        ],
    }
    base_table = JOBS["abt_panel"](spark, write_tables(tmp_path, tables))
    assert_same_rows(
        base_table.select(base_table.columns[:8]),
        [
            (t, "bronx", y, 2, level, 1, 70.0, 4.0)
            for t, y, level in product("ab", years, levels)
        ],
    )


def test_schema_inference_reads_tract_codes_as_bigint(spark, small_city):
    columns = JOBS["inferred_export_types"](spark, small_city).collect()
    types = {row.column_name: (row.declared_type, row.inferred_type) for row in columns}
    assert types["census_tract"] == ("string", "bigint")
    assert (
        types["borough_staten island"]
        == types["relative_data_year_-4"]
        == ("int", "int")
    )
    assert types["childpoverty"] == ("double", "double")


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("abt_null_audit", 0),
        ("crime_partitioned_table", 0),
        ("deliveries_to_base_table", 0),
        ("feature_schema_profile", 49),
        ("load_gzip_complaints", 0),
        ("register_delivered_feeds", 0),
        ("stream_latest_complaints", 0),
        ("tract_complaint_pivot", 0),
        ("train_test_export", 0),
        ("variance_screen", 48),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_city, name, rows):
    assert JOBS[name](spark, empty_city).count() == rows


def test_model_training_raises_on_empty_tables(spark, empty_city):
    with pytest.raises(ValueError, match="no training rows"):
        JOBS["linear_scores"](spark, empty_city)

"""Tests for replayed, incremental and out-of-order deliveries. All input lines are synthetic."""

import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    make_landed_rows,
    format_source_line,
    to_sorted_rows,
    run_reference_sql,
    write_tables,
)
from tractwise.plans.base_tables import PANEL_SOURCES
from tractwise.plans.city import make_parquet_loader
from tractwise.plans.deliveries import (
    census_revision_upsert,
    eviction_panel_refresh,
    landed_file_audit,
    register_delivered_feeds,
)
from tractwise.plans.maintenance import IncrementalBaseTable, deliveries_to_base_table
from tractwise.sources.schemas import CENSUS, EVICTIONS, LANDED_LINES
from tractwise.sources.versions import load_table

KNOWN = "00000000001"
UNTOUCHED = "00000000002"
NEW = "00000000003"


def make_eviction_lines(*boroughs: str) -> list[str]:
    lines = [
        format_source_line(EVICTIONS, borough=name, executed_date="1/5/2022")
        for name in boroughs
    ]
    return [EVICTIONS.header, *lines]


def test_eviction_refresh_ingests_each_file_once(spark, tmp_path):
    history = [
        {"court_index_number": "1", "borough": "BRONX", "executed_date": "2/2/2022"}
    ]
    first_batch = {("evictions", "a"): make_eviction_lines("Bronx", "Bronx")}
    second_batch = {("evictions", "b"): make_eviction_lines("Bronx", "")}

    def refresh(run_name: str, files: dict, evictions: list):
        rows_by_table = {
            "evictions": evictions,
            "landed_lines": make_landed_rows(files),
        }
        data_dir = write_tables(tmp_path / run_name, rows_by_table)
        return eviction_panel_refresh(spark, data_dir, str(tmp_path / "work"))

    assert_same_rows(refresh("monday", first_batch, history), [("bronx", 0, 3, 2)])
    # Later runs omit the history, so the refresh must rely on the stored panel.
    expected = [("bronx", 0, 4, 3), (None, 0, 1, 1)]
    assert_same_rows(refresh("tuesday", first_batch | second_batch, []), expected)
    assert_same_rows(refresh("wednesday", second_batch | first_batch, []), expected)


def test_census_upsert_ignores_stale_revisions(spark, tmp_path):
    census = [
        {"censustract": code, "totalpop": 1, "men": 1} for code in (KNOWN, UNTOUCHED)
    ]

    def upsert(first_id: int, *lines: str):
        landed_rows = make_landed_rows(
            {("census", "file"): [CENSUS.header, *lines]}, first_id
        )
        rows_by_table = {"census": census, "landed_lines": landed_rows}
        data_dir = write_tables(tmp_path / str(first_id), rows_by_table)
        stored_df = census_revision_upsert(spark, data_dir, str(tmp_path / "work"))
        return stored_df.select("censustract", "totalpop", "men", "line_id")

    upsert(100, format_source_line(CENSUS, censustract=KNOWN, totalpop=30))
    older_lines = [
        format_source_line(CENSUS, censustract=code, totalpop=20, men=2)
        for code in (KNOWN, NEW, "12")
    ]
    assert_same_rows(
        upsert(10, *older_lines, UNTOUCHED),
        [(KNOWN, 30, None, 101), (UNTOUCHED, 1, 1, None), (NEW, 20, 2, 12)],
    )
    rejected_df = load_table(spark, str(tmp_path / "work" / "rejected_revisions"))
    assert_same_rows(
        rejected_df.select("line_id", "reason"),
        [(13, "bad_tract_code"), (14, "wrong_field_count")],
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    header, valid_line = make_eviction_lines("Bronx")
    landed_rows = make_landed_rows(
        {
            ("evictions", "a"): [
                header,
                valid_line,
                "",
                header,
                "short",
                valid_line + "\t",
            ]
        }
    )
    landed_file_audit(
        spark, write_tables(tmp_path, {"landed_lines": landed_rows}), str(tmp_path)
    )
    assert_same_rows(
        load_table(spark, str(tmp_path / "quarantine")).select(
            "file_name", "line_no", "reason"
        ),
        [("a", 4, "repeated_header"), ("a", 5, "short_line"), ("a", 6, "long_line")],
    )


def test_registers_one_table_per_feed_and_line_terminator(spark, tmp_path):
    def register_and_list_columns(run_name: str, files: dict):
        data_dir = write_tables(
            tmp_path / run_name, {"landed_lines": make_landed_rows(files)}
        )
        columns_df = register_delivered_feeds(spark, data_dir).filter(
            "position IN (1, 4)"
        )
        return columns_df.filter("database_name = 'deliveries'").drop(
            "database_name", "column_name"
        )

    complaint_files = {("crime", "c"): ["", "\0é\ra", "\t\t", ""]}
    files = complaint_files | {
        ("census", "a"): ["header\r", "1,,, 7 \r", "\r", "2", "3,,,x\r"],
        ("census", "b"): ["only a header"],
    }
    complaint_rows = [
        ("crime_lf", "LF", 1, "string", 2, 1, 4),
        ("crime_lf", "LF", 4, "string", 2, 2, 0),
    ]
    assert_same_rows(
        register_and_list_columns("monday", files),
        [
            ("census_crlf", "CRLF", 1, "string", 2, 0, 4),
            ("census_crlf", "CRLF", 4, "int", 2, 1, 0),
            ("census_lf", "LF", 1, "string", 0, 0, 0),
            ("census_lf", "LF", 4, "int", 0, 0, 0),
            *complaint_rows,
        ],
    )
    assert_same_rows(
        register_and_list_columns("tuesday", complaint_files), complaint_rows
    )


def test_incremental_base_table_matches_full_rebuild(spark, small_city, tmp_path):
    tables = {
        source.name: pq.read_table(f"{small_city}/{source.name}.parquet").to_pylist()
        for source in PANEL_SOURCES
    }
    tables["census"] = run_reference_sql(
        small_city, "census_revision_upsert"
    ).to_pylist()
    tables["crime"] += run_reference_sql(small_city, "load_gzip_complaints").to_pylist()
    tables["evictions"] += run_reference_sql(
        small_city, "parse_eviction_lines"
    ).to_pylist()
    rebuilt = run_reference_sql(write_tables(tmp_path / "all", tables), "abt_panel")

    changes_df = deliveries_to_base_table(spark, small_city, str(tmp_path / "work"))
    assert_same_rows(changes_df.filter("change != 'deleted'").drop("change"), rebuilt)
    unchanged_rows = set(to_sorted_rows(rebuilt)) & set(
        to_sorted_rows(run_reference_sql(small_city, "abt_panel"))
    )
    assert_same_rows(
        changes_df.filter("change = 'unchanged'").drop("change"), unchanged_rows
    )
    assert_same_rows(
        deliveries_to_base_table(spark, small_city, str(tmp_path / "work")), changes_df
    )


def test_inserts_updates_and_deletes_are_independent_of_delivery_order(spark, tmp_path):
    def make_tract(code: str, label: object) -> dict:
        return {"censustract": code, "borough": "Bronx", "childpoverty": label}

    years = [(2022, 2021, "2006"), (2021, 2020, "2005")]
    files = {
        ("census", "older"): [
            "",
            *(
                format_source_line(CENSUS, **make_tract(code, 5))
                for code in (KNOWN, NEW)
            ),
        ],
        ("census", "newer"): ["", format_source_line(CENSUS, **make_tract(KNOWN, ""))],
        ("evictions", "older"): make_eviction_lines("Bronx"),
    }
    history = {
        "census": [make_tract(KNOWN, 1.0), make_tract(UNTOUCHED, 2.0)],
        "evictions": [
            {"borough": "BRONX", "executed_date": f"1/1/{y}"} for y, _, _ in years
        ],
        "crime": [
            {"borough": "BRONX", "cmplnt_fr_dt": f"1/1/{y}"} for _, y, _ in years
        ],
        "grad_outcomes": [
            {"dbn": "1", "cohort": y, "total_grads_n": "1"} for _, _, y in years
        ],
        "hs_info": [{"dbn": "1", "borough": "Bronx"}],
    }
    data_dir = write_tables(
        tmp_path / "tables", history | {"landed_lines": make_landed_rows(files)}
    )
    changes_df = deliveries_to_base_table(spark, data_dir)
    columns = [
        "census_tract",
        "relative_data_year",
        "annual_evictions_x_borough",
        "change",
    ]
    assert_same_rows(
        changes_df.select(columns),
        [
            (KNOWN, -1, 1, "deleted"),
            (KNOWN, 0, 1, "deleted"),
            (UNTOUCHED, -1, 1, "unchanged"),
            (UNTOUCHED, 0, 2, "updated"),
            (NEW, -1, 1, "inserted"),
            (NEW, 0, 2, "inserted"),
        ],
    )

    loader = make_parquet_loader(spark, data_dir)
    incremental_table = IncrementalBaseTable(spark, str(tmp_path / "t"))
    incremental_table.create(loader)
    incremental_table.apply(loader(LANDED_LINES).filter("file_name = 'newer'"))
    incremental_table.apply(loader(LANDED_LINES))
    assert_same_rows(
        incremental_table.rows(),
        changes_df.filter("change != 'deleted'").drop("change"),
    )

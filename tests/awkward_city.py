"""A small city dataset of mostly edge cases. All data, including malformed values, is synthetic."""

import math
import random
from itertools import product

from pyspark.sql.types import IntegerType

from tests.support import make_landed_rows, format_source_line
from tractwise.sources.schemas import CENSUS, CENSUS_MEASURES, CRIME, EVICTIONS

BOROUGHS = ["Bronx", "Staten Island", "Église/Nord=1"]
EDGE_CASE_BOROUGHS = ["BRONX", "BRONX ", "", None, "100%"]
EDGE_CASE_LEVELS = ["Felony", "", None, ' a "quoted", level\nover\\two lines ', "1.5`"]
EDGE_CASE_DATES = [
    "1/5/2019",
    "01/05/1019",
    "02/29/2020",
    "02/29/2019",
    "02/29/1500",
    "10/10/1582",
    "13/01/2019",
    "00/10/2019",
    "01/01/0000",
    "6/5/19",
    "2019-05-01",
    " 1/5/2019",
    "1/5/2019\n",
    "1/5/02019",
    "12/31/2016",
    "12/31/9999",
    "١/٥/٢٠١٩",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    "1",
    "1.000",
    " 1.5 ",
    "+2.0",
    "-0.0",
    "0",
    ".5",
    "2.",
    "3",
    "50",
    "1" + "0" * 40,
    "N/A",
    "NaN",
    "Infinity",
    "1e0",
    "1d",
    "\t1",
    "1,5",
    ".",
    " ",
    "",
    None,
]
EDGE_CASE_COUNTS = ["10", " 7 ", "2.5", "-1", "s", "S", "n/a", "1234567890", "", None]


def format_tract_code(number: int) -> str:
    return f"{number:011d}"


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "census": _make_census_rows(rng),
        "census_block": _blocks(),
        "crime": _make_complaint_rows(rng),
        "evictions": _make_eviction_rows(rng),
        "grad_outcomes": _make_grad_outcome_rows(rng),
        "hs_info": _make_school_rows(),
        "jobs": _make_job_posting_rows(rng),
        "landed_lines": _make_landed_rows(),
    }


def _make_census_rows(rng: random.Random) -> list[dict]:
    def sample_measure(name: str) -> float | int | None:
        if CENSUS.schema[name].dataType == IntegerType():
            return rng.choice([None, 0, 2**31 - 1, *range(100, 1000, 70)])
        return rng.choice([None, math.nan, 0.0, *[step * 7.3 for step in range(1, 13)]])

    boroughs = BOROUGHS * 6 + EDGE_CASE_BOROUGHS
    codes = [format_tract_code(number) for number in range(len(boroughs))]
    codes[12:15] = ["", ' a,"b"\r\n', "short"]
    constants = {"native": 0.1, "familywork": None}
    return [
        {"censustract": code, "borough": borough, "county": "a,b\tc"}
        | {name: sample_measure(name) for name in CENSUS_MEASURES}
        | constants
        for code, borough in zip(codes, boroughs)
    ]


def _blocks() -> list[dict]:
    coords_by_tract = {
        format_tract_code(0): [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0)],
        format_tract_code(1): [(1.0, 1.0), (2.0, 2.0)],
        format_tract_code(2): [(1.5, 1.5)],
        format_tract_code(3): [(0.5, 0.5), (89.0, 179.0)],
        format_tract_code(4): [(1.0, None), (2.0, math.nan)],
        format_tract_code(5): [(3.0, None), (None, 3.0)],
        format_tract_code(6): [(2.0, -math.inf), (math.inf, 1.0)],
        format_tract_code(7): [(-5.0, -5.0), (-4.0, -4.0)],
        format_tract_code(99): [(0.0, 0.5), (3.0, 0.5)],
    }
    rows = [
        (code + "1000", *point)
        for code, points in coords_by_tract.items()
        for point in points
    ]
    rows += [("short", 0.0, 0.0), ("short", 0.5, 2.0), ("", 1.0, 1.0), (None, 2.0, 2.0)]
    return [dict(zip(["blockcode", "latitude", "longitude"], row)) for row in rows] + [
        {}
    ]


def _make_event_rows(rng: random.Random, date_col: str) -> list[dict]:
    valid_pairs = product(BOROUGHS, [f"03/15/{year}" for year in range(2017, 2024)] * 4)
    return [
        {
            "borough": borough,
            date_col: date,
            "latitude": rng.choice(
                EDGE_CASE_COORDINATES[:10] * 3 + EDGE_CASE_COORDINATES
            ),
            "longitude": rng.choice(
                EDGE_CASE_COORDINATES[:10] * 3 + EDGE_CASE_COORDINATES
            ),
        }
        for borough, date in [
            *valid_pairs,
            *product(EDGE_CASE_BOROUGHS, EDGE_CASE_DATES),
        ]
    ]


def _make_complaint_rows(rng: random.Random) -> list[dict]:
    rows = [
        event
        | {
            "cmplnt_num": rng.choice(["", "a", "A", *map(str, range(40))]),
            "law_cat_cd": rng.choice(
                ["FELONY", "MISDEMEANOR", "misdemeanor", *EDGE_CASE_LEVELS]
            ),
            "rpt_dt": rng.choice(EDGE_CASE_DATES),
            "ofns_desc": rng.choice(["", None, '"unclosed', "tab\tand\rreturn"]),
        }
        for event in _make_event_rows(rng, "cmplnt_fr_dt")
    ]
    return rows + rows[:9] + [{"cmplnt_num": ""}]


def _make_eviction_rows(rng: random.Random) -> list[dict]:
    rows = [
        event
        | {
            "court_index_number": str(rng.randrange(60)),
            "docket_number": rng.choice(["1", "", None]),
        }
        for event in _make_event_rows(rng, "executed_date")
    ]
    shifted_rows = [
        {"court_index_number": "x", "bin": "1"},
        {"court_index_number": "x", "bbl": "1"},
    ]
    return rows + rows[:9] + shifted_rows


def _make_school_rows() -> list[dict]:
    tracts = ["12", "12", "3", "", None, " 12", "7", "8"]
    return [
        {"dbn": f"0{number}M448", "borough": borough, "census_tract": tract}
        for number, (borough, tract) in enumerate(
            zip(BOROUGHS + EDGE_CASE_BOROUGHS, tracts)
        )
    ]


def _make_grad_outcome_rows(rng: random.Random) -> list[dict]:
    codes = [school["dbn"] for school in _make_school_rows()] + [
        "01m448",
        "closed",
        "",
        None,
    ]
    cohorts = [
        *map(str, range(2001, 2008)),
        " 2004 ",
        "2006 Aug",
        "2005.0",
        "9" * 12,
        "",
        None,
    ]
    return [{}] + [
        {
            "dbn": code,
            "cohort": cohort,
            "total_grads_n": rng.choice(EDGE_CASE_COUNTS),
            "dropped_out_n": rng.choice(EDGE_CASE_COUNTS),
        }
        for code, cohort in product(codes, cohorts * 2)
    ]


def _make_job_posting_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "job_id": str(rng.randrange(6)),
            "agency": rng.choice(["HOUSING BOARD", "Housing", "WAREHOUSING", "", None]),
            "posting_type": rng.choice(["Internal", "External", None]),
            "posting_date": rng.choice(EDGE_CASE_DATES),
            "num_of_positions": rng.choice(EDGE_CASE_COUNTS),
            "work_location": rng.choice(["1 Main St, Bronx", "2 Main St", None]),
            "job_description": "é" * rng.choice([0, 50_000]),
        }
        for _ in range(60)
    ]


def _make_landed_rows() -> list[dict]:
    def make_event_files(source, date_col: str) -> dict[tuple[str, str], list[str]]:
        valid_line = format_source_line(
            source, borough="QUEENS", **{date_col: "1/5/2020"}
        )
        malformed_lines = [
            "",
            " ",
            "\t\t",
            '"open\tquote\\',
            valid_line + "\t",
            source.header.upper(),
            "#hash",
        ]
        return {
            (source.name, f"{source.name} a/../*"): [
                source.header,
                valid_line,
                valid_line,
                *malformed_lines,
            ],
            (source.name, f"_{source.name}"): [
                line + "\r" for line in (source.header, valid_line, "")
            ],
            (source.name, f"{source.name} header only"): [source.header],
            (source.name, f"{source.name} no header"): [
                "",
                valid_line,
                "two\rlines",
                valid_line + "\r\r",
            ],
        }

    revisions = [
        CENSUS.header,
        format_source_line(
            CENSUS,
            censustract=format_tract_code(1),
            totalpop=" 12 ",
            men="+3",
            women="1.5",
            white="2.",
        ),
        format_source_line(
            CENSUS,
            censustract=format_tract_code(1),
            income="250000+",
            men=3_000_000_000,
            white="NaN",
        ),
        format_source_line(
            CENSUS,
            censustract=format_tract_code(77),
            borough=" New ",
            totalpop=-(2**31),
            black="1e3",
        ),
        format_source_line(CENSUS, censustract=format_tract_code(2), county='"a, b"'),
        format_source_line(CENSUS, censustract="123"),
        format_tract_code(3),
        CENSUS.header,
    ]
    return make_landed_rows(
        {
            **make_event_files(CRIME, "cmplnt_fr_dt"),
            **make_event_files(EVICTIONS, "executed_date"),
            ("census", "revisions"): revisions,
            ("weather", "other feed"): [
                "a\tb\tc\td",
                "1\t1\t\t" + "9" * 19,
                " -2\t1e-3\t\t1",
                "x",
            ],
        }
    )

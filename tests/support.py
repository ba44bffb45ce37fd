"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tractwise.sources.schemas import LANDED_LINES, RAW_SOURCES, Source
from tractwise.statements import load_statement

ALL_SOURCES = (*RAW_SOURCES, LANDED_LINES)


def write_rows(path: Path, source: Source, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file with the source's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaNs.
    pq.write_table(table, path, write_statistics=False)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables; any table missing from ``tables`` is written empty."""
    for source in ALL_SOURCES:
        write_rows(
            data_dir / f"{source.name}.parquet", source, tables.get(source.name, [])
        )
    return str(data_dir)


def make_landed_rows(
    files: Mapping[tuple[str, str], Sequence[str]], first_id: int = 1
) -> list[dict]:
    """Build ``landed_lines`` rows from files given as ``{(feed, file_name): lines}``."""
    rows = [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line": line}
        for (feed, file_name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [
        {"line_id": line_id, **row} for line_id, row in enumerate(rows, start=first_id)
    ]


def format_source_line(source: Source, **fields: object) -> str:
    """Format the fields as a well-formed delimited line in the source's file format."""
    return source.separator.join(str(fields.get(name, "")) for name in source.columns)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for source in ALL_SOURCES:
            conn.read_parquet(f"{data_dir}/{source.name}.parquet").create_view(
                source.name
            )
        return pa.table(conn.sql(load_statement(name)).arrow())


def to_sorted_rows(
    table: DataFrame | pa.Table | pd.DataFrame | Iterable[Sequence],
) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=lambda row: list(map(_sort_key, row)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def r_squared(labels, predictions) -> float:
    return 1 - np.mean(np.square(predictions - labels)) / np.var(labels)


def make_labelled_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame with ``id``, a ``features`` vector, ``label`` and any extra columns."""
    table = pa.table(
        {
            "id": np.arange(len(labels)),
            "features": features.tolist(),
            "label": labels,
            **columns,
        }
    )
    return spark.createDataFrame(table).withColumn(
        "features", array_to_vector("features")
    )


def make_panel_data() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate synthetic features, labels and group keys.

    Two features are drawn from 12 fixed patterns; the other three are constant within each group.
    """
    rng = np.random.default_rng(0)
    keys = np.arange(150).repeat(rng.integers(2, 16, 150))
    patterns = rng.integers(0, 8, (12, 2))
    group_features = rng.integers(0, 8, (150, 3))
    features = (
        np.hstack([patterns[rng.integers(0, 12, len(keys))], group_features[keys]])
        * 1.0
    )
    return (
        features,
        features[:, 0] * (features[:, 2] > 3) + rng.normal(size=len(keys)),
        keys,
    )


def collect_predictions(model, df: DataFrame) -> np.ndarray:
    """Return the model's predictions, ordered by the ``id`` column."""
    scored = model.transform(df).select("id", "prediction").toArrow().sort_by("id")
    return scored["prediction"].to_numpy()


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

"""One-hot encoding of the panel base table, and its CSV export for the modelling jobs."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tractwise.operators.frames import create_local_df
from tractwise.operators.reshape import (
    collect_distinct_levels,
    get_indicator_names,
    collect_level_counts,
    one_hot_encode,
)
from tractwise.plans.base_tables import ROW_KEY, abt_panel
from tractwise.plans.city import BOROUGHS, LABEL, OFFENCE_LEVELS, RELATIVE_YEARS
from tractwise.sources.exchange import read_csv, write_csv
from tractwise.sources.schemas import CENSUS, CENSUS_MEASURES
from tractwise.sources.versions import VersionedFolder
from tractwise.storage import resolve_work_dir

# Fixed levels keep the feature set identical across runs and saved models.
CATEGORY_LEVELS = {
    "borough": BOROUGHS,
    "relative_data_year": RELATIVE_YEARS,
    "complaint_type": OFFENCE_LEVELS,
}

_PANEL_MEASURE_TYPES = {
    "annual_evictions_x_borough": LongType(),
    "annual_complaint_counts": LongType(),
    "annual_grad_n": DoubleType(),
    "annual_dropped_out_n": DoubleType(),
}

# Maps each indicator's column name to its CSV header name.
_HEADER_NAMES = get_indicator_names(CATEGORY_LEVELS)

INDICATORS = list(_HEADER_NAMES)
BOROUGH_INDICATORS = list(get_indicator_names({"borough": BOROUGHS}))
MEASURES = [name for name in [*_PANEL_MEASURE_TYPES, *CENSUS_MEASURES] if name != LABEL]

# Exclude overall poverty to avoid target leakage: it is a close proxy for child poverty.
FEATURES = [name for name in [*INDICATORS, *MEASURES] if name != "poverty"]

ENCODED_SCHEMA = StructType(
    [
        *StructType()
        .add("census_tract", "string")
        .add("relative_data_year", "integer")
        .add("complaint_type", "string"),
        *[StructField(name, IntegerType()) for name in INDICATORS],
        *[
            StructField(name, data_type)
            for name, data_type in _PANEL_MEASURE_TYPES.items()
        ],
        *[CENSUS.schema[name] for name in CENSUS_MEASURES],
    ]
)
_EXPORT_SCHEMA = StructType(
    [
        StructField(_HEADER_NAMES.get(field.name, field.name), field.dataType)
        for field in ENCODED_SCHEMA
    ]
)


def encode(base_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One-hot encode borough, relative year and offence level.

    The result contains the row key, the ``keep`` columns, the 13 indicators and all measures.
    """
    return one_hot_encode(base_df, CATEGORY_LEVELS, keep=[*ROW_KEY, *keep])


def build_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded base table directly from the input tables, without a CSV round trip."""
    return encode(abt_panel(spark, data_dir))


def write_encoded_csv(encoded_df: DataFrame, path: str) -> None:
    """Write the encoded table as CSV, with indicators spelt as in 'borough_staten island'."""
    write_csv(encoded_df.withColumnsRenamed(_HEADER_NAMES), path)


def read_encoded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded table from its CSV export, restoring the indicator column names."""
    header_to_column = {header: name for name, header in _HEADER_NAMES.items()}
    return read_csv(spark, path, _EXPORT_SCHEMA).withColumnsRenamed(header_to_column)


def abt_encoded_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the encoded base table as CSV, overwriting any previous export, and read it back."""
    return read_encoded_csv(spark, _overwrite_export(spark, data_dir, work_dir))


def inferred_export_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the declared and inferred type of each column in the CSV export.

    This shows where schema inference is wrong, such as tract codes that would lose leading zeros.
    """
    inferred_dtypes = read_csv(
        spark, _overwrite_export(spark, data_dir, work_dir)
    ).dtypes
    rows = [
        (position, name, field.dataType.simpleString(), data_type)
        for position, field, (name, data_type) in zip(
            count(1), _EXPORT_SCHEMA, inferred_dtypes
        )
    ]
    schema = (
        "position int, column_name string, declared_type string, inferred_type string"
    )
    return create_local_df(spark, rows, schema)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed levels of borough, relative year and offence level, with row counts."""
    level_counts = collect_level_counts(
        abt_panel(spark, data_dir), list(CATEGORY_LEVELS)
    )
    positions = count(1)
    rows = [
        (column, str(level), f"{column}_{level}", next(positions), row_count)
        for column, counts in level_counts.items()
        for level, row_count in counts.items()
    ]
    schema = "column_name string, level string, indicator string, position int, row_count bigint"
    return create_local_df(spark, rows, schema)


def abt_learned_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the base table by its observed levels, for data outside the fixed levels."""
    base_df = abt_panel(spark, data_dir)
    return one_hot_encode(
        base_df, collect_distinct_levels(base_df, list(CATEGORY_LEVELS)), keep=ROW_KEY
    )


def _overwrite_export(spark: SparkSession, data_dir: str, work_dir: str | None) -> str:
    store = VersionedFolder(
        spark, f"{resolve_work_dir(spark, 'export', work_dir)}/encoded"
    )
    with store.replacement() as path:
        write_encoded_csv(build_encoded_table(spark, data_dir), path)
    return path

"""Helpers that wrap input rows in a struct to avoid name collisions with internal columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row_struct(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add the derived columns alongside it."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in derived_cols.items())
    )


def unpack_row_struct(
    df: DataFrame, result_cols: Mapping[str, Column | str]
) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing same-named columns in place."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    for name, column in result_cols.items():
        columns[name.lower()] = (
            F.col(column) if isinstance(column, str) else column
        ).alias(name)
    return df.select(*columns.values())

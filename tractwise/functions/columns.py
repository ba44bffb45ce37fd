"""Helpers for referencing columns and generating column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a literal column name, which may contain dots, spaces or backticks, to a Column."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def is_missing(field: StructField) -> Column:
    """Check whether the field is null or, for floating-point types, NaN."""
    column = as_column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.isnull(column) | F.isnan(column)
    return F.isnull(column)


def safe_names(prefix: str, levels: Iterable[object]) -> list[str]:
    """Return a sanitized column name per level: ``year_m4`` for -4, ``area_a_b`` for 'A b'.

    The names need no quoting. Collisions, such as 'FELONY' and 'Felony', get a numeric suffix.
    """
    names: dict[str, None] = {}
    for level in levels:
        text = re.sub(r"^-(?=\d)", "m", str(level).lower())
        base_name = name = f"{prefix}_{re.sub(r'[^a-z0-9]+', '_', text).strip('_')}"
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name] = None
    return list(names)

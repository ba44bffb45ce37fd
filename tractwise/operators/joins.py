"""Skew-resistant equi-joins, for data where one key accounts for a large fraction of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tractwise.functions import as_column
from tractwise.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tractwise.storage import materialize

# Per-row and per-field size in a broadcast hash table, excluding variable-length data.
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Only the hottest keys are salted, which bounds the size of the hot key broadcast. Any other key
# accounts for less than 1/100,000 of the work and is joined unsalted.
_MAX_HOT_KEYS = 100_000

# Key frequencies are estimated from a sample. This affects only load balancing, never the result.
_SAMPLED_ROWS_PER_SALT = 500

# Comparing this many row pairs costs a task about as much as shuffling and sorting one row.
_PAIRS_PER_ROW = 100

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_all(
    dfs: Iterable[DataFrame], on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a sequence of aggregated DataFrames on their shared join keys."""
    return reduce(lambda left, right: left.join(right, list(on), how), dfs)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup is materialized once and its size estimated. If it is small enough, it is broadcast
    and the fact table is not shuffled; otherwise this falls back to :func:`salted_join`.
    """
    lookup = materialize(lookup)
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES.get(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the fact table's hot keys to bound the work per salt value.

    A key is hot if it has many fact rows or produces many fact-lookup row pairs. Its lookup rows
    are replicated for each salt value, so the result matches a plain join. Null keys, a common
    source of skew in outer joins, are salted like any other key.
    """
    _validate_salted_join(facts, lookup, on, how)
    rows_per_salt = HOT_KEY_ROWS.get(facts.sparkSession)
    fraction = min(_SAMPLED_ROWS_PER_SALT / rows_per_salt, 1.0)
    key_hash = F.xxhash64(*on)
    sample_df = (
        facts.sample(fraction, seed=0)
        .select(key_hash, F.lit(True))
        .toDF("_key", "_fact")
    )
    # A key missing from the sample may still have as many fact rows as one sampled row represents.
    estimated_rows = F.greatest(F.count_if("_fact"), F.lit(1)) / fraction
    cost_per_row = F.greatest(F.count_if(~F.col("_fact")) / _PAIRS_PER_ROW, F.lit(1))
    hot_keys = materialize(
        sample_df.union(lookup.select(key_hash, F.lit(False)))
        .groupBy("_key")
        .agg(F.ceil(estimated_rows * cost_per_row / rows_per_salt).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )
    return _join_with_salt(facts, lookup, on, how, hot_keys)


def salted_join_with_counts(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`salted_join`, but use exact key counts, and a plain join if no key is hot.

    ``counts`` holds the join keys and their fact row ``count``. Pass it to skip a scan of the fact
    table if the counts are already available. It affects only load balancing, never the result.
    """
    _validate_salted_join(facts, lookup, on, how)
    if counts is None:
        counts = facts.groupBy(*on).count()
    rows_per_salt = HOT_KEY_ROWS.get(facts.sparkSession)
    hot_key_counts = counts.filter(F.col("count") > rows_per_salt)
    if hot_key_counts.isEmpty():
        return facts.join(lookup, list(on), how)
    hot_keys = (
        hot_key_counts.groupBy(F.xxhash64(*on).alias("_key"))
        .agg(F.ceil(F.sum("count") / rows_per_salt).alias("_slices"))
        .orderBy(F.desc("_slices"), "_key")
        .limit(_MAX_HOT_KEYS)
    )
    return _join_with_salt(facts, lookup, on, how, hot_keys)


def _validate_salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> None:
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}.")
    if facts.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The join keys {list(on)} must have the same types on both sides."
        )


def _join_with_salt(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join on the keys plus a salt column.

    ``hot_keys`` maps each hot key's hash (``_key``) to its number of salt values (``_slices``).
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*on)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.fillna({"_slices": 1}).drop("_key")

    # Derive the salt from the row's values and partition ID (which separates duplicate rows).
    # Unlike a random salt, this is deterministic across task retries.
    hash_cols = [as_column(name) for name, dtype in facts.dtypes if "map<" not in dtype]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), F.col("_slices"))
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))
    salted_facts = with_salt_count(facts).withColumn("_salt", salt).drop("_slices")
    salted_lookup = (
        with_salt_count(lookup).withColumn("_salt", all_salts).drop("_slices")
    )
    # Salted partitions can be small in bytes but expensive to join, so AQE must not coalesce them.
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted_facts.repartition(num_partitions, *on, "_salt")
    return repartitioned.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` when broadcast, in bytes."""
    string_cols = [
        as_column(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, (BooleanType, DateType, NumericType))
    ]
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)
    return (
        df.agg(
            F.sum(F.octet_length(F.concat_ws("", *string_cols)) + fixed_bytes)
        ).first()[0]
        or 0
    )

"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.frames import create_local_df

SYLLABLES = "ka lo mi ne su ta ri po"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "😀 é 中文",
    "1 2 3",
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_local_df(spark, rows, schema).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal 'mine'."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in [*names, "a.b `c`"])
    )


def generate_words(
    rng: random.Random, count: int, syllables: str = SYLLABLES
) -> list[str]:
    """Generate random words of one to four syllables."""
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int, *syllables: str) -> str:
    return " ".join(generate_words(rng, count, *syllables))

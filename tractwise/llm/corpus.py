"""Readers for the corpus tables, and column expressions for document keys and text digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import as_column

_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must not leak into training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, or null if its id is null."""
    return F.crc32(as_column(doc_id).cast("string").cast("binary")) % _FOLDS == 0


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to shuffle instead of the text. Null hashes as empty text."""
    return F.unhex(F.md5(text_or_empty(text)))


def document_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a sortable document key that tolerates duplicate and null ids. Null ids sort first."""
    return F.struct(as_column(doc_id).alias("id"), text_digest(text).alias("digest"))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output, and
``sf_dir`` is the input table directory. All stages but the last preserve their input columns.
Null and empty texts pass the filters like any clean text and take up no space in a sequence.
Duplicate rows are reduced to one, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.corpus import read_benchmark, read_documents, read_labels
from tractwise.llm.decontamination import with_benchmark_overlap_metrics
from tractwise.llm.jobs import pack_corpus, train_toxicity_model
from tractwise.llm.line_dedup import remove_repeated_lines
from tractwise.llm.rows import pack_row_struct, unpack_row_struct
from tractwise.llm.similarity import JaccardJoin
from tractwise.llm.toxicity import with_toxicity
from tractwise.operators.frames import ensure_min_partitions
from tractwise.storage import resolve_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts as toxic."""
    docs = ensure_min_partitions(docs)
    scored_df = with_toxicity(
        _nest_extra_columns(docs),
        train_toxicity_model(docs, read_labels(spark, sf_dir)),
    )
    return unpack_row_struct(
        scored_df.filter(F.col("predicted") == 0), {"text": "text"}
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and drop documents left blank as a result."""
    cleaned_df = remove_repeated_lines(_nest_extra_columns(docs))
    has_removed_runs = F.size("removed_runs") > 0
    n_chars = F.when(has_removed_runs, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered_df = cleaned_df.filter(~has_removed_runs | F.col("text").rlike(r"\S"))
    return unpack_row_struct(filtered_df, {"text": "text", "n_chars": n_chars})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id from each cluster of near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    overlap_df = with_benchmark_overlap_metrics(
        _nest_extra_columns(docs), read_benchmark(spark, sf_dir)
    )
    return unpack_row_struct(
        overlap_df.filter(~F.col("contaminated")), {"text": "text"}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences.

    Each stage's output is written as Parquet to ``work_dir/<stage name>`` and read back by the
    next stage. ``work_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Existing
    output is never overwritten.
    """
    output_dir = resolve_work_dir(spark, "corpus", work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``row`` struct that holds the other columns.

    Nesting keeps operator output columns from overwriting input columns of the same name.
    """
    nested_df = pack_row_struct(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))

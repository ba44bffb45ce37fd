"""Jobs with the signature ``(spark, data_dir)`` that run an operator on the ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.corpus import (
    text_digest,
    is_held_out,
    read_benchmark,
    read_documents,
    read_labels,
    text_or_empty,
)
from tractwise.llm.decontamination import with_benchmark_overlap_metrics
from tractwise.llm.language import fit_language_model, with_language
from tractwise.llm.line_dedup import remove_repeated_lines
from tractwise.llm.mentions import FIXED_FORMATS
from tractwise.llm.packing import pack_documents
from tractwise.llm.personal_data import find_personal_data
from tractwise.llm.quality import FERTILITY_METRICS, assess_quality
from tractwise.llm.sharding import with_shards
from tractwise.llm.similarity import JaccardJoin
from tractwise.llm.text_measures import TextProfiler
from tractwise.llm.token_counts import UnigramCounter, with_token_counts
from tractwise.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tractwise.llm.vocabularies import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_vocabulary_path,
)
from tractwise.operators.frames import ensure_min_partitions
from tractwise.operators.joins import lookup_join

SEQUENCE_TOKENS = 2048
SHARDS = 24

# Each stored record has a length prefix before its text.
_RECORD_HEADER_BYTES = 8


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed ranges."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("chars")
    )
    ranges = F.transform(
        "removed_runs", lambda run: F.concat_ws("-", run["first"], run["last"])
    )
    n_removed = F.aggregate(
        "removed_runs", F.lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return remove_repeated_lines(docs).select(
        "doc_id",
        "text",
        n_removed.cast("long").alias("n_removed_lines"),
        F.zeroifnull(F.col("chars") - F.length("text"))
        .cast("long")
        .alias("n_removed_chars"),
        F.array_join(ranges, ",").alias("removed_runs"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_corpus(
        ensure_min_partitions(read_documents(spark, data_dir)), tokenizer_dir
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word and repetition counts, tokenizer fertility and filter result."""
    profiler = TextProfiler(
        *(
            get_vocabulary_path(name, tokenizer_dir)
            for name in (SENTENCEPIECE_MODEL_FILE, BYTE_BPE_RANKS_FILE)
        )
    )
    return assess_quality(
        ensure_min_partitions(read_documents(spark, data_dir)), profiler
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        *FERTILITY_METRICS,
        F.array_join("out_of_band", ",").alias("out_of_band"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the fixed-format spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    fixed_kinds = [pii_format.kind for pii_format in FIXED_FORMATS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*fixed_kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at a word 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin().classes(ensure_min_partitions(read_documents(spark, data_dir)))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    counts_df = _with_unigram_token_counts(
        ensure_min_partitions(read_documents(spark, data_dir)), tokenizer_dir
    )
    return counts_df.select("doc_id", "n_tokens")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the words and benchmark items involved in each document's 10-gram matches."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_benchmark_overlap_metrics(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one.

    ``grown_shard`` is null because, with bounded loads, adding a shard can move rows between
    existing shards.
    """
    text_bytes = text_or_empty("text").cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = with_shards(records, ["doc_id"], SHARDS)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return with_language(ensure_min_partitions(docs), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the holdout set from training."""
    docs = ensure_min_partitions(read_documents(spark, data_dir))
    model = train_toxicity_model(docs, read_labels(spark, data_dir))
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents outside the holdout set. Conflicting labels resolve to toxic."""
    train_docs = docs.filter(~is_held_out()).select("doc_id", "text")
    doc_id = F.col("doc_id").cast(train_docs.schema["doc_id"].dataType).alias("doc_id")
    train_labels = (
        labels.filter(~is_held_out()).groupBy(doc_id).agg(F.max("toxic").alias("toxic"))
    )
    return fit_toxicity_model(lookup_join(train_docs, train_labels, ["doc_id"]))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack by token count. No two chunks in a sequence share a source or identical documents."""
    enriched_df = _with_unigram_token_counts(docs, tokenizer_dir).withColumn(
        "cluster", F.hex(text_digest("text"))
    )
    return pack_documents(enriched_df, SEQUENCE_TOKENS)


def _with_unigram_token_counts(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    counter = UnigramCounter.from_sentencepiece(
        get_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return with_token_counts(docs, counter)

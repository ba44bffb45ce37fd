"""SparkSession configuration tuned for these jobs. The library also works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job exceeds the default codegen cache size of 100 classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Iterative training runs hundreds of short Python tasks; Unix sockets halve their latency.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the call site of every column expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# Methods above this bytecode size are never JIT-compiled, so the JVM interprets them for every row.
_JIT_METHOD_LIMIT_BYTES = 8_000


def build_session(
    app_name: str = "tractwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    Queries over dozens of columns easily exceed that size. An existing session limit is preserved.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, str(_JIT_METHOD_LIMIT_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)

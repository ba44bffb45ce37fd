"""Intermediate tables stored in the shared checkpoint folder, so they survive executor loss.

Unlike a checkpoint, a Parquet table is compressed, supports column pruning and has accurate size
statistics, so the planner's estimation errors don't compound across iterations of a job.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tractwise.storage import temporary_folder, resolve_work_dir

Materializer = Callable[[DataFrame], DataFrame]


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a persistent table, for results that the caller reads later."""
    return _written(df, resolve_work_dir(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_table` whose tables are deleted on context exit."""
    table_ids = count()
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _written(df, f"{folder}/{next(table_ids)}")


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        != "true"
    ):
        # Without AQE coalescing, each iteration would write one small file per shuffle partition.
        df = df.repartition(spark.sparkContext.defaultParallelism)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

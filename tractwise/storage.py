"""Where jobs keep intermediate data: the shared folder that ``spark.checkpoint.dir`` names.

Everything stored there is readable from every executor and outlives the loss of any of them.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tractwise-"))
    return sc.getCheckpointDir()


def resolve_work_dir(
    spark: SparkSession, purpose: str, work_dir: str | None = None
) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if work_dir:
        return work_dir.rstrip("/")
    return f"{get_checkpoint_dir(spark)}/tractwise/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = resolve_work_dir(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make the new folder {temp_dir}.")
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` to truncate its lineage, unless it is already materialized."""
    if vars(df).get("_is_checkpoint"):
        return df
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    checkpointed_df._is_checkpoint = True
    return checkpointed_df


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across the application's JVMs, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return files_df.agg(F.hex(F.xxhash64(F.bit_xor(file_hash), F.count("*")))).first()[
        0
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories; fail if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for an HDFS, object store or local path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

"""Versioned output that is replaced atomically rather than overwritten in place.

Each write goes to a new subfolder and is committed by adding a marker file. Readers use the latest
committed version, so a failed run leaves the previous output current, and a job can safely read
the table it is replacing. Cleanup of superseded versions is left to the storage retention policy.
Each folder supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tractwise.storage import glob_paths, touch

_COMMIT_MARKER = "_FINISHED"
_ORIGIN_MARKER_PREFIX = "_FROM-"


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """A folder whose contents are replaced atomically by committing a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = glob_paths(self.spark, f"{self.root}/v[0-9]*-*/{_COMMIT_MARKER}")
        paths = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return sorted(Version(_parse_version_number(path), path) for path in paths)

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.versions()), default=-1)

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no finished output.")
        return versions[-1].path

    def superseded(self) -> list[str]:
        """Return the paths of all committed versions except the latest."""
        return [version.path for version in self.versions()[:-1]]

    def is_built_from(self, origin: str) -> bool:
        """Return whether a current version exists and was written with the given ``origin``."""
        markers = [
            f"{version.path}/{_ORIGIN_MARKER_PREFIX}{origin}"
            for version in self.versions()[-1:]
        ]
        return any(glob_paths(self.spark, marker) for marker in markers)

    @contextmanager
    def replacement(
        self, version_number: int | None = None, origin: str | None = None
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error.

        ``origin`` is an input digest that lets later runs check if the output matches their input.
        """
        if version_number is None:
            version_number = self.last_number() + 1
        path = f"{self.root}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        yield path
        if origin:
            touch(self.spark, f"{path}/{_ORIGIN_MARKER_PREFIX}{origin}")
        touch(self.spark, f"{path}/{_COMMIT_MARKER}")


def _parse_version_number(path: str) -> int:
    name = path.rpartition("/")[2]
    return int(name.removeprefix("v").partition("-")[0])


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Save ``df`` as a new version of the Parquet table in ``folder`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, folder).replacement() as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest table version committed to ``folder`` by :func:`save_table`."""
    return spark.read.parquet(VersionedFolder(spark, folder).current())

"""Streams end with the batch result, whatever the batches and however often they are stopped."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_city import make_edge_case_tables
from tests.support import assert_same_rows, run_reference_sql, write_rows
from tractwise import streaming
from tractwise.settings import STREAM_BATCH_BYTES
from tractwise.sources.schemas import CENSUS_BLOCK, CRIME, EVICTIONS
from tractwise.sources.versions import VersionedFolder

STREAMS = [
    (streaming.stream_borough_year_complaints, CRIME),
    (streaming.stream_latest_complaints, CRIME),
    (streaming.stream_tract_year_evictions, EVICTIONS),
]


def inject_write_failures(monkeypatch) -> None:
    """Fail the next write before it is marked as finished, and the one after just after that."""
    replacement = VersionedFolder.replacement
    writes = count()

    @contextmanager
    def unreliable(self, number=None):
        write = next(writes)
        with replacement(self, number) as path:
            yield path
            if write == 0:
                raise InterruptedError
        if write == 1:
            raise InterruptedError

    monkeypatch.setattr(VersionedFolder, "replacement", unreliable)


@pytest.mark.parametrize(
    ("job", "source"), STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_restarts_neither_lose_nor_repeat_rows(
    spark, tmp_path, configure, monkeypatch, awkward_city, job, source
):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    write_rows(data_dir / "census_block.parquet", CENSUS_BLOCK, tables["census_block"])
    configure(STREAM_BATCH_BYTES.key, 1)

    def deliver(part: int) -> None:
        path = data_dir / f"{source.name}.parquet" / f"{part}.parquet"
        write_rows(path, source, tables[source.name][part::3])

    deliver(2)
    job(spark, str(data_dir), work_dir)
    deliver(0)
    deliver(1)
    inject_write_failures(monkeypatch)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            job(spark, str(data_dir), work_dir)

    expected = run_reference_sql(awkward_city, job.__name__.removeprefix("stream_"))
    assert_same_rows(job(spark, str(data_dir), work_dir), expected)
    assert_same_rows(job(spark, str(data_dir), work_dir), expected)

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tractwise.operators.frames import create_local_df
from tractwise.sources.upserts import UpsertTable
from tractwise.sources.versions import VersionedFolder, load_table, save_table
from tractwise.storage import (
    glob_paths,
    get_checkpoint_dir,
    temporary_folder,
    resolve_work_dir,
)


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = resolve_work_dir(session, "job")
    second = resolve_work_dir(session, "job")
    assert first != second and first.startswith("hdfs:///shared/tractwise/job-")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(InterruptedError), temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/rows")
        raise InterruptedError
    assert not glob_paths(spark, temp_dir) and glob_paths(
        spark, get_checkpoint_dir(spark)
    )


def test_save_table_can_overwrite_its_own_source(spark, tmp_path):
    saved_df = save_table(spark.range(3), str(tmp_path))
    save_table(saved_df.withColumn("id", saved_df.id + 10), str(tmp_path))
    assert_same_rows(load_table(spark, str(tmp_path)), [(10,), (11,), (12,)])


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    save_table(spark.range(1), str(tmp_path))
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), folder.replacement() as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert load_table(spark, str(tmp_path)).count() == 1


def test_load_table_raises_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path / "nothing"))


def test_upsert_is_idempotent_per_batch_id(spark, tmp_path):
    batch_df = create_local_df(spark, [(1, 1), (1, 2), (None, 5)], "id long, n long")
    for batch_id in (0, 1, 1, 0):
        UpsertTable(spark, str(tmp_path), ["id"], add_up).upsert(batch_df, batch_id)
    table = UpsertTable(spark, str(tmp_path), ["id"], add_up)
    assert_same_rows(table.read(), [(1, 6), (None, 10)])


def test_only_large_batches_trigger_compaction(spark, tmp_path):
    def count_versions() -> int:
        return len(list(Path(tmp_path / "table").iterdir()))

    table = UpsertTable(spark, str(tmp_path), ["id"], add_up)
    large_df = spark.range(50_000).withColumn("n", F.lit(1))
    table.upsert(large_df)
    table.upsert(create_local_df(spark, [(7, 10), (-1, 1)], "id long, n long"))
    assert count_versions() == 1
    assert_same_rows(
        table.read().filter("id in (-1, 7, 8)"), [(-1, 1), (7, 11), (8, 1)]
    )

    table.upsert(large_df)
    assert count_versions() == 2
    assert_same_rows(
        table.read().filter("id in (-1, 7, 8)"), [(-1, 1), (7, 12), (8, 2)]
    )
    assert len(table.superseded()) == 3
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs.isdisjoint(Path(path).name for path in table.superseded())


def test_read_shuffles_only_rows_with_pending_updates(spark, tmp_path, join_strategy):
    table = UpsertTable(spark, str(tmp_path), ["id"], add_up)
    table.upsert(spark.range(50_000).selectExpr("nullif(id, 0) AS id", "1 AS n"))
    table.upsert(create_local_df(spark, [(7, 10), (None, 2)], "id long, n long"))
    merged_df = table.read()
    assert merged_df.count() == 50_000
    assert_same_rows(merged_df.filter("n > 1"), [(7, 11), (None, 3)])
    if join_strategy == "broadcast":
        unshuffled, shuffled = get_physical_plan(merged_df).split(
            "Exchange hashpartitioning"
        )
        assert "LeftAnti" in unshuffled and "LeftSemi" in shuffled.split("FileScan")[0]

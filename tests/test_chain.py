from pathlib import Path

import pytest

from tests.support import assert_same_rows, r_squared, run_reference_sql
from tractwise.plans import chain
from tractwise.plans.base_tables import PANEL_SOURCES, ROW_KEY
from tractwise.plans.chain import STAGES, StagedPipeline, UnfinishedStageError
from tractwise.plans.ingest import stage_raw_files


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("chain")


@pytest.fixture(scope="module")
def unbroken_run(spark, small_city, work_dir):
    return chain.raw_files_to_scores(spark, small_city, str(work_dir)).toArrow()


def test_scores_every_base_table_row(small_city, unbroken_run):
    columns = [*ROW_KEY, "childpoverty"]
    base_table = run_reference_sql(small_city, "abt_panel")
    assert_same_rows(unbroken_run.select(columns), base_table.select(columns))
    test_split = unbroken_run.to_pandas().query("split == 'test'")
    assert r_squared(test_split.childpoverty, test_split.prediction) > 0.6


def test_stage_raises_if_upstream_stages_are_unfinished(spark, tmp_path):
    with pytest.raises(UnfinishedStageError, match="register, partition before encode"):
        StagedPipeline(spark, str(tmp_path / "raw"), str(tmp_path / "out")).run_stage(
            "encode"
        )


def test_interrupted_run_resumes_with_same_result(
    spark, small_city, tmp_path, monkeypatch, unbroken_run
):
    raw_dir = stage_raw_files(spark, small_city, str(tmp_path / "raw"), PANEL_SOURCES)
    output_dir = tmp_path / "out"

    def write_partial_then_fail(encoded, folder):
        encoded.limit(5).write.parquet(f"{folder}/train")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "write_sets", write_partial_then_fail)
        StagedPipeline(spark, raw_dir, str(output_dir), "before_the_stop").run()

    # Use a different database to simulate the empty catalog of a new session.
    resumed = StagedPipeline(spark, raw_dir, str(output_dir), "after_the_stop")
    assert resumed.finished_stages() == ["register", "partition", "encode"]
    assert_same_rows(resumed.run(), unbroken_run)
    attempts = {stage: len(list((output_dir / stage).iterdir())) for stage in STAGES}
    assert attempts == dict.fromkeys(STAGES, 1) | {"split": 2}

    resumed.run_stage("register")
    assert resumed.finished_stages() == ["register"]

    Path(raw_dir, "evictions", "late.tsv").write_text("header\n1\n")
    assert resumed.finished_stages() == []
    with pytest.raises(UnfinishedStageError, match="register before partition"):
        resumed.run_stage("partition")


def test_reuses_stage_outputs_only_for_same_input_tables(
    spark, small_city, awkward_city, work_dir, unbroken_run
):
    assert_same_rows(
        chain.raw_files_to_scores(spark, small_city, str(work_dir)), unbroken_run
    )
    assert all(len(list(stage_dir.iterdir())) == 1 for stage_dir in work_dir.iterdir())

    scores_df = chain.raw_files_to_scores(spark, awkward_city, str(work_dir))
    # Unquoted text can't represent this dataset's empty tract code or its multiline offense level.
    columns = ["relative_data_year", "childpoverty"]
    assert_same_rows(
        scores_df.select(columns),
        run_reference_sql(awkward_city, "abt_panel").select(columns),
    )

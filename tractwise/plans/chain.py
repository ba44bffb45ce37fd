"""Resumable end-to-end pipeline from raw delimited files to a saved model and scored rows.

Each stage reads only the persisted output of earlier stages, and its own output is committed only
once complete. To resume an interrupted run, rerun it with the same directories. If the raw files
have changed since the first stage ran, all stages are invalidated.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tractwise.plans.base_tables import PANEL_SOURCES, build_panel_base_table
from tractwise.plans.city import override_complaints
from tractwise.plans.encoding import encode, read_encoded_csv, write_encoded_csv
from tractwise.plans.features import read_splits, write_sets
from tractwise.plans.ingest import (
    COMPLAINT_PARTITION_COLUMNS,
    COMPLAINT_TABLE,
    register_sources,
    validate_row_counts,
    stage_raw_files,
)
from tractwise.plans.models import SCORED_COLUMNS
from tractwise.plans.reports import report
from tractwise.plans.searches import over_lasso_grid, search_lassos, weight_table
from tractwise.session import wide_rows
from tractwise.sources.catalog import DEFAULT_DATABASE, Database, write_partitioned
from tractwise.sources.schemas import CRIME, Source
from tractwise.sources.tables import compute_tables_digest
from tractwise.sources.versions import VersionedFolder, load_table
from tractwise.storage import compute_listing_digest, resolve_work_dir

logger = logging.getLogger(__name__)

STAGES = ("register", "partition", "encode", "split", "tune", "score")


class UnfinishedStageError(RuntimeError):
    """Raised when a stage is run before its upstream stages have finished."""


class StagedPipeline:
    """Resumable pipeline over one delivery of raw files in ``<raw_dir>/<source name>``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        output_dir: str,
        database: str = DEFAULT_DATABASE,
    ):
        self._spark = spark
        self._raw_dir = raw_dir
        self._database = Database(spark, database)
        self._outputs = {
            stage: VersionedFolder(spark, f"{output_dir}/{stage}") for stage in STAGES
        }

    def finished_stages(self) -> list[str]:
        """Return the leading stages whose output is complete and newer than the previous one's."""
        first_output = self._outputs[STAGES[0]]
        if not (
            first_output.exists() and first_output.is_built_from(self._input_digest())
        ):
            return []
        finished, version = [], -1
        for stage, output in self._outputs.items():
            upstream_version = version
            version = output.last_number()
            if version <= upstream_version:
                break
            finished.append(stage)
        return finished

    def run(self) -> DataFrame:
        """Run from the first unfinished stage to the end, and return the scored rows."""
        for stage in STAGES[len(self.finished_stages()) :]:
            self._run_stage(stage)
        return self._spark.read.parquet(self._outputs["score"].current())

    def run_stage(self, stage: str) -> None:
        """Run a single stage. Rerunning a stage invalidates all downstream stages."""
        unfinished = STAGES[len(self.finished_stages()) : STAGES.index(stage)]
        if unfinished:
            raise UnfinishedStageError(f"Run {', '.join(unfinished)} before {stage}.")
        self._run_stage(stage)

    def probes(self) -> DataFrame:
        """Return each raw table's row count and probe result, recorded by the register stage."""
        return load_table(
            self._spark, f"{self._outputs['register'].current()}/reports/probes"
        )

    def _input_digest(self) -> str:
        source_dirs = [f"{self._raw_dir}/{source.name}" for source in PANEL_SOURCES]
        return compute_listing_digest(self._spark, source_dirs)

    def _run_stage(self, stage: str) -> None:
        logger.info("Running stage %s", stage)
        stage_fn = {
            "register": self._register,
            "partition": self._partition,
            "encode": self._encode,
            "split": self._split,
            "tune": self._tune,
            "score": self._score,
        }[stage]
        version = 1 + max(output.last_number() for output in self._outputs.values())
        input_digest = self._input_digest() if stage == STAGES[0] else None
        with self._outputs[stage].replacement(version, input_digest) as path, wide_rows(
            self._spark
        ):
            stage_fn(path)

    def _register(self, path: str) -> None:
        report(
            register_sources(self._database, self._raw_dir, PANEL_SOURCES),
            path,
            "probes",
        )

    def _partition(self, path: str) -> None:
        write_partitioned(self._raw_table(CRIME), path, COMPLAINT_PARTITION_COLUMNS)
        self._complaint_table(path)

    def _encode(self, path: str) -> None:
        complaints_df = self._complaint_table(self._outputs["partition"].current())
        loader = override_complaints(self._raw_table, complaints_df)
        write_encoded_csv(encode(build_panel_base_table(loader)), path)

    def _split(self, path: str) -> None:
        write_sets(
            read_encoded_csv(self._spark, self._outputs["encode"].current()), path
        )

    def _tune(self, path: str) -> None:
        splits_df = self._saved_sets()
        search, model = search_lassos(splits_df, over_lasso_grid)
        model.save(f"{path}/model")
        report(search.results(model, splits_df), path, "trials")
        report(weight_table(self._spark, model), path, "weights")

    def _score(self, path: str) -> None:
        model = PipelineModel.load(f"{self._outputs['tune'].current()}/model")
        scored_df = model.transform(self._saved_sets())
        scored_df.select(*SCORED_COLUMNS, "prediction").write.parquet(path)

    def _saved_sets(self) -> DataFrame:
        return read_splits(self._spark, self._outputs["split"].current())

    # A resumed run may have a new in-memory catalog, so tables are registered on every use.

    def _raw_table(self, source: Source) -> DataFrame:
        return self._database.register_delimited(
            source, f"{self._raw_dir}/{source.name}"
        )

    def _complaint_table(self, path: str) -> DataFrame:
        return self._database.register_partitioned(
            COMPLAINT_TABLE, CRIME.schema, path, COMPLAINT_PARTITION_COLUMNS
        )


def raw_files_to_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the input tables as raw files, then run or resume the full pipeline on them.

    A previous run is resumed only if the input tables are unchanged; otherwise all stages rerun.
    """
    output_dir = resolve_work_dir(spark, "chain", work_dir)
    raw_files = VersionedFolder(spark, f"{output_dir}/raw")
    input_digest = compute_tables_digest(spark, data_dir, PANEL_SOURCES)
    if not raw_files.is_built_from(input_digest):
        stage_raw_files(spark, data_dir, raw_files.root, PANEL_SOURCES, input_digest)
    pipeline = StagedPipeline(spark, raw_files.current(), output_dir)
    if not pipeline.finished_stages():
        pipeline.run_stage("register")
    validate_row_counts(spark, data_dir, PANEL_SOURCES, pipeline.probes().collect())
    return pipeline.run()

"""Incremental updates of the base table from delivered files, without reprocessing history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.frames import create_local_df, union_all
from tractwise.operators.joins import join_all, lookup_join
from tractwise.plans.base_tables import ROW_KEY, join_tracts_to_panel
from tractwise.plans.boroughs import (
    BOROUGH_YEAR_KEY,
    count_complaints_by_year,
    count_evictions_by_year,
)
from tractwise.plans.city import TableLoader, make_parquet_loader
from tractwise.plans.deliveries import latest_revisions, split_census_revisions
from tractwise.plans.records import get_labelled_tracts
from tractwise.plans.schools import aggregate_outcomes_by_cohort
from tractwise.sources.delimited import parse_lines, read_delimited
from tractwise.sources.landed import FILE_KEY, filter_data_lines, restore_files
from tractwise.sources.schemas import CENSUS, CRIME, EVICTIONS, LANDED_LINES
from tractwise.sources.tables import read_table
from tractwise.sources.versions import VersionedFolder, load_table, save_table
from tractwise.storage import materialize, temporary_folder, resolve_work_dir
from tractwise.threads import run_concurrently

# The persisted aggregates that are joined to form the borough panel.
_PANEL_COMPONENTS = ("evictions", "complaints", "outcomes")


class IncrementalBaseTable:
    """The panel base table, stored with its source tracts, aggregates and log of applied files.

    All components are committed atomically, so an interrupted run leaves the previous version
    intact, each file is applied exactly once, and the result is independent of file arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return self._store.exists()

    def rows(self) -> DataFrame:
        return self._part("rows")

    def create(self, load_source: TableLoader) -> None:
        """Run the initial full load from the historical data."""
        components = {
            "census": load_source(CENSUS).withColumn(
                "line_id", F.lit(None).cast("long")
            ),
            "evictions": count_evictions_by_year(load_source(EVICTIONS)),
            "complaints": count_complaints_by_year(load_source(CRIME)),
            "outcomes": aggregate_outcomes_by_cohort(load_source),
            "applied_files": create_local_df(
                self._spark, [], "feed string, file_name string"
            ),
        }
        with self._store.replacement() as path:
            tracts, panel = self._write_parts(path, components)
            join_tracts_to_panel(tracts, panel).write.parquet(f"{path}/rows")

    def apply(self, landed_lines: DataFrame) -> None:
        """Merge landed files into the table, skipping any that were already applied."""
        applied_files = self._part("applied_files")
        new_files = materialize(
            landed_lines.select(FILE_KEY)
            .distinct()
            .join(applied_files, FILE_KEY, "left_anti")
        )
        if new_files.isEmpty():
            return
        new_lines = lookup_join(landed_lines, new_files, FILE_KEY, "left_semi")
        revisions, _ = split_census_revisions(new_lines)
        evictions = parse_lines(filter_data_lines(new_lines, EVICTIONS), EVICTIONS)
        with self._store.replacement() as path, temporary_folder(
            self._spark, "delivery"
        ) as temp_dir:
            restore_files(new_lines, CRIME, f"{temp_dir}/crime")
            complaints = read_delimited(self._spark, f"{temp_dir}/crime", CRIME)
            components = {
                "census": latest_revisions(self._part("census").unionByName(revisions)),
                "evictions": _merge_counts(
                    self._part("evictions"), count_evictions_by_year(evictions)
                ),
                "complaints": _merge_counts(
                    self._part("complaints"), count_complaints_by_year(complaints)
                ),
                "outcomes": self._part("outcomes"),
                "applied_files": applied_files.unionByName(new_files).hint("rebalance"),
            }
            tracts, panel = self._write_parts(path, components)
            revised_keys = revisions.select(
                F.col("censustract").alias("census_tract")
            ).distinct()
            self._merged(tracts, panel, materialize(revised_keys)).write.parquet(
                f"{path}/rows"
            )

    def _merged(
        self, tracts: DataFrame, panel: DataFrame, revised_keys: DataFrame
    ) -> DataFrame:
        """Return the stored rows with revised tracts and changed borough-years recomputed."""
        old_panel = join_all(map(self._part, _PANEL_COMPONENTS), BOROUGH_YEAR_KEY)
        changed_keys = materialize(
            panel.subtract(old_panel).select(BOROUGH_YEAR_KEY).distinct()
        )

        def filter_unchanged(df: DataFrame) -> DataFrame:
            return lookup_join(df, changed_keys, BOROUGH_YEAR_KEY, "left_anti")

        revised_tracts = lookup_join(
            tracts, revised_keys, ["census_tract"], "left_semi"
        )
        return union_all(
            [
                join_tracts_to_panel(
                    tracts, panel.join(changed_keys, BOROUGH_YEAR_KEY, "left_semi")
                ),
                join_tracts_to_panel(revised_tracts, filter_unchanged(panel)),
                lookup_join(
                    filter_unchanged(self.rows()),
                    revised_keys,
                    ["census_tract"],
                    "left_anti",
                ),
            ]
        )

    def _part(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._store.current()}/{name}")

    def _write_parts(
        self, path: str, components: dict[str, DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Write the components and return the labelled tracts and borough panel built from them."""

        def write_and_reload(name: str) -> DataFrame:
            components[name].write.parquet(f"{path}/{name}")
            return self._spark.read.schema(components[name].schema).parquet(
                f"{path}/{name}"
            )

        reloaded = dict(
            zip(
                components,
                run_concurrently(self._spark, write_and_reload, list(components)),
            )
        )
        panel = join_all(
            [reloaded[name] for name in _PANEL_COMPONENTS], BOROUGH_YEAR_KEY
        )
        return get_labelled_tracts(reloaded["census"]), panel


def diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key with its ``change``: inserted, deleted, updated or unchanged.

    Both keys and values are compared with null-safe equality.
    """

    def to_key_value(df: DataFrame, value_column: str) -> DataFrame:
        return df.select(
            F.struct(*key_columns).alias("key"),
            F.struct(*before.columns).alias(value_column),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = to_key_value(before, "old").join(
        to_key_value(after, "new"), "key", "full"
    )
    return joined_df.withColumn("row", F.coalesce(new, old)).select(
        "row.*", change_type.alias("change")
    )


def deliveries_to_base_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply all delivered files to the base table and diff it against the pre-delivery snapshot."""
    folder = resolve_work_dir(spark, "delivery", work_dir)
    table = IncrementalBaseTable(spark, f"{folder}/base_table")
    if not table.exists():
        table.create(make_parquet_loader(spark, data_dir))
    snapshot = VersionedFolder(spark, f"{folder}/base_table_before_deliveries")
    if not snapshot.exists():
        save_table(table.rows(), snapshot.root)
    table.apply(read_table(spark, data_dir, LANDED_LINES))
    return diff_rows(load_table(spark, snapshot.root), table.rows(), ROW_KEY)


def _merge_counts(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Sum two count tables by key. The last column is the count and the others form the key."""
    *key_columns, count_column = counts.columns
    return (
        counts.unionByName(new_counts)
        .groupBy(*key_columns)
        .agg(F.sum(count_column).alias(count_column))
    )

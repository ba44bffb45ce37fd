"""Models whose features follow the data: any boroughs and offence levels, and any base table."""

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.ml.evaluation import regression_metrics
from tractwise.ml.indicators import OneHotEstimator
from tractwise.ml.stages import load_model, save_model
from tractwise.operators.frames import create_local_df, union_all
from tractwise.operators.profiling import is_sparse, missing_counts
from tractwise.operators.splitting import stratified_split
from tractwise.plans.base_tables import (
    ROW_KEY,
    abt_borough_wide,
    abt_panel,
    abt_tract_wide,
)
from tractwise.plans.city import LABEL, SEED
from tractwise.plans.encoding import CATEGORY_LEVELS
from tractwise.plans.features import (
    TEST_FRACTION,
    split_by_tract,
    materialize_for_training,
)
from tractwise.plans.reports import report
from tractwise.plans.searches import over_lasso_grid, search_lassos
from tractwise.sources.versions import save_table
from tractwise.storage import materialize, resolve_work_dir
from tractwise.threads import run_concurrently

# Overall poverty all but gives the label away.
_NON_FEATURE_COLUMNS = ("census_tract", "split", "poverty", LABEL)


def learned_encoding_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the unencoded base table with one saved Lasso that holds the levels it has learnt.

    ``indicators`` names those of a row's one-hot features that are 1.
    """
    base_table = abt_panel(spark, data_dir)
    rows = materialize_for_training(
        stratified_split(base_table, "borough", ROW_KEY, TEST_FRACTION, SEED)
    )
    encoder = OneHotEstimator(inputCols=list(CATEGORY_LEVELS)).fit(rows)
    features = [*encoder.indicators(), *_get_measure_columns(rows)]
    _, tuned = search_lassos(encoder.transform(rows), over_lasso_grid, features)
    folder = f"{resolve_work_dir(spark, 'model', work_dir)}/learned_encoding_model"
    save_model(spark, PipelineModel([encoder, *tuned.stages]), folder)

    model = load_model(spark, folder)
    encoder, preparation, _ = model.stages
    ones = [
        F.when(F.col(name) == 1, spelt) for name, spelt in encoder.indicators().items()
    ]
    return model.transform(rows).select(
        *ROW_KEY,
        "borough",
        "split",
        LABEL,
        F.lit(len(preparation.getInputCols())).alias("feature_count"),
        F.concat_ws(",", *ones).alias("indicators"),
        "prediction",
    )


def base_table_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune a Lasso on each of the three base tables, and compare them on the same held-out tracts.

    Only tracts that all three hold take part, and each counts once, with the mean prediction of its
    rows. Features that are missing in over 5% of a table's rows are left out and reported.
    """
    folder = resolve_work_dir(spark, "base-tables", work_dir)
    builders = [abt_panel, abt_borough_wide, abt_tract_wide]

    def build(job: Callable[[SparkSession, str], DataFrame]) -> tuple[str, DataFrame]:
        return job.__name__, save_table(
            job(spark, data_dir), f"{folder}/{job.__name__}"
        )

    tables = dict(run_concurrently(spark, build, builders))
    tracts = [table.select("census_tract", "borough") for table in tables.values()]
    common = materialize(reduce(DataFrame.intersect, tracts))
    sides = materialize(split_by_tract(common).drop("borough"))

    def compare(name: str) -> DataFrame:
        rows = materialize_for_training(tables[name].join(sides, "census_tract"))
        return _compute_tract_errors(rows, name, folder)

    return union_all(run_concurrently(spark, compare, list(tables)))


def _get_measure_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name in rows.columns
        if name not in (*CATEGORY_LEVELS, *_NON_FEATURE_COLUMNS)
    ]


def _compute_tract_errors(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Per split the errors over tracts of the Lasso tuned on one base table."""
    gaps = missing_counts(rows.select(_get_measure_columns(rows)))
    sparse = gaps.filter(is_sparse(F.col("null_count"), F.col("row_count"))).collect()
    report(
        create_local_df(rows.sparkSession, sparse, gaps.schema),
        folder,
        f"{name}_sparse_features",
    )

    encoder = OneHotEstimator(
        inputCols=[column for column in CATEGORY_LEVELS if column in rows.columns]
    ).fit(rows)
    dense = rows.drop(*[found.column_name for found in sparse])
    features = [*encoder.indicators(), *_get_measure_columns(dense)]
    encoded = encoder.transform(dense)
    search, model = search_lassos(encoded, over_lasso_grid, features, whole_tracts=True)
    per_tract = (
        model.transform(encoded)
        .groupBy("census_tract", "split", LABEL)
        .agg(F.avg("prediction").alias("prediction"))
    )
    return regression_metrics(per_tract, LABEL, ["split"]).select(
        F.lit(name).alias("base_table"),
        "split",
        F.col("row_count").alias("tract_count"),
        F.lit(len(features)).alias("feature_count"),
        F.lit(len(sparse)).alias("dropped_features"),
        F.lit(search.best["alpha"]).alias("alpha"),
        "rmse",
        "r2",
    )

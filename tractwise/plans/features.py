"""Model input preparation: train/test splitting, feature selection, imputation and scaling."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions import stratum_key
from tractwise.ml.preparation import FeaturePreprocessor, PreparationModel
from tractwise.operators.frames import create_local_df
from tractwise.operators.splitting import stratified_split
from tractwise.operators.statistics import (
    approximate_medians,
    fill_with_medians,
    unpivot_values,
)
from tractwise.plans.base_tables import ROW_KEY, abt_panel
from tractwise.plans.city import LABEL, SEED
from tractwise.plans.encoding import (
    BOROUGH_INDICATORS,
    ENCODED_SCHEMA,
    FEATURES,
    MEASURES,
    abt_encoded_export,
    build_encoded_table,
)
from tractwise.plans.reports import report
from tractwise.sources.schemas import CENSUS_MEASURES
from tractwise.sources.versions import VersionedFolder
from tractwise.storage import glob_paths, materialize, touch, resolve_work_dir

SPLITS = ("train", "test")
TEST_FRACTION = Fraction(1, 5)
VARIANCE_THRESHOLD = 0.025
MEDIAN_RELATIVE_ERROR = 0.0002

_MODEL_COLUMNS = [*ROW_KEY, "stratum", "split", LABEL, *FEATURES]
_SPLIT_SCHEMA = (
    StructType(list(ENCODED_SCHEMA)).add("stratum", "string").add("split", "string")
)


def split_by_row(encoded_df: DataFrame) -> DataFrame:
    """Add ``stratum`` and ``split`` columns for a row-level 80/20 split, stratified by borough.

    Rows from the same tract share a label and can appear in both the train and test sets.
    """
    stratified_df = encoded_df.withColumn("stratum", stratum_key(BOROUGH_INDICATORS))
    return stratified_split(stratified_df, "stratum", ROW_KEY, TEST_FRACTION, SEED)


def split_by_tract(df: DataFrame) -> DataFrame:
    """Add a ``split`` column for an 80/20 split, grouped by tract and stratified by borough."""
    return stratified_split(
        df, "borough", ["census_tract"], TEST_FRACTION, SEED, grouped=True
    )


def build_model_input(encoded_df: DataFrame) -> DataFrame:
    """Split by row and select the row key, stratum, split, label and raw features."""
    return split_by_row(encoded_df).select(_MODEL_COLUMNS)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training rows, the only ones to use for fitting and model selection."""
    return df.filter(F.col("split") == "train")


def materialize_for_training(df: DataFrame) -> DataFrame:
    """Materialize the split data for multi-pass fitting; raise if there are no training rows."""
    df = materialize(df)
    if filter_training_rows(df).isEmpty():
        raise ValueError(
            "There are no training rows: no labelled tract has a borough panel."
        )
    return df


def build_preprocessor(output_col: str = "features") -> FeaturePreprocessor:
    """Create an unfitted preprocessor that imputes and scales the 48 features."""
    return FeaturePreprocessor(
        inputCols=FEATURES, outputCol=output_col, together=CENSUS_MEASURES
    )


def fit_preprocessor(df: DataFrame) -> PreparationModel:
    """Fit median imputation and scaling on the training rows only, to avoid test set leakage."""
    return build_preprocessor().fit(filter_training_rows(df))


def compute_feature_variances(df: DataFrame) -> DataFrame:
    """Compute each feature's training and overall variance.

    ``kept`` is true if the training variance exceeds ``VARIANCE_THRESHOLD``.
    """
    train_variance = F.var_pop(F.when(F.col("split") == "train", F.col("value")))
    variances_df = (
        unpivot_values(df, FEATURES, keep=["split"])
        .groupBy("index")
        .agg(
            train_variance.alias("train_variance"),
            F.var_pop("value").alias("overall_variance"),
        )
    )
    return (
        create_local_df(
            df.sparkSession, enumerate(FEATURES), "index int, feature string"
        )
        .join(variances_df, "index", "left")
        .withColumn(
            "kept", (F.col("train_variance") > VARIANCE_THRESHOLD).eqNullSafe(True)
        )
        .drop("index")
    )


def write_sets(encoded_df: DataFrame, path: str) -> None:
    """Write the ``split=train`` and ``split=test`` partitions and a near-zero variance report."""
    build_model_input(encoded_df).write.partitionBy("split").parquet(f"{path}/rows")
    for split in SPLITS:
        touch(encoded_df.sparkSession, f"{path}/rows/split={split}/_SAVED")
    low_variance_df = compute_feature_variances(
        read_splits(encoded_df.sparkSession, path)
    ).filter(~F.col("kept"))
    report(low_variance_df, path, "near_zero_variance")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved train and test sets; raise ``FileNotFoundError`` if either is missing."""
    for split in SPLITS:
        if not glob_paths(spark, f"{path}/rows/split={split}/_SAVED"):
            raise FileNotFoundError(f"{path} holds no {split} set.")
    return (
        spark.read.schema(_SPLIT_SCHEMA).parquet(f"{path}/rows").select(_MODEL_COLUMNS)
    )


def train_test_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the exported base table 80/20 within each borough, save both sets and reload them."""
    output_dir = resolve_work_dir(spark, "sets", work_dir)
    encoded_df = abt_encoded_export(spark, data_dir, output_dir)
    with VersionedFolder(spark, f"{output_dir}/sets").replacement() as path:
        write_sets(encoded_df, path)
    return read_splits(spark, path)


def tract_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the base table 80/20, grouped by tract to prevent label leakage between the sets."""
    return split_by_tract(abt_panel(spark, data_dir).select(*ROW_KEY, "borough"))


def variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's variance and whether its training variance exceeds 0.025."""
    return compute_feature_variances(
        build_model_input(build_encoded_table(spark, data_dir))
    )


def screened_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input without the features that have low variance on the training rows."""
    model_input_df = build_model_input(build_encoded_table(spark, data_dir))
    return model_input_df.drop(*find_low_variance_features(model_input_df))


def find_low_variance_features(df: DataFrame) -> list[str]:
    """Return the names of the features whose training variance does not exceed the threshold."""
    return [
        row.feature
        for row in compute_feature_variances(df).filter(~F.col("kept")).collect()
    ]


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the base table's measures with each column's exact median."""
    return fill_with_medians(
        abt_panel(spark, data_dir).select(*ROW_KEY, *MEASURES), MEASURES
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each measure in a single pass that shuffles only quantile sketches."""
    medians_df = approximate_medians(
        abt_panel(spark, data_dir), MEASURES, MEDIAN_RELATIVE_ERROR
    )
    return medians_df.withColumnRenamed("column_name", "feature")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale all 48 features to mean 0 and variance 1, fitting on the full base table."""
    encoded_df = build_encoded_table(spark, data_dir)
    preprocessed_df = build_preprocessor().fit(encoded_df).with_array(encoded_df)
    feature_columns = [
        F.get("features", i).alias(name) for i, name in enumerate(FEATURES)
    ]
    return preprocessed_df.select(*ROW_KEY, LABEL, *feature_columns)


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's feature array, with imputation and scaling fitted on training rows only."""
    df = build_model_input(build_encoded_table(spark, data_dir))
    return (
        fit_preprocessor(df).with_array(df).select(*ROW_KEY, "split", LABEL, "features")
    )

"""Child poverty regressors with fixed hyperparameters: fit on training rows, score all rows."""

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.ml.boosting import BoostedTrees, fit_boosters
from tractwise.ml.ensemble import weighted_ensemble
from tractwise.ml.evaluation import error_metrics
from tractwise.ml.linear import lasso, least_squares
from tractwise.ml.networks import NeuralNetwork
from tractwise.ml.repeatable import fit_repeatably
from tractwise.ml.stages import load_model, save_model
from tractwise.plans.base_tables import ROW_KEY, abt_panel
from tractwise.plans.city import LABEL, SEED
from tractwise.plans.encoding import FEATURES, encode, build_encoded_table
from tractwise.plans.features import (
    fit_preprocessor,
    build_model_input,
    build_preprocessor,
    split_by_row,
    materialize_for_training,
    filter_training_rows,
)
from tractwise.storage import resolve_work_dir

SCORED_COLUMNS = [*ROW_KEY, "split", LABEL]

# All rows of a tract have the same census measures.
GROUP_COLUMN = "census_tract"

FOREST_SEED = 42
SAVED_MODEL_ALPHA = 0.1

# Caps the split statistics a forest task aggregates per pass so that they fit in the CPU cache.
_FOREST_MAX_MEMORY_MB = 8

# The (max depth, learning rate) and weight of each booster in the ensemble.
ENSEMBLE_MEMBERS = [(2, 0.2), (3, 0.1), (4, 0.05), (5, 0.01), (6, 0.01)]
ENSEMBLE_WEIGHTS = [0.2, 0.2, 0.2, 0.2, 0.2]


def build_booster(
    max_depth: int = 5, learning_rate: float = 0.1, loss: str = "squared"
) -> BoostedTrees:
    """Build a gradient booster with 100 iterations. The defaults give the untuned baseline."""
    return BoostedTrees(
        labelCol=LABEL,
        groupCol=GROUP_COLUMN,
        maxDepth=max_depth,
        learningRate=learning_rate,
        loss=loss,
    )


def build_random_forest(
    trees: int, max_depth: int, min_leaf_fraction: float, max_features: str
) -> RandomForestRegressor:
    """Build a seeded random forest. ``max_features`` is the subset strategy: 'all' or 'sqrt'."""
    estimator = RandomForestRegressor(
        labelCol=LABEL,
        numTrees=trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=min_leaf_fraction,
        featureSubsetStrategy=max_features,
        seed=FOREST_SEED,
    )
    # The memory cap changes node batching, which would alter any randomly sampled feature subsets.
    return (
        estimator.setMaxMemoryInMB(_FOREST_MAX_MEMORY_MB)
        if max_features == "all"
        else estimator
    )


def build_small_network() -> NeuralNetwork:
    """Build a small three-layer ReLU network: exactly 300 full-batch steps, no regularization."""
    return NeuralNetwork(
        labelCol=LABEL,
        groupCol=GROUP_COLUMN,
        hiddenLayers=[10, 7, 5],
        alpha=0.0,
        learningRate=0.01,
        numSteps=300,
        seed=SEED,
    )


def build_mlp(
    hidden_layers: str = "100", activation: str = "relu", alpha: float = 0.0001
) -> NeuralNetwork:
    """Build an MLP. ``hidden_layers`` is a comma-separated list of layer sizes, e.g. '50,50'."""
    layer_sizes = [int(size) for size in hidden_layers.split(",")]
    return NeuralNetwork(
        labelCol=LABEL,
        groupCol=GROUP_COLUMN,
        hiddenLayers=layer_sizes,
        activation=activation,
        alpha=alpha,
        learningRate=0.05,
        numSteps=100,
        seed=SEED,
    )


def build_ensemble_boosters() -> list[BoostedTrees]:
    """Build the unfitted base estimators of the weighted ensemble."""
    return [
        build_booster(max_depth, learning_rate)
        for max_depth, learning_rate in ENSEMBLE_MEMBERS
    ]


def preprocess_features(df: DataFrame, as_vector: bool = True) -> DataFrame:
    """Replace the feature columns of an already split dataset with one preprocessed vector.

    Only MLlib estimators need the vector type. Boosters and networks read a plain array faster.
    """
    df = materialize_for_training(df)
    preprocessor = fit_preprocessor(df)
    return (
        preprocessor.transform(df) if as_vector else preprocessor.with_array(df)
    ).drop(*FEATURES)


def load_preprocessed_rows(
    spark: SparkSession, data_dir: str, as_vector: bool = True
) -> DataFrame:
    """Load the base table with a row-level train/test split and run :func:`preprocess_features`."""
    return preprocess_features(
        build_model_input(build_encoded_table(spark, data_dir)), as_vector
    )


def with_predictions(df: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Add a prediction column named after each model, dropping any intermediate columns."""
    for name, model in models.items():
        df = model.transform(df).select(*df.columns, F.col("prediction").alias(name))
    return df


def linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty by ordinary least squares."""
    return _fit_and_predict(
        load_preprocessed_rows(spark, data_dir), least_squares(LABEL)
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty with a random forest of 100 trees."""
    df = load_preprocessed_rows(spark, data_dir)
    model = fit_repeatably(
        filter_training_rows(df), build_random_forest(100, 6, 0.01, "all")
    )
    return model.transform(df).select(*SCORED_COLUMNS, "prediction")


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty with untuned gradient-boosted trees."""
    return _fit_and_predict(
        load_preprocessed_rows(spark, data_dir, as_vector=False), build_booster()
    )


def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty with a small three-layer network trained on the full batch."""
    return _fit_and_predict(
        load_preprocessed_rows(spark, data_dir, as_vector=False), build_small_network()
    )


def perceptron_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty with an L2-regularized MLP with 100 hidden units."""
    return _fit_and_predict(
        load_preprocessed_rows(spark, data_dir, as_vector=False), build_mlp()
    )


def robust_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty by gradient boosting with outlier-robust absolute and Huber losses."""
    df = load_preprocessed_rows(spark, data_dir, as_vector=False)
    boosters = {
        f"{loss}_prediction": build_booster(loss=loss) for loss in ("absolute", "huber")
    }
    models = fit_boosters(filter_training_rows(df), list(boosters.values()))
    return with_predictions(df, dict(zip(boosters, models))).select(
        *SCORED_COLUMNS, *boosters
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict child poverty with five differently tuned boosters and their weighted mean."""
    df = load_preprocessed_rows(spark, data_dir, as_vector=False).select(
        *SCORED_COLUMNS, "features"
    )
    base_models = fit_boosters(filter_training_rows(df), build_ensemble_boosters())
    return (
        weighted_ensemble(base_models, ENSEMBLE_WEIGHTS).transform(df).drop("features")
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save and reload a preprocessing and Lasso pipeline, then score its input with both copies."""
    model_path = f"{resolve_work_dir(spark, 'model', work_dir)}/lasso_model"
    df = materialize_for_training(
        build_model_input(build_encoded_table(spark, data_dir))
    )
    stages = [build_preprocessor(), lasso(LABEL, SAVED_MODEL_ALPHA)]
    model = Pipeline(stages=stages).fit(filter_training_rows(df))
    save_model(spark, model, model_path)
    models = {"fitted": model, "reloaded_prediction": load_model(spark, model_path)}
    return with_predictions(df, models).select(
        *SCORED_COLUMNS, F.col("fitted").alias("prediction"), "reloaded_prediction"
    )


def borough_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OLS error metrics per split and borough. A null borough marks the split total."""
    df = preprocess_features(
        split_by_row(encode(abt_panel(spark, data_dir), keep=["borough"]))
    )
    scored_df = least_squares(LABEL).fit(filter_training_rows(df)).transform(df)
    grouped = scored_df.groupingSets(
        [["split", "borough"], ["split"]], "split", "borough"
    )
    return grouped.agg(*error_metrics(LABEL))


def _fit_and_predict(df: DataFrame, estimator: Estimator) -> DataFrame:
    model = estimator.fit(filter_training_rows(df))
    return model.transform(df).select(*SCORED_COLUMNS, "prediction")

"""Base classes and shared helpers for this package's pipeline stages."""

from collections.abc import Callable, Mapping
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tractwise.operators.matrices import as_matrix
from tractwise.sources.versions import VersionedFolder

# Sentinel fold index: no fold is held out, so the fit uses all rows.
NO_FOLD = -1


def param(name: str, description: str) -> Param:
    """Declare a ``Param`` as a class attribute of a stage."""
    return Param(Params._dummy(), name, description)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all its state, including fitted state, in params so MLlib can save it."""

    DEFAULTS: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class RegressionStage(PersistableStage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """A stage with MLlib's standard features, label and prediction columns."""

    def column_params(self) -> dict[str, str]:
        """Return the column name params that an estimator passes to its model."""
        col_params = (self.featuresCol, self.labelCol, self.predictionCol)
        return {
            col_param.name: self.getOrDefault(col_param) for col_param in col_params
        }

    def feature_array(self, df: DataFrame) -> Column:
        """Return the features column as ``array<double>``, accepting arrays or MLlib vectors."""
        features_col = self.getFeaturesCol()
        if isinstance(df.select(features_col).schema[0].dataType, ArrayType):
            return F.col(features_col).cast("array<double>")
        return vector_to_array(features_col)


class IterativeEstimator(RegressionStage, Estimator):
    """An estimator that makes multiple passes over its cached training data."""

    groupCol = param(
        "groupCol",
        "a column naming small groups of rows with many features in common; it only saves time",
    )

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(groupCol=None)


class BatchScoredModel(RegressionStage, Model):
    """A model that scores rows in batches, one feature matrix at a time."""

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a serializable function that maps a feature matrix to predictions on executors."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = self.predictor()

        @F.arrow_udf(DoubleType())
        def predict_udf(features: pa.Array) -> pa.Array:
            return pa.array(predict(as_matrix(features)), pa.float64())

        features = self.feature_array(dataset)
        return dataset.withColumn(self.getPredictionCol(), predict_udf(features))


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a model and its preprocessing stages, replacing any existing model in ``folder``."""
    with VersionedFolder(spark, folder).replacement() as path:
        model.save(path)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model that :func:`save_model` successfully wrote to ``folder``."""
    return PipelineModel.load(VersionedFolder(spark, folder).current())

"""One-hot encoding as a pipeline stage, so that the fitted levels are saved with the model.

MLlib's indexer and encoder would produce one vector per column, sort numbers lexicographically,
and treat null as a level. Here each level gets a named column, which downstream stages can impute
and scale.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame

from tractwise.ml.stages import PersistableStage, param
from tractwise.operators.reshape import (
    collect_distinct_levels,
    get_indicator_names,
    one_hot_encode,
)


class OneHotEstimator(PersistableStage, Estimator, HasInputCols):
    """Learns the distinct non-null values of each input column, in ascending order."""

    def _fit(self, dataset: DataFrame) -> "OneHotModel":
        return OneHotModel(levels=collect_distinct_levels(dataset, self.getInputCols()))


class OneHotModel(PersistableStage, Model):
    """Adds a 0/1 indicator column per level. Null and unseen values are encoded as all zeros."""

    levels = param("levels", "the levels of each encoded column")

    def indicators(self) -> dict[str, str]:
        """Map each indicator column, in order, to its raw ``<column>_<level>`` name."""
        return get_indicator_names(self.getOrDefault(self.levels))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return one_hot_encode(
            dataset, self.getOrDefault(self.levels), keep=dataset.columns
        )

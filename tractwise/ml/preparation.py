"""Median imputation and standardization, fitted together.

MLlib's built-in stages would give different results: its imputer uses an approximate median with
no interpolation, and its scaler uses the sample rather than the population standard deviation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions import as_column
from tractwise.ml.stages import NO_FOLD, PersistableStage, param
from tractwise.operators.ranking import exact_quantiles
from tractwise.operators.statistics import value_counts
from tractwise.storage import materialize


class ScalingStats(NamedTuple):
    """Per-column median, plus the mean and standard deviation after median imputation."""

    medians: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def apply(
        self, values: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Impute and standardize the given columns inside a task.

        This is the NumPy equivalent of what :class:`PreparationModel` does in SQL.
        """
        medians, means, stddevs = (statistic[columns] for statistic in self)
        centered = np.where(np.isnan(values), medians, values) - means
        return centered / np.where(stddevs > 0, stddevs, np.inf)


def fit_scaling_stats(
    df: DataFrame,
    columns: Sequence[str],
    num_folds: int = 0,
    together: Sequence[str] = (),
) -> dict[int, ScalingStats]:
    """Compute scaling statistics keyed by held-out ``fold``, with ``NO_FOLD`` for all rows.

    Each fold's statistics exclude that fold's rows. All statistics are derived from distinct value
    counts; see :func:`value_counts` for how ``together`` speeds up the counting.
    """
    if num_folds:
        fold_counts = value_counts(df, columns, ["fold"], together)
        counts = (
            fold_counts.withColumn(
                "held_out", F.explode(F.lit([NO_FOLD, *range(num_folds)]))
            )
            .filter(F.col("held_out") != F.col("fold"))
            .groupBy("held_out", "index", "value")
            .agg(F.sum("count").alias("count"))
        )
    else:
        counts = value_counts(df, columns, [], together).withColumn(
            "held_out", F.lit(NO_FOLD)
        )
    counts = materialize(counts)

    # Safe to broadcast: there is one median per fold and column, regardless of the row count.
    keys = ["held_out", "index"]
    medians = exact_quantiles(counts, keys, [0.5]).withColumn(
        "median", F.get("quantiles", 0)
    )

    # Centering on the median makes imputed values and constant columns exactly 0, and avoids
    # catastrophic cancellation.
    offset = F.coalesce(F.col("value") - F.col("median"), F.lit(0.0))
    moments = (
        counts.join(F.broadcast(medians), keys)
        .groupBy(*keys, "median")
        .agg(
            F.sum(F.col("count") * offset) / F.sum("count"),
            F.sum(F.col("count") * offset * offset) / F.sum("count"),
        )
    )

    stats_by_fold = {
        fold: ScalingStats(*np.zeros((3, len(columns))))
        for fold in (NO_FOLD, *range(num_folds))
    }
    for held_out, index, median, mean_offset, mean_square in moments.collect():
        stats = stats_by_fold[held_out]
        stats.medians[index] = median
        stats.means[index] = median + _round_for_reproducibility(mean_offset)
        stats.deviations[index] = np.sqrt(
            _round_for_reproducibility(mean_square - mean_offset * mean_offset)
        )
    return stats_by_fold


def _round_for_reproducibility(value: float) -> float:
    """Round to 12 significant digits so that summation order doesn't change results across runs."""
    return float(f"{value:.12g}")


class FeaturePreprocessor(PersistableStage, Estimator, HasInputCols, HasOutputCol):
    """Imputes exact medians, scales to zero mean and unit variance, and assembles a vector."""

    together = param(
        "together", "input columns that repeat as a whole, which speeds up the fit"
    )

    DEFAULTS = {"outputCol": "features", "together": []}

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        columns = self.getInputCols()
        stats = fit_scaling_stats(
            dataset, columns, together=self.getOrDefault("together")
        )[NO_FOLD]
        return PreparationModel.of(columns, stats, self.getOutputCol())


class PreparationModel(PersistableStage, Model, HasInputCols, HasOutputCol):
    """Model fitted by :class:`FeaturePreprocessor`.

    Columns that were constant or entirely missing during fitting always map to 0.
    """

    medians = param("medians", "the value that replaces null and NaN in each column")
    means = param("means", "the mean of each filled column")
    deviations = param(
        "deviations", "the population standard deviation of each filled column"
    )

    @classmethod
    def of(
        cls, columns: Sequence[str], stats: ScalingStats, output_col: str = "features"
    ) -> "PreparationModel":
        stat_params = {
            name: values.tolist() for name, values in stats._asdict().items()
        }
        return cls(inputCols=list(columns), outputCol=output_col, **stat_params)

    def with_array(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but the output column is a plain array instead of a vector."""
        stats = ScalingStats(
            *[np.array(self.getOrDefault(name)) for name in ScalingStats._fields]
        )

        def scale_column(
            name: str, median: float, mean: float, stddev: float
        ) -> Column:
            if not stddev > 0:
                return F.lit(0.0)
            return (F.coalesce(as_column(name), F.lit(median)) - mean) * (1 / stddev)

        # A division or NaN check per column makes the generated method too large for the JVM to
        # JIT-compile, slowing the stage 4x. Instead, let NaN propagate and impute it afterwards,
        # only in the affected rows.
        output_col = self.getOutputCol()
        imputed = F.zip_with(output_col, F.lit(stats.apply(stats.medians)), F.nanvl)
        scaled_cols = map(
            scale_column, self.getInputCols(), *[values.tolist() for values in stats]
        )
        return df.withColumn(output_col, F.array(*scaled_cols)).withColumn(
            output_col,
            F.when(F.array_contains(output_col, np.nan), imputed).otherwise(
                F.col(output_col)
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        return self.with_array(dataset).withColumn(
            output_col, array_to_vector(output_col)
        )

"""Regression metrics. R-squared is 1 - MSE / population variance of the evaluated labels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_metrics(label_col: str, prediction_col: str = "prediction") -> list[Column]:
    """Return aggregate expressions for ``row_count``, ``mse``, ``rmse`` and ``r2``.

    ``r2`` is null if the label is constant.
    """
    mse = F.avg(F.pow(F.col(prediction_col) - F.col(label_col), 2))
    return [
        F.count("*").alias("row_count"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop(label_col))).alias("r2"),
    ]


def regression_metrics(
    scored_df: DataFrame,
    label_col: str,
    by: Sequence[str],
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute :func:`error_metrics` for each group in a single pass."""
    return scored_df.groupBy(*by).agg(*error_metrics(label_col, prediction_col))


class ErrorSums(NamedTuple):
    """Sufficient statistics for regression metrics, summed across tasks.

    Undefined metrics are NaN.
    """

    rows: float
    labels: float
    squared_labels: float
    squared_errors: float

    BYTES = 256

    @classmethod
    def of(cls, labels: np.ndarray, predictions: np.ndarray | float) -> "ErrorSums":
        errors = labels - predictions
        return cls(len(labels), labels.sum(), labels @ labels, errors @ errors)

    @property
    def label_mean(self) -> float:
        return self.labels / max(self.rows, 1)

    @property
    def label_variance(self) -> float:
        return max(self.squared_labels / max(self.rows, 1) - self.label_mean**2, 0.0)

    @property
    def rmse(self) -> float:
        return np.sqrt(self.squared_errors / self.rows) if self.rows else np.nan

    @property
    def r2(self) -> float:
        return 1 - self.rmse**2 / self.label_variance if self.label_variance else np.nan

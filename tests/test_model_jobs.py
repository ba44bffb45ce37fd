"""Tests that run model jobs with production settings and evaluate them on held-out rows."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, r_squared, run_reference_sql
from tractwise.jobs import JOBS
from tractwise.plans.base_tables import ROW_KEY
from tractwise.threads import run_concurrently

# Minimum R-squared expected of each job on both the train and test splits.
SCORING_JOBS = {
    "linear_scores": 0.6,
    "saved_model_scoring": 0.6,
    "forest_scores": 0.7,
    "boosted_scores": 0.7,
    "ensemble_scores": 0.7,
    "network_scores": 0.5,
    "perceptron_scores": 0.5,
}


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def lasso_lower_bound(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, alpha: float
):
    """Return the dual objective at the scaled residuals, a lower bound on the primal objective."""
    centered_labels = labels - labels.mean()
    residuals = centered_labels - features @ weights
    dual = residuals * min(
        1, alpha * len(labels) / np.abs(features.T @ residuals).max()
    )
    return (centered_labels @ dual - dual @ dual / 2) / len(labels)


def test_all_edge_case_rows_are_scored(spark, awkward_city):
    job_names = [
        "linear_scores",
        "forest_scores",
        "robust_boosted_scores",
        "saved_model_scoring",
    ]
    columns = [*ROW_KEY, "childpoverty"]
    base_table = run_reference_sql(awkward_city, "abt_panel").select(columns)

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, awkward_city).toArrow()

    for scores in run_concurrently(spark, run_job, job_names):
        assert_same_rows(scores.select(columns), base_table)
        test_pdf = scores.to_pandas().query("split == 'test'")
        for _, predictions in test_pdf.filter(like="prediction").items():
            assert (
                r_squared(test_pdf.childpoverty.to_numpy(), predictions.to_numpy())
                > 0.7
            )

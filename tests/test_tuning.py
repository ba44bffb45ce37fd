import math

import numpy as np
import pytest

from tests.support import assert_same_rows
from tractwise.ml.evaluation import regression_metrics
from tractwise.operators.frames import create_local_df


def test_r_squared_can_be_negative_and_is_null_for_constant_labels(spark):
    rows = [
        ("poor", 0.0, 3.0),
        ("poor", 2.0, -1.0),
        ("flat", 0.1, 2.1),
        ("flat", 0.1, 2.1),
    ]
    predictions_df = create_local_df(
        spark, rows, "name string, label double, prediction double"
    )
    assert_same_rows(
        regression_metrics(predictions_df, "label", ["name"]),
        [("poor", 2, 9.0, 3.0, -8.0), ("flat", 2, 4.0, 2.0, None)],
    )

"""Tests for the train/test split and feature preprocessing jobs, checked against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_reference_sql
from tractwise.plans import features
from tractwise.plans.base_tables import ROW_KEY
from tractwise.plans.encoding import BOROUGH_INDICATORS, FEATURES


@pytest.fixture(scope="module", params=["small_city", "awkward_city"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def saved_sets(spark, data_dir):
    return features.train_test_export(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def sets(saved_sets) -> pd.DataFrame:
    return saved_sets.to_pandas().sort_values(ROW_KEY, ignore_index=True)


def assert_proportional(pdf: pd.DataFrame, stratum_col: str) -> None:
    is_test = pdf.split == "test"
    assert set(pdf.split) == {"train", "test"} and is_test.sum() == math.ceil(
        len(pdf) / 5
    )
    by_stratum = is_test.groupby(pdf[stratum_col])
    assert ((by_stratum.sum() - by_stratum.size() * is_test.mean()).abs() < 1).all()


def test_train_test_export_contains_encoded_rows(data_dir, saved_sets, sets):
    columns = [*ROW_KEY, "childpoverty", *FEATURES]
    assert len(FEATURES) == 48
    assert_same_rows(
        saved_sets.select(columns),
        run_reference_sql(data_dir, "abt_encoded_export").select(columns),
    )
    assert (sets.stratum == sets[BOROUGH_INDICATORS].astype(str).sum(axis=1)).all()
    assert_proportional(sets, "stratum")


def test_grouped_split_assigns_each_tract_to_one_split(spark, data_dir, sets):
    split_pdf = features.tract_grouped_split(spark, data_dir).toPandas()
    tracts_pdf = split_pdf[["census_tract", "borough", "split"]].drop_duplicates()
    assert len(split_pdf) == len(sets) and tracts_pdf.census_tract.is_unique
    assert_proportional(tracts_pdf, "borough")


def test_variance_screen_selects_features_by_training_variance(spark, data_dir, sets):
    train_variance = sets[sets.split == "train"][FEATURES].var(ddof=0)
    expected = pd.DataFrame(
        {
            "train": train_variance,
            "all": sets[FEATURES].var(ddof=0),
            "kept": train_variance > 0.025,
        }
    )
    assert_same_rows(features.variance_screen(spark, data_dir), expected.reset_index())
    screened_df = features.screened_features(spark, data_dir)
    assert screened_df.columns[6:] == list(expected.index[expected.kept])


def test_features_are_imputed_and_scaled_with_training_statistics(
    spark, data_dir, sets
):
    is_train = sets.split == "train"
    imputed_pdf = sets[FEATURES].fillna(sets[is_train][FEATURES].median())
    scaled_pdf = (imputed_pdf - imputed_pdf[is_train].mean()) / imputed_pdf[
        is_train
    ].std(ddof=0)
    scaled_pdf.loc[:, imputed_pdf[is_train].nunique() <= 1] = 0.0

    actual = features.train_fitted_features(spark, data_dir).toArrow().to_pandas()
    actual = actual.sort_values(ROW_KEY, ignore_index=True)
    assert actual.split.equals(sets.split)
    np.testing.assert_allclose(np.stack(actual.features), scaled_pdf, atol=1e-9)

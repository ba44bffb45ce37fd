import numpy as np
import pandas as pd
import pytest

from tractwise.ml.preparation import FeaturePreprocessor, fit_scaling_stats
from tractwise.ml.stages import NO_FOLD
from tractwise.operators.frames import create_local_df

SCHEMA = "whole int, constant double, empty double"
COLUMNS = ["whole", "constant", "empty"]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [(value, 0.1, None) for value in (1, 2, 3, 4)]
    return FeaturePreprocessor(inputCols=COLUMNS).fit(
        create_local_df(spark, rows, SCHEMA)
    )


def test_fit_uses_interpolated_median_and_population_stddev(fitted):
    assert fitted.getOrDefault("medians")[0] == 2.5
    assert fitted.getOrDefault("deviations") == [pytest.approx(1.25**0.5), 0, 0]


def test_transform_applies_fitted_statistics_to_new_rows(spark, fitted):
    unseen_df = create_local_df(
        spark, [(None, 99.0, 5.0), (1000, np.nan, None)], SCHEMA
    )
    features = [row.features.toArray() for row in fitted.transform(unseen_df).collect()]
    np.testing.assert_allclose(features, [[0, 0, 0], [997.5 / 1.25**0.5, 0, 0]])


@pytest.mark.parametrize("together", [[], ["offset"]])
def test_scaling_stats_exclude_held_out_fold(spark, join_strategy, together):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "gappy": np.where(rng.random(300) < 0.3, np.nan, rng.integers(0, 50, 300)),
            "offset": 1e9 + rng.normal(size=300),
            "fold": np.arange(300) % 3,
        }
    )
    pdf.loc[0, "gappy"] = 1e6
    stats_by_fold = fit_scaling_stats(
        spark.createDataFrame(pdf), ["gappy", "offset"], 3, together
    )
    assert set(stats_by_fold) == {NO_FOLD, 0, 1, 2}
    for fold, stats in stats_by_fold.items():
        train_pdf = pdf[pdf.fold != fold][["gappy", "offset"]]
        imputed_pdf = train_pdf.fillna(train_pdf.median())
        np.testing.assert_allclose(stats.medians, train_pdf.median(), rtol=1e-15)
        np.testing.assert_allclose(stats.means, imputed_pdf.mean(), rtol=1e-11)
        np.testing.assert_allclose(
            stats.deviations, imputed_pdf.std(ddof=0), rtol=1e-10
        )

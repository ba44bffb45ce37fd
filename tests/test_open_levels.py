"""Tests for models whose feature columns are inferred from the data."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, r_squared, run_reference_sql, write_tables
from tractwise.ml.stages import load_model
from tractwise.plans.base_tables import PANEL_SOURCES, ROW_KEY, abt_panel
from tractwise.plans.open_levels import base_table_comparison, learned_encoding_scores
from tractwise.sources.versions import load_table


@pytest.fixture(scope="module")
def renamed_city(small_city, tmp_path_factory) -> str:
    tables = {}
    for source in PANEL_SOURCES:
        rows = pq.read_table(f"{small_city}/{source.name}.parquet").to_pylist()
        tables[source.name] = [
            row | {"borough": row.get("borough") and f"St. {row['borough']}"}
            for row in rows
        ]
    return write_tables(tmp_path_factory.mktemp("renamed"), tables)


def test_saved_model_learns_borough_levels_from_data(spark, renamed_city, tmp_path):
    scores_pdf = learned_encoding_scores(spark, renamed_city, str(tmp_path)).toPandas()
    columns = [*ROW_KEY, "borough", "childpoverty"]
    assert_same_rows(
        scores_pdf[columns],
        run_reference_sql(renamed_city, "abt_panel").select(columns),
    )
    assert set(scores_pdf.feature_count) == {
        len(run_reference_sql(renamed_city, "category_levels")) + 35
    }
    for row in scores_pdf.to_dict("records"):
        encoded_cols = ["borough", "relative_data_year", "complaint_type"]
        assert row["indicators"] == ",".join(
            f"{c}_{row[c]}" for c in encoded_cols if row[c] is not None
        )
    for _, split_pdf in scores_pdf.groupby("split"):
        assert r_squared(split_pdf.childpoverty, split_pdf.prediction) > 0.6
    for _, borough_pdf in scores_pdf.groupby("borough"):
        assert abs((borough_pdf.split == "test").sum() - len(borough_pdf) / 5) <= 1
    train_pdf = scores_pdf.query("split == 'train'")
    assert abs((train_pdf.prediction - train_pdf.childpoverty).mean()) < 0.01

    model = load_model(spark, f"{tmp_path}/learned_encoding_model")
    unseen_df = abt_panel(spark, renamed_city).withColumn("borough", F.lit("unseen"))
    row = model.transform(unseen_df).first().asDict()
    assert not any(row[name] for name in row if name.startswith("borough_"))
    assert -100 < row["prediction"] < 200


def test_base_table_comparison_uses_common_tracts(spark, city, tmp_path):
    comparison_pdf = base_table_comparison(spark, city, str(tmp_path)).toPandas()
    tables = {
        name: load_table(spark, f"{tmp_path}/{name}").toPandas()
        for name in comparison_pdf.base_table
    }
    common_tracts = set.intersection(
        *(set(table.census_tract) for table in tables.values())
    )
    assert len(comparison_pdf) == 6 and len(tables) == 3
    for name, table in tables.items():
        common_pdf = table[table.census_tract.isin(common_tracts)]
        features_pdf = common_pdf.drop(
            columns=["census_tract", "poverty", "childpoverty"]
        )
        categorical_cols = features_pdf.columns.intersection([*ROW_KEY, "borough"])
        is_sparse = (
            pd.get_dummies(features_pdf, columns=categorical_cols).isna().mean() > 0.05
        )
        report_pdf = load_table(
            spark, f"{tmp_path}/reports/{name}_sparse_features"
        ).toPandas()
        assert set(report_pdf.column_name) == set(is_sparse[is_sparse].index)

        test_metrics, train_metrics = (
            comparison_pdf[comparison_pdf.base_table == name]
            .sort_values("split")
            .itertuples()
        )
        assert (test_metrics.feature_count, test_metrics.dropped_features) == (
            (~is_sparse).sum(),
            is_sparse.sum(),
        )
        assert (
            test_metrics.tract_count
            == -(-len(common_tracts) // 5)
            == len(common_tracts) - train_metrics.tract_count
        )
        assert train_metrics.r2 > 0.6 and test_metrics.r2 > 0.5

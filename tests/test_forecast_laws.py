"""Model jobs checked by their laws: least-squares normal equations, tree leaf
means, bounded forest predictions and consistent scores."""

from __future__ import annotations

import numpy as np
import pytest

from seasonflow.plans import forecast
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def rows(spark):
    return forecast.model_rows(spark, data_dir(FOLDER)).toPandas()


def _features(pdf):
    return pdf[["week", "pro_percent", "holidaycode"]].astype(float).to_numpy()


def test_linear_matches_least_squares(spark, rows):
    out = forecast.forecast_linear(spark, data_dir(FOLDER)).toPandas()
    assert len(out) == len(rows)
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), _features(train)])
    beta, *_ = np.linalg.lstsq(x, train.qty.to_numpy(), rcond=None)
    merged = out.merge(rows, on=["regionid", "item", "yearweek"], suffixes=("", "_r"))
    xa = np.column_stack([np.ones(len(merged)), _features(merged)])
    np.testing.assert_allclose(merged.prediction.to_numpy(), xa @ beta, rtol=1e-6, atol=1e-6)
    resid = merged[merged.split == "train"].qty - merged[merged.split == "train"].prediction
    assert abs(resid.sum()) < 1e-6 * max(1.0, np.abs(train.qty).sum())


def test_tree_laws(spark):
    out = forecast.forecast_tree(spark, data_dir(FOLDER)).toPandas()
    assert out.prediction.nunique() <= 32
    train = out[out.split == "train"]
    for value, grp in train.groupby("prediction"):
        assert grp.qty.mean() == pytest.approx(value, rel=1e-9, abs=1e-9)
    rmse = np.sqrt(((train.qty - train.prediction) ** 2).mean())
    base = np.sqrt(((train.qty - train.qty.mean()) ** 2).mean())
    assert rmse <= base + 1e-9


def test_forest_laws(spark, rows):
    out = forecast.forecast_forest(spark, data_dir(FOLDER)).toPandas()
    train = out[out.split == "train"]
    assert out.prediction.between(train.qty.min() - 1e-9, train.qty.max() + 1e-9).all()
    merged = out.merge(rows, on=["regionid", "item", "yearweek"], suffixes=("", "_r"))
    spread = merged.groupby(["week", "pro_percent", "holidaycode"]).prediction.agg(lambda s: s.max() - s.min())
    assert (spread < 1e-9).all()
    rmse = np.sqrt(((train.qty - train.prediction) ** 2).mean())
    base = np.sqrt(((train.qty - train.qty.mean()) ** 2).mean())
    assert rmse < base


def test_scores_agree(spark):
    single = forecast.rmse_mae(spark, data_dir(FOLDER)).toPandas().iloc[0]
    table = forecast.model_compare(spark, data_dir(FOLDER)).toPandas().set_index("model")
    assert set(table.index) == {"tree", "linear", "forest"}
    assert table.loc["linear", "rmse"] == pytest.approx(single.rmse, rel=1e-9)
    assert table.loc["linear", "mae"] == pytest.approx(single.mae, rel=1e-9)
    assert (table.rmse >= table.mae).all() and (table.mae >= 0).all()
    assert (table.n == single.n).all()


def test_long_table(spark):
    out = forecast.actual_vs_prediction_long(spark, data_dir(FOLDER)).toPandas()
    real = out[out.measure == "REAL-QTY"]
    pred = out[out.measure == "PREDICTION-QTY"]
    assert len(real) == len(pred) > 0
    assert pred.sales.nunique() <= 32
    assert list(out.columns) == ["measure", "productgroup", "product", "item", "yearweek", "sales"]


def test_tree_description_lists_its_splits(spark):
    import pyspark.sql.functions as F

    rows = forecast.model_rows(spark, data_dir(FOLDER))
    model = forecast.fit("tree", rows.filter(F.col("split") == "train"))
    text = forecast.tree_description(model)
    assert text.startswith("DecisionTreeRegressionModel")
    assert "If (feature" in text and "Predict:" in text

"""Forecast jobs: the feature table, the time split, three regression models
(least squares, regression tree, random forest), their scores, and the long
actual-versus-prediction table.

Models are Spark ML estimators: fitting runs distributed passes over the cached
training rows, and scoring is a plain projection over the feature rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.scalars import flag_code
from seasonflow.plans.common import table
from seasonflow.session import new_publication
from seasonflow.sources.sinks import publish_and_read

WINDOW = ("201501", "201652")
SPLIT_WEEK = "201630"
FEATURES = ["week", "pro_percent", "holidaycode"]
SEED = 42

FEATURE_TABLE_SQL = """
SELECT regionid, productgroup, product, item, yearweek, year, TRY_CAST(week AS DOUBLE) AS week, qty, pro_percent,
  CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode, CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode
FROM promo_weekly WHERE yearweek BETWEEN '201501' AND '201652'
"""


def features(promo: DataFrame, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Feature rows of the modelling window: numeric week and 1/0 flag codes."""
    rows = promo.filter(F.col("yearweek").between(*window))
    return rows.select(
        "regionid", "productgroup", "product", "item", "yearweek", "year",
        F.col("week").try_cast("double").alias("week"), "qty", "pro_percent",
        flag_code("promotion").alias("promotioncode"), flag_code("holiday").alias("holidaycode"),
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast feature table of the modelling window."""
    return features(table(spark, data_dir, "promo_weekly"))


FLAG_ENCODE_SQL = (
    "SELECT regionid, item, yearweek, CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS promotioncode,"
    " CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS holidaycode FROM promo_weekly"
)


def flag_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion and holiday flags as 1/0."""
    return table(spark, data_dir, "promo_weekly").select(
        "regionid", "item", "yearweek", flag_code("promotion").alias("promotioncode"),
        flag_code("holiday").alias("holidaycode"),
    )


def split_label(split_week: str = SPLIT_WEEK):
    return F.when(F.col("yearweek") <= F.lit(split_week), F.lit("train")).otherwise(F.lit("test"))


TRAIN_TEST_SPLIT_SQL = (
    "SELECT regionid, item, yearweek, CASE WHEN yearweek <= '201630' THEN 'train' ELSE 'test' END AS split"
    " FROM promo_weekly WHERE yearweek BETWEEN '201501' AND '201652'"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row labelled train (up to the planning week) or test."""
    return feature_table(spark, data_dir).select("regionid", "item", "yearweek", split_label().alias("split"))


SORT_YEARWEEK_SQL = (
    "SELECT regionid, item, yearweek, qty FROM promo_weekly WHERE yearweek BETWEEN '201501' AND '201652'"
    " ORDER BY yearweek, regionid, item"
)


def sort_yearweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows in week order (then region, item), for review and export."""
    rows = table(spark, data_dir, "promo_weekly").filter(F.col("yearweek").between(*WINDOW))
    return rows.select("regionid", "item", "yearweek", "qty").orderBy("yearweek", "regionid", "item")


# ------------------------------------------------------------------ models


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows usable by the models (pro_percent present) with their split."""
    rows = feature_table(spark, data_dir).filter(F.col("pro_percent").isNotNull())
    return rows.withColumn("split", split_label())


def estimator(kind: str):
    if kind == "linear":
        return LinearRegression(featuresCol="features", labelCol="qty", regParam=0.0, elasticNetParam=0.0,
                                solver="normal", standardization=False)
    if kind == "tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol="qty", maxDepth=5, seed=SEED)
    if kind == "forest":
        return RandomForestRegressor(featuresCol="features", labelCol="qty", numTrees=20, maxDepth=5, seed=SEED)
    raise ValueError(f"unknown model {kind!r}")


def fit(kind: str, train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, estimator(kind)]).fit(train)


def tree_description(model: PipelineModel) -> str:
    """The learned splits of a fitted tree or forest pipeline, as text."""
    return model.stages[-1].toDebugString


def apply_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions of a fitted model for every row."""
    return model.transform(rows).select(
        "regionid", "productgroup", "product", "item", "yearweek", "split", "qty", "prediction"
    )


def fit_all(kinds: Sequence[str], rows: DataFrame) -> list[PipelineModel]:
    """Models of several kinds fitted on the train rows, which are cached meanwhile."""
    train = rows.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    # the fits are independent Spark jobs over the same cached rows: submitted
    # together, they share the executors instead of waiting for one another
    try:
        with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
            return list(pool.map(lambda kind: fit(kind, train), kinds))
    finally:
        train.unpersist()


def predict(kind: str, rows: DataFrame) -> DataFrame:
    """Fit ``kind`` on the train rows and predict every row."""
    return apply_model(fit_all([kind], rows)[0], rows)


def _forecast(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return predict(kind, model_rows(spark, data_dir)).select(
        "regionid", "item", "yearweek", "split", "qty", "prediction"
    )


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least-squares forecast of weekly quantity for every feature row."""
    return _forecast(spark, data_dir, "linear")


def forecast_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression-tree (depth 5) forecast of weekly quantity for every feature row."""
    return _forecast(spark, data_dir, "tree")


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest (20 trees, depth 5) forecast of weekly quantity for every feature row."""
    return _forecast(spark, data_dir, "forest")


def errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """n, root mean squared error and mean absolute error of test rows, per ``keys`` if given."""
    test = predictions.filter(F.col("split") == "test")
    diff = F.col("qty") - F.col("prediction")
    return test.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae")
    )


def rmse_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week RMSE and MAE of the least-squares forecast."""
    return errors(predict("linear", model_rows(spark, data_dir)))


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-week RMSE and MAE of the tree, linear and forest forecasts."""
    rows = model_rows(spark, data_dir)
    kinds = ("tree", "linear", "forest")
    test = rows.filter(F.col("split") == "test")
    for kind, model in zip(kinds, fit_all(kinds, rows)):
        test = model.transform(test).withColumnRenamed("prediction", kind).drop("features")
    predictions = F.array(*[F.struct(F.lit(kind).alias("model"), F.col(kind).alias("prediction")) for kind in kinds])
    long = test.select("split", "qty", F.inline(predictions))
    return errors(long, "model")


def actual_vs_prediction_long(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Test weeks forecast by the regression tree, as one long table of actual
    ('REAL-QTY') and predicted ('PREDICTION-QTY') sales; published, replacing the previous table."""
    test = predict("tree", model_rows(spark, data_dir)).filter(F.col("split") == "test")
    long = test.select(
        "productgroup", "product", "item", "yearweek",
        F.expr("stack(2, 'REAL-QTY', qty, 'PREDICTION-QTY', prediction) AS (measure, sales)"),
    ).select("measure", "productgroup", "product", "item", "yearweek", F.col("sales").cast("double"))
    return publish_and_read(long, target or new_publication(spark, "actual_vs_prediction_long"))

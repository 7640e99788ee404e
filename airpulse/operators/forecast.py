"""Forecasting a metro's daily count of bad-air hours.

Features for day d use only days before d: the previous day's count, the mean of the
previous 7 calendar days, the metro's running mean and median-like level, and the day of
the week. A gradient-boosted tree with absolute loss (it targets the median, which is
what mean absolute error rewards) is trained on days before the cutoff. Before it is
used, its error is checked on the last two weeks of training against the per-metro
training mean; if it is not better, the per-metro median of the training labels is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["prev_1", "mean_7", "mean_past", "days_past", "dow"]


def features(days: DataFrame) -> DataFrame:
    """Per (msa_code, observed_date, label) the lagged features, from earlier days only."""
    d = days.select("msa_code", "observed_date",
                    F.col("hours_mean_above_aqi_threshold").cast("double").alias("label"))
    d = d.withColumn("_day", F.unix_date("observed_date"))
    w = Window.partitionBy("msa_code").orderBy("_day")
    past = w.rangeBetween(Window.unboundedPreceding, -1)
    week = w.rangeBetween(-7, -1)
    prev = w.rangeBetween(-1, -1)
    return d.select(
        "msa_code", "observed_date", "label",
        F.coalesce(F.max("label").over(prev), F.lit(0.0)).alias("prev_1"),
        F.coalesce(F.avg("label").over(week), F.lit(0.0)).alias("mean_7"),
        F.coalesce(F.avg("label").over(past), F.lit(0.0)).alias("mean_past"),
        F.count("label").over(past).cast("double").alias("days_past"),
        F.dayofweek("observed_date").cast("double").alias("dow"))


def _pipeline() -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                       maxIter=40, maxDepth=3, stepSize=0.1, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), gbt])


def _mae(df: DataFrame, col: str) -> float:
    v = df.agg(F.avg(F.abs(F.col(col) - F.col("label")))).first()[0]
    return float("inf") if v is None else float(v)


def forecast_bad_air_hours(days: DataFrame, cutoff=None, model_path: str | None = None,
                           validation_days: int = 14) -> DataFrame:
    """Predictions for every metro-day on or after ``cutoff`` (default: the latest day
    minus 13 days), trained on the days before it."""
    feats = features(days).cache()
    if cutoff is None:
        cutoff = feats.agg(F.date_sub(F.max("observed_date"), 13)).first()[0]
    cut = F.lit(cutoff).cast("date")
    train = feats.where(F.col("observed_date") < cut)
    test = feats.where(F.col("observed_date") >= cut)
    level = train.groupBy("msa_code").agg(
        F.avg("label").alias("train_mean"),
        F.percentile_approx("label", 0.5, 1000).alias("train_median"))
    # Validation: fit on all but the last ``validation_days`` of training.
    vcut = F.date_sub(cut, validation_days)
    fit_part, val_part = train.where(F.col("observed_date") < vcut), train.where(F.col("observed_date") >= vcut)
    use_model = False
    if not fit_part.isEmpty() and not val_part.isEmpty():
        vmodel = _pipeline().fit(fit_part)
        vlevel = fit_part.groupBy("msa_code").agg(F.avg("label").alias("m"))
        scored = vmodel.transform(val_part).join(vlevel, "msa_code", "left").withColumn(
            "base", F.coalesce("m", F.lit(0.0)))
        use_model = _mae(scored, "prediction") <= _mae(scored, "base")
    if model_path:
        # Both the tree model and the per-metro fallback levels are kept for later days,
        # with the choice made on this run.
        level.write.mode("overwrite").parquet(f"{model_path}/metro_levels")
        level.sparkSession.createDataFrame([(bool(use_model),)], "use_model boolean") \
            .write.mode("overwrite").parquet(f"{model_path}/choice")
    if not train.isEmpty():
        model = _pipeline().fit(train)
        if model_path:
            model.write().overwrite().save(f"{model_path}/trees")
    if use_model:
        pred = model.transform(test).select("msa_code", "observed_date", "label",
                                            F.col("prediction").alias("p"))
    else:
        pred = test.join(level, "msa_code", "left").select(
            "msa_code", "observed_date", "label", F.coalesce("train_median", F.lit(0.0)).alias("p"))
    out = pred.select("msa_code", "observed_date", F.col("label").cast("long").alias("actual"),
                      F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(24.0)).alias("predicted"))
    return out


def load_model(path: str) -> PipelineModel:
    """The tree model saved by :func:`forecast_bad_air_hours` under ``model_path``."""
    return PipelineModel.load(f"{path}/trees")

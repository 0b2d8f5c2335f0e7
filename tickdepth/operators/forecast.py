"""Whether the futures price will rise, forecast from the book's imbalance and flow."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.functions.columns import venue_date
from tickdepth.operators.outcomes import SIGNALS, with_later_price

# Keeps the logarithm of a forecast that was sure and wrong finite.
_LEAST = 1e-15


def move_forecast(series: DataFrame, session_tz: str, horizon: int = 60) -> DataFrame:
    """Per snapshot, the chance that the price is higher ``horizon`` seconds later.

    A logistic function of both signals is fitted on all trading dates but the
    latest, which is held out; a missing signal counts as 0.  With only one date,
    every chance is 0.5.
    """
    known = series.where("es_price is not null").select("snap_idx", "ts", "es_price", *SIGNALS).na.fill(0.0, list(SIGNALS))
    rows = with_later_price(known, [horizon], session_tz).where("later is not null")
    dated = rows.withColumns({"__date": venue_date(F.col("ts"), session_tz), "rose": F.col("later") > F.col("es_price")})
    latest = dated.select(F.max("__date")).scalar()
    labelled = VectorAssembler(inputCols=list(SIGNALS), outputCol="__signals").transform(
        dated.withColumns({"held_out": F.col("__date") == latest, "__label": F.col("rose").cast("double")})
    )
    learned = labelled.where(~F.col("held_out"))
    if learned.isEmpty():
        scored = labelled.withColumn("p_up", F.lit(0.5))
    else:
        regression = LogisticRegression(
            featuresCol="__signals", labelCol="__label", probabilityCol="__chances", maxIter=200, tol=1e-9, family="binomial"
        )
        model = regression.fit(learned.select("__signals", "__label"))
        scored = model.transform(labelled).withColumn("p_up", vector_to_array("__chances")[1])
    return scored.select("snap_idx", "ts", "held_out", "rose", "p_up")


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Mean log loss of the forecast on learned and held-out rows, beside that of always giving the learned share of rises."""
    share = forecast.where(~F.col("held_out")).select(F.coalesce(F.avg(F.col("rose").cast("double")), F.lit(0.5))).scalar()

    def loss(chance: Column) -> Column:
        bounded = F.greatest(F.lit(_LEAST), F.least(F.lit(1 - _LEAST), chance))
        return F.avg(-F.log(F.when(F.col("rose"), bounded).otherwise(1 - bounded)))

    return forecast.withColumn("__share", share).groupBy("held_out").agg(
        F.count(F.lit(1)).alias("n_rows"), loss(F.col("p_up")).alias("log_loss"), loss(F.col("__share")).alias("constant_log_loss")
    )

"""Traffic flow features and next-minute flow forecasting.

Inputs: ``sensors`` (``road_id, timestamp_entry``), one row per vehicle
counted, and ``cameras`` (``road_id, timestamp, vehicle_speed_kph``). Features
are per road and minute; the forecaster is a linear model on the five previous
minutes of (count, speed), trained and scored with MLlib on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.scalar import wall_clock_literal
from rivulet.operators.time import temporal_filter, tumble

MINUTE = dt.timedelta(minutes=1)
STEPS = 5
CONGESTION_FLOW = 40


def traffic_features(sensors: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per road and minute with sensor rows: vehicles counted and mean camera speed."""
    counts = (tumble(sensors, "timestamp_entry", MINUTE).groupBy("road_id", "window_start")
              .agg(F.count(F.lit(1)).alias("vehicle_count")))
    speeds = (tumble(cameras, "timestamp", MINUTE).groupBy("road_id", "window_start")
              .agg(F.avg("vehicle_speed_kph").alias("avg_speed_kph")))
    return counts.join(speeds, ["road_id", "window_start"], "left").select(
        "road_id", "window_start", "vehicle_count", "avg_speed_kph")


def features_last_5min(features: DataFrame, now: dt.datetime) -> DataFrame:
    """Windows starting in ``[now - 6 min, now - 1 min]``, both ends included."""
    return temporal_filter(features, "window_start", now, newer_than=dt.timedelta(minutes=6),
                           older_than=dt.timedelta(minutes=1), include_newer_bound=True)


def flow_sequences(features: DataFrame, steps: int = STEPS) -> DataFrame:
    """Each road-minute with its ``steps`` previous feature rows (oldest first)
    as ``[vehicle_count, avg_speed_kph]`` pairs, labelled with its count.
    Earlier means earlier existing rows; gaps are not filled."""
    w = Window.partitionBy("road_id").orderBy("window_start").rowsBetween(-steps, -1)
    pair = F.array(F.col("vehicle_count").cast("double"), F.col("avg_speed_kph").cast("double"))
    seq = features.withColumn("steps", F.collect_list(pair).over(w))
    return (seq.where(F.size("steps") == steps)
               .select("road_id", "window_start", "steps", F.col("vehicle_count").cast("double").alias("label")))


def fit_scale(train: DataFrame, cols: list[str]) -> Column:
    """The fitted ``(lo, hi)`` of each column over the non-null training values,
    as one struct-valued scalar subquery (fields ``<col>__lo``, ``<col>__hi``)."""
    fields = []
    for c in cols:
        fields += [F.min(c).cast("double").alias(f"{c}__lo"), F.max(c).cast("double").alias(f"{c}__hi")]
    return train.agg(F.struct(*fields)).scalar()


def apply_scale(df: DataFrame, scale: Column, cols: dict[str, str]) -> DataFrame:
    """``(x - lo) / (hi - lo)``; 0 when ``hi = lo``; NULL for a NULL value or an
    empty fit. ``scale`` is the output of ``fit_scale``."""
    out = df
    for c, name in cols.items():
        lo, hi = scale[f"{c}__lo"], scale[f"{c}__hi"]
        x = F.col(c).cast("double")
        out = out.withColumn(name, F.when(x.isNull() | lo.isNull(), F.lit(None))
                             .when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return out


def unscale(df: DataFrame, scale: Column, col: str, source: str) -> DataFrame:
    """Invert ``apply_scale`` for ``col`` using the fit of ``source``."""
    lo, hi = scale[f"{source}__lo"], scale[f"{source}__hi"]
    return df.withColumn(col, F.col(col) * (hi - lo) + lo)


def flow_scaler(features: DataFrame, train_before: dt.datetime) -> DataFrame:
    """Zero-to-one scale of count and speed fitted on minutes before ``train_before``."""
    cutoff = wall_clock_literal(train_before)
    scale = fit_scale(features.where(F.col("window_start") < cutoff), ["vehicle_count", "avg_speed_kph"])
    out = apply_scale(features, scale, {"vehicle_count": "scaled_count", "avg_speed_kph": "scaled_speed"})
    return out.select("road_id", "window_start", "scaled_count", "scaled_speed")


def _lag_vector(seqs: DataFrame) -> DataFrame:
    """Flatten the step pairs into one MLlib vector.

    A missing speed becomes the mean of the sequence's other speeds. Sequences
    without any speed are left out."""
    from pyspark.ml.functions import array_to_vector
    speeds = F.filter(F.transform("steps", lambda p: p[1]), lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(speeds, F.lit(0.0), lambda a, x: a + x), F.size(speeds))
    flat = F.flatten(F.transform("steps", lambda p: F.array(p[0], F.coalesce(p[1], mean))))
    return seqs.where(F.exists("steps", lambda p: p[1].isNotNull())).withColumn("features", array_to_vector(flat))


def chronological_split(seqs: DataFrame, split_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    cutoff = wall_clock_literal(split_at)
    return seqs.where(F.col("window_start") < cutoff), seqs.where(F.col("window_start") >= cutoff)


def fit_forecaster(train_seqs: DataFrame):
    """A linear next-minute flow model on the ten lag features (MLlib, distributed)."""
    from pyspark.ml.regression import LinearRegression
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(_lag_vector(train_seqs))


def model_summary(model, train_rows: DataFrame) -> DataFrame:
    """The fitted model as one row: intercept, coefficients and training size."""
    coef = [float(x) for x in model.coefficients.toArray()]
    return (train_rows.agg(F.count(F.lit(1)).alias("training_rows"))
            .select(F.lit(float(model.intercept)).alias("intercept"),
                    F.array(*[F.lit(c) for c in coef]).alias("coefficients"), "training_rows"))


def predict(model, seqs: DataFrame) -> DataFrame:
    return model.transform(_lag_vector(seqs)).drop("features")


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE and MAE in one aggregate."""
    err = F.col(prediction) - F.col(label)
    return (predictions.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                            F.count(F.lit(1)).alias("rows"))
            .select("mse", F.sqrt("mse").alias("rmse"), "mae", "rows"))


def recent_sequences(features: DataFrame, steps: int = STEPS) -> DataFrame:
    """Each road-minute with the road's ``steps`` latest rows up to it (oldest first), for predicting the minute after it.

    The rows may leave out one minute. With fewer of them, or without one of
    their speeds, the sequence is NULL.
    """
    recent = Window.partitionBy("road_id").orderBy("window_start").rowsBetween(1 - steps, Window.currentRow)
    row = F.struct("window_start", F.array(F.col("vehicle_count").cast("double"), F.col("avg_speed_kph").cast("double")).alias("p"))
    rows = F.col("__rows")
    usable = ((F.size(rows) == steps) & (rows[0]["window_start"] >= F.col("window_start") - F.make_dt_interval(mins=F.lit(steps)))
              & F.forall(rows, lambda r: r["p"][0].isNotNull() & r["p"][1].isNotNull()))
    return features.withColumn("__rows", F.collect_list(row).over(recent)).withColumn(
        "steps", F.when(usable, F.transform(rows, lambda r: r["p"]))).drop("__rows")


def flow_log(model, features: DataFrame) -> DataFrame:
    """Observed flow and speed of every road and minute, and the flow predicted for the next minute.

    Later rows don't change a prediction. Without a ``model`` (None) there are none.
    """
    seqs = recent_sequences(features.where(F.col("road_id").isNotNull())).withColumn("label", F.lit(None).cast("double"))
    none = seqs.where(F.col("steps").isNull() | F.lit(model is None)).withColumn("prediction", F.lit(None).cast("double"))
    both = none if model is None else none.unionByName(predict(model, seqs.where(F.col("steps").isNotNull())))
    return both.select("road_id", F.col("window_start").alias("datetime"), F.col("avg_speed_kph").cast("double"),
                       F.col("vehicle_count").cast("double").alias("traffic_flow"),
                       F.col("prediction").alias("predicted_flow_next_minute"))


def latest_sequences(features: DataFrame, now: dt.datetime, steps: int = STEPS) -> DataFrame:
    """Per road with rows before ``now``: its latest row, and the sequence up to it if that is the minute before ``now``."""
    before = recent_sequences(features.where(F.col("window_start") < wall_clock_literal(now)), steps)
    latest = F.max_by(F.struct("window_start", "vehicle_count", "avg_speed_kph", "steps"), "window_start")
    current = F.col("l.window_start") >= wall_clock_literal(now - MINUTE)
    return before.groupBy("road_id").agg(latest.alias("l")).select(
        "road_id", F.when(current, F.col("l.steps")).alias("steps"), F.col("l.vehicle_count").alias("latest_flow"),
        F.col("l.avg_speed_kph").alias("latest_speed"), F.col("l.window_start").alias("latest_window"))


def score_forecast(model, features: DataFrame, now: dt.datetime) -> DataFrame:
    """Each road's predicted next-minute flow with its latest flow and speed.

    The message id hashes the road and minute, so a replayed run publishes the
    same ids."""
    seqs = latest_sequences(features, now)
    has = seqs.where(F.col("steps").isNotNull())
    scored = predict(model, has.withColumn("label", F.lit(None).cast("double")))
    out = seqs.join(scored.select("road_id", "prediction"), "road_id", "left")
    minute = wall_clock_literal(now)
    return out.select(F.xxhash64("road_id", minute).alias("id"), "road_id", minute.alias("prediction_minute"),
                      "latest_flow", "latest_speed", F.col("prediction").alias("predicted_flow"))


def past_forecasts(model, features: DataFrame, steps: int = STEPS) -> DataFrame:
    """What the model predicts for every road-minute from the ``steps`` minutes before it, if none is missing."""
    w = Window.partitionBy("road_id").orderBy("window_start")
    known = features.withColumn("__oldest", F.lag("window_start", steps).over(w)).where(
        F.col("__oldest") == F.col("window_start") - F.make_dt_interval(mins=F.lit(steps)))
    seqs = flow_sequences(features, steps).join(known.select("road_id", "window_start"), ["road_id", "window_start"])
    return predict(model, seqs).select("road_id", F.col("window_start").alias("prediction_minute"),
                                       F.col("prediction").alias("predicted_flow"))


def history_flow(features: DataFrame, predictions: DataFrame, now: dt.datetime,
                 hours: int = 3) -> DataFrame:
    """Observed and predicted flows per road from ``now - hours`` on, for display.

    ``predictions`` has a row per road and minute; those without a flow are left out."""
    obs = features.select("road_id", F.col("window_start").alias("minute"),
                          F.col("vehicle_count").cast("double").alias("flow"), F.lit("actual").alias("kind"))
    pred = predictions.where(F.col("predicted_flow").isNotNull()).select("road_id", F.col("prediction_minute").alias("minute"),
                              F.col("predicted_flow").alias("flow"), F.lit("predicted").alias("kind"))
    both = obs.unionByName(pred)
    return temporal_filter(both, "minute", now, newer_than=dt.timedelta(hours=hours), include_newer_bound=True)


def serve_congestion(history: DataFrame, threshold: float = CONGESTION_FLOW) -> DataFrame:
    """Each road's flow history newest first, with an alert when its latest
    actual or predicted flow exceeds ``threshold``. Per road the history is
    bounded by the display window, so collecting it is safe."""
    item = F.struct(F.col("minute"), F.col("kind"), F.col("flow"))
    g = history.groupBy("road_id").agg(
        F.sort_array(F.collect_list(item), asc=False).alias("history"),
        F.max_by("flow", F.struct(F.col("minute"), F.col("kind") == "predicted")).alias("latest_flow"))
    return g.withColumn("congestion_alert", F.coalesce(F.col("latest_flow") > threshold, F.lit(False)))


def read_training_csv(spark: SparkSession, path: str, count_col: str = "flow", speed_col: str = "speed") -> DataFrame:
    """Training CSVs (with a header) with the count and speed columns renamed
    to ``vehicle_count`` and ``avg_speed_kph`` and cast to numbers."""
    raw = spark.read.option("header", "true").csv(path)
    return (raw.withColumn("vehicle_count", F.col(count_col).try_cast("long"))
               .withColumn("avg_speed_kph", F.col(speed_col).try_cast("double"))
               .drop(count_col, speed_col))

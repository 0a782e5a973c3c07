"""Forecast room availability for nights with missing readings.

A linear model adjusts each room's mean using room-level and hotel-level weekday effects and the room's recent
level. It is trained by forecasting the last nights before the cutoff from the history that precedes them.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from roomtide import defaults
from roomtide.functions.numbers import clamp_room_count
from roomtide.models import training
from roomtide.operators.keyed import join_aggregate
from roomtide.operators.readings import undo_backfills, readings
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_KEYS, ROOM_MASTER
from roomtide.session import materialize
from roomtide.sources.store import TableStore

MODEL = "availability"
FEATURES = ["hotel_weekday_effect", "room_weekday_effect", "recent_effect"]
RECENT_DAYS = 14

# Shrink effects estimated from few nights towards zero by adding this many zero-effect pseudo-observations.
_PRIOR_NIGHTS = 3


def forecast_availability(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.HOLDOUT_FIRST_NIGHT,
    last_night: date = defaults.HOLDOUT_LAST_NIGHT,
    label_nights: int | None = None,
) -> DataFrame:
    """Fit and save the model on readings before `first_night`, and evaluate it on the holdout through `last_night`.

    Returns each holdout reading's `actual` count, its room's mean as the `baseline`, and the `predicted` count.
    The RMSE of the baseline and the model is recorded in `availability_model`. Training labels are the `label_nights`
    nights before `first_night` (by default the holdout length), with features computed from all earlier nights.
    """
    store = TableStore(spark, data_dir, store_dir)
    readings_df = _load_readings_until(store, last_night)
    holdout_df = readings_df.filter(col("checkin") >= first_night)
    train_df, test_df = _build_train_and_target_sets(
        readings_df,
        holdout_df,
        first_night,
        label_nights or (last_night - first_night).days + 1,
    )
    model = _fit(train_df)
    actual = col("available_rooms").alias("actual")
    forecasts = _predict(model, test_df).select(
        *ROOM_KEYS, "checkin", actual, "baseline", "predicted"
    )
    metrics = (_rmse(name).alias(f"{name}_rmse") for name in ("baseline", "predicted"))
    training.publish_model(
        store, MODEL, model, forecasts.agg(*metrics).first().asDict()
    )
    return forecasts


def forecast_missing_nights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.OUTAGE_FIRST_NIGHT,
    last_night: date = defaults.OUTAGE_LAST_NIGHT,
    label_nights: int | None = None,
) -> DataFrame:
    """Impute availability for each outage night on which an active room with prior history has no reading.

    Uses the store's saved model, or fits one if none exists. `available_rooms` is the `predicted` count as an
    integer, capped at the room's capacity when known. See `forecast_availability` for `label_nights`.
    """
    store = TableStore(spark, data_dir, store_dir)
    readings_df = _load_readings_until(store, last_night)
    nights = explode(sequence(lit(first_night), lit(last_night))).alias("checkin")
    expected_df = (
        store.read(ROOM_MASTER)
        .filter("active")
        .select(*ROOM_KEYS, "max_available", nights)
    )
    missing_df = expected_df.join(
        readings_df.filter(col("checkin") >= first_night),
        [*ROOM_KEYS, "checkin"],
        "left_anti",
    )
    train_df, target_df = _build_train_and_target_sets(
        readings_df,
        missing_df,
        first_night,
        label_nights or (last_night - first_night).days + 1,
    )
    model = training.load(store, MODEL) or _fit(train_df)
    capacity = when(col("max_available") > 0, col("max_available")).otherwise(
        ceil("predicted")
    )
    return _predict(model, target_df).select(
        *ROOM_KEYS,
        "checkin",
        "predicted",
        clamp_room_count(col("predicted"), capacity).alias("available_rooms"),
    )


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg((col(prediction_col) - col("actual")) ** 2))


def _load_readings_until(store: TableStore, last_night: date) -> DataFrame:
    return materialize(
        readings(
            undo_backfills(store.read(DAILY_SNAPSHOTS)).filter(
                col("checkin") <= last_night
            )
        )
    )


def _build_train_and_target_sets(
    readings_df: DataFrame, target_df: DataFrame, first_night: date, label_nights: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training set (the `label_nights` nights before `first_night`) and the targets, both with features."""
    train_start = first_night - timedelta(days=label_nights)
    night = col("checkin")
    combined_df = readings_df.filter(
        (night >= train_start) & (night < first_night)
    ).unionByName(target_df, allowMissingColumns=True)
    origin = when(night < first_night, train_start).otherwise(first_night)
    features_df = materialize(
        _with_features(
            combined_df.withColumn("origin", origin),
            readings_df,
            [train_start, first_night],
        )
    )
    return features_df.filter(night < first_night), features_df.filter(
        night >= first_night
    )


def _fit(train_df: DataFrame) -> PipelineModel | None:
    regression = LinearRegression(regParam=0.01, solver="normal")
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    return training.fit(
        stages, train_df.withColumn("label", col("available_rooms") - col("baseline"))
    )


def _predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    scored_df = model.transform(df) if model else df.withColumn("prediction", lit(0.0))
    return scored_df.withColumn(
        "predicted", greatest(col("baseline") + col("prediction"), lit(0.0))
    )


def _with_features(
    target_df: DataFrame, readings_df: DataFrame, origins: list[date]
) -> DataFrame:
    """Add the `baseline` and features from readings before each target's `origin`, dropping targets with no history."""
    available = col("available_rooms").cast("double")
    room_window = Window.partitionBy(*ROOM_KEYS, "origin")
    recent_available = when(col("checkin") >= col("origin") - RECENT_DAYS, available)
    weekday_stats = (
        readings_df.withColumn("origin", explode(lit(origins)))
        .filter(col("checkin") < col("origin"))
        .groupBy(*ROOM_KEYS, "origin", weekday("checkin").alias("weekday"))
        .agg(
            count("*").alias("nights"),
            F.sum(available).alias("total"),
            F.sum(available * available).alias("squares"),
            count(recent_available).alias("recent_nights"),
            F.sum(recent_available).alias("recent_total"),
        )
    )

    def room_sum(column: str) -> Column:
        return F.sum(column).over(room_window)

    nights = col("nights")
    mean = room_sum("total") / room_sum("nights")
    recent_excess = room_sum("recent_total") - room_sum("recent_nights") * mean
    weekday_stats = weekday_stats.withColumns(
        {
            "baseline": mean,
            "spread": sqrt(
                greatest(room_sum("squares") / room_sum("nights") - mean**2, lit(0.0))
            ),
            "excess": col("total") - nights * mean,
            "recent_effect": recent_excess
            / (room_sum("recent_nights") + _PRIOR_NIGHTS),
        }
    )
    room_effect = struct("weekday", col("excess") / (nights + _PRIOR_NIGHTS))
    room_features = weekday_stats.groupBy(
        *ROOM_KEYS, "origin", "baseline", "spread", "recent_effect"
    ).agg(map_from_entries(collect_list(room_effect)).alias("by_weekday"))
    # Scale by each room's standard deviation, so rooms with large and small inventories can share the hotel effect.
    shrinkage_factor = F.sum(nights) / (F.sum(nights) + _PRIOR_NIGHTS)
    hotel_effect = (
        try_divide(F.sum("excess"), F.sum(nights * col("spread"))) * shrinkage_factor
    )
    hotel_features = weekday_stats.groupBy("hotel_id", "origin", "weekday").agg(
        hotel_effect.alias("swing")
    )
    with_history = target_df.withColumn("weekday", weekday("checkin")).join(
        room_features, [*ROOM_KEYS, "origin"]
    )
    return (
        join_aggregate(
            with_history, hotel_features, ["hotel_id", "origin", "weekday"], "left"
        )
        .withColumn("hotel_weekday_effect", col("swing") * col("spread"))
        .withColumn("room_weekday_effect", try_element_at("by_weekday", "weekday"))
        .select(*target_df.columns, "baseline", *FEATURES)
        .fillna(0.0, FEATURES)
    )

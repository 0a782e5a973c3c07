"""Predict which rooms will be sold out the next night, using logistic regression on each room's history."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    lag,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from roomtide import defaults
from roomtide.models import training
from roomtide.operators.readings import (
    undo_backfills,
    is_usable,
    room_checkin_window,
    readings,
)
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_KEYS
from roomtide.session import materialize, small_task_conf, task_count
from roomtide.sources.store import TableStore

MODEL = "sellout"
FEATURES = [
    "level_last_night",
    "level_last_week",
    "weekday_effect",
    "sellout_odds",
    "weekday_sellout_odds",
]

# Additive smoothing: shrink rates based on few nights towards a prior, weighted as this many extra nights.
_PRIOR_NIGHTS = 2
_PRIOR_SELLOUT_RATE = 0.2
_RECENT_READINGS = 7

SumAggregator = Callable[[Column], Column]


def predict_sellout(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_night: date = defaults.HOLDOUT_FIRST_NIGHT,
) -> DataFrame:
    """Train and save the model on readings before `first_night`, and evaluate it on the rest.

    Returns each holdout reading that has a reading on the previous day, with its `sold_out` outcome and the
    `probability` predicted from earlier nights only. The ROC AUC is written to `sellout_model`.
    """
    store = TableStore(spark, data_dir, store_dir)
    features_df = _materialize_room_features(
        undo_backfills(store.read(DAILY_SNAPSHOTS)), _with_features
    )
    model = _fit(features_df.filter(col("checkin") < first_night))
    holdout_df = _predict(model, features_df.filter(col("checkin") >= first_night))
    means_df = holdout_df.agg(
        avg("label").alias("share_sold_out"),
        avg("probability").alias("mean_probability"),
    )
    metrics = means_df.first().asDict()
    has_both_classes = 0 < (metrics["share_sold_out"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["area_under_roc"] = (
        evaluator.evaluate(holdout_df) if has_both_classes else None
    )
    training.publish_model(store, MODEL, model, metrics)
    return holdout_df.select(*ROOM_KEYS, "checkin", "sold_out", "probability")


def score_next_night(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the next-night sellout `probability` for each room with a reading on the latest night.

    Uses the saved model, which needs only one aggregation per room. If there is none, trains one on all readings.
    """
    store = TableStore(spark, data_dir, store_dir)
    snapshots_df = undo_backfills(store.read(DAILY_SNAPSHOTS))
    model = training.load(store, MODEL) or _fit(
        _materialize_room_features(snapshots_df, _with_features)
    )
    latest_night = snapshots_df.filter(is_usable()).agg(F.max("checkin")).scalar()
    next_night_df = _materialize_room_features(
        snapshots_df,
        lambda room_readings: _next_night_features(room_readings, latest_night),
    )
    return _predict(model, next_night_df).select(*ROOM_KEYS, "checkin", "probability")


def _materialize_room_features(
    snapshots_df: DataFrame, build_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize `build_features` of the readings. Partitions are kept small because each is sorted several times."""
    num_tasks = task_count(snapshots_df)
    with small_task_conf(snapshots_df.sparkSession, num_tasks):
        return materialize(
            build_features(readings(snapshots_df).repartition(num_tasks, *ROOM_KEYS))
        )


def _fit(train_df: DataFrame) -> PipelineModel | None:
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-4, tol=1e-4),
    ]
    return training.fit(stages, train_df)


def _predict(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    if model is None:
        return features_df.withColumn(
            "probability", 1 / (1 + exp(-col("weekday_sellout_odds")))
        )
    return model.transform(features_df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )


def _with_features(room_readings: DataFrame) -> DataFrame:
    """Build labelled features for readings with a previous-day reading. Windows use only prior nights to avoid leakage."""
    room_window = room_checkin_window()
    prior_window = room_window.rowsBetween(Window.unboundedPreceding, -1)
    weekday_window = prior_window.partitionBy(*ROOM_KEYS, weekday("checkin"))
    features = _history_features(
        lambda value: F.sum(value).over(prior_window),
        lambda value: F.sum(value).over(weekday_window),
    ) | {
        "level_last_night": lag(_log_availability()).over(room_window),
        "level_last_week": avg(_log_availability()).over(
            room_window.rowsBetween(-_RECENT_READINGS, -1)
        ),
    }
    is_consecutive = lag("checkin").over(room_window) == col("checkin") - 1
    features_df = room_readings.withColumns(
        features
        | {"sold_out": _label() == 1, "label": _label(), "follows": is_consecutive}
    )
    return features_df.filter("follows").select(
        *ROOM_KEYS, "checkin", "sold_out", "label", *FEATURES
    )


def _next_night_features(room_readings: DataFrame, latest_night: Column) -> DataFrame:
    """Build features for the next night only, for rooms with a reading on `latest_night`."""
    is_same_weekday = weekday("checkin") == weekday("coming")
    readings_desc = sort_array(collect_list(struct("checkin", "level")), asc=False)
    recent_levels = F.slice(readings_desc["level"], 1, _RECENT_READINGS)
    features = _history_features(
        F.sum, lambda value: F.sum(when(is_same_weekday, value))
    ) | {
        "level_last_night": recent_levels[0],
        "level_last_week": aggregate(
            recent_levels, lit(0.0), lambda acc, level: acc + level
        )
        / size(recent_levels),
    }
    by_room = room_readings.withColumns(
        {"coming": latest_night + 1, "level": _log_availability()}
    ).groupBy(*ROOM_KEYS, "coming")
    features_df = by_room.agg(
        F.max("checkin").alias("last_read"),
        *(features[name].alias(name) for name in FEATURES),
    )
    return features_df.filter(col("last_read") == col("coming") - 1).withColumnRenamed(
        "coming", "checkin"
    )


def _history_features(
    history_sum: SumAggregator, weekday_sum: SumAggregator
) -> dict[str, Column]:
    """Build the features derived from sums over a room's prior nights, both overall and for the same weekday."""

    def smoothed_mean(
        value: Column, sum_fn: SumAggregator, prior: Column | float
    ) -> Column:
        total, night_count = (
            coalesce(sum_fn(column), lit(0.0)) for column in (value, lit(1.0))
        )
        return (total + _PRIOR_NIGHTS * prior) / (night_count + _PRIOR_NIGHTS)

    def log_odds(rate: Column) -> Column:
        return log(rate / (1 - rate))

    mean_level = history_sum(_log_availability()) / history_sum(lit(1.0))
    rate = smoothed_mean(_label(), history_sum, _PRIOR_SELLOUT_RATE)
    return {
        "weekday_effect": smoothed_mean(_log_availability(), weekday_sum, mean_level)
        - mean_level,
        "sellout_odds": log_odds(rate),
        "weekday_sellout_odds": log_odds(smoothed_mean(_label(), weekday_sum, rate)),
    }


def _log_availability() -> Column:
    return log1p("available_rooms")


def _label() -> Column:
    return (col("available_rooms") == 0).cast("double")

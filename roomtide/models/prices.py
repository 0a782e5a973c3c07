"""Estimate a room's typical price from its name and its hotel's attributes.

Ridge regression models the log price. City cardinality is too high for one coefficient per city, so each city's
price level is estimated as the smoothed mean of its regression residuals.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    when,
)

from roomtide.functions.numbers import MISREAD_PRICE_FACTOR
from roomtide.functions.text import UNKNOWN, all_matches, label
from roomtide.models import training
from roomtide.operators.keyed import join_aggregate
from roomtide.schemas import HOTEL_FACILITIES, HOTELS, ROOM_KEYS, ROOM_MASTER, Table
from roomtide.session import materialize
from roomtide.sources.store import TableStore

MODEL = "room_price"
CITY_PRICE_LEVELS = Table(
    "city_price_levels", {"country": "string", "city": "string", "city_level": "double"}
)

# Hold out every fifth hotel entirely, since splitting a hotel's rooms across train and test would leak prices.
HOLDOUT_MODULUS = 5
# Default prediction when there are no prices to train on.
FALLBACK_PRICE = 100.0

_CITY_KEYS = ["country", "city"]
_PRIOR_ROOMS = 5
_MAX_SOLVER_ITERATIONS = 20


def estimate_room_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    hashed_features: int = 1 << 14,
) -> DataFrame:
    """Fit and save the price model, and return every master room with its stored `price` and a `predicted_price`.

    `subset` is "train", "test" for the holdout hotels, or "unpriced". The median absolute log error on the test set
    is recorded in `room_price_model`, for both the model and a median-price baseline. All words and amenities are
    used; each of the two groups is hashed into `hashed_features` buckets.
    """
    store = TableStore(spark, data_dir, store_dir)
    rooms = materialize(_build_room_features(store))
    model = _fit(store, rooms.filter(col("subset") == "train"), hashed_features)
    predictions = predict_prices(model, store.read(CITY_PRICE_LEVELS), rooms)

    def median_abs_log_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(log(prediction / col("price"))), 0.5)

    median_price = (
        rooms.filter(col("subset") == "train")
        .agg(percentile_approx("price", 0.5))
        .scalar()
    )
    test_df = predictions.filter(col("subset") == "test").withColumn(
        "median_price", median_price
    )
    metrics = test_df.agg(
        median_abs_log_error(col("predicted_price")).alias("test_error"),
        median_abs_log_error(col("median_price")).alias("baseline_error"),
    )
    training.publish_model(store, MODEL, model, metrics.first().asDict())
    return predictions.select(*ROOM_KEYS, "subset", "price", "predicted_price")


def predict_prices(
    model: PipelineModel | None, city_levels: DataFrame, rooms: DataFrame
) -> DataFrame:
    if model is None:
        return rooms.withColumn("predicted_price", lit(FALLBACK_PRICE))
    log_price = col("prediction") + col("city_level")
    return _with_city_level(model.transform(rooms), city_levels).withColumn(
        "predicted_price", exp(log_price)
    )


def _build_room_features(store: TableStore) -> DataFrame:
    """Return every master room with its `subset`, location, `size`, `amenities` and tokenized `traits`."""
    attributes = {
        "star": col("star").cast("string"),
        "type": label("property_type"),
        "country": label("country"),
    }
    hotels = (
        store.read(HOTELS)
        .withColumns(attributes | {"city": label("city")})
        .select("hotel_id", "city", *attributes)
    )
    hotel_facilities = store.read(HOTEL_FACILITIES).dropna()
    amenities = hotel_facilities.groupBy("hotel_id").agg(
        collect_set("facility_id").alias("amenities")
    )
    train_test_split = when(col("hotel_id") % HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    name_tokens = all_matches(lower(coalesce("room_type", lit(""))), r"[\p{L}\p{N}]+")
    return (
        join_aggregate(
            store.read(ROOM_MASTER),
            hotels.join(amenities, "hotel_id", "full"),
            ["hotel_id"],
            "left",
        )
        .fillna(UNKNOWN, ["city", *attributes])
        .select(
            *ROOM_KEYS,
            *_CITY_KEYS,
            "price",
            when(col("price") > 0, train_test_split)
            .otherwise("unpriced")
            .alias("subset"),
            log1p(greatest("max_available", lit(0))).alias("size"),
            coalesce(col("amenities").cast("array<string>"), lit([UNKNOWN])).alias(
                "amenities"
            ),
            concat(
                name_tokens,
                array(*(concat(lit(f"{name}="), name) for name in attributes)),
            ).alias("traits"),
        )
    )


def _fit(
    store: TableStore, rooms: DataFrame, hashed_features: int
) -> PipelineModel | None:
    """Fit in two passes: the first detects misread prices and estimates city levels, the second corrects for both."""
    hashing_params = {"numFeatures": hashed_features, "binary": True}
    encoder = training.fit(
        [
            HashingTF(inputCol="traits", outputCol="trait_flags", **hashing_params),
            HashingTF(
                inputCol="amenities", outputCol="amenity_flags", **hashing_params
            ),
            # An amenity list almost uniquely identifies a hotel; L1 normalization keeps the model from memorizing it.
            Normalizer(inputCol="amenity_flags", outputCol="amenity_shares", p=1),
            VectorAssembler(
                inputCols=["trait_flags", "amenity_shares", "size"],
                outputCol="features",
            ),
        ],
        rooms,
    )
    if encoder is None:
        return None
    regression = LinearRegression(
        regParam=0.002,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_SOLVER_ITERATIONS,
    )
    train_df = encoder.transform(rooms).withColumn("label", log("price"))

    log_price = col("label")
    log_misread_factor = math.log(MISREAD_PRICE_FACTOR)
    is_misread = log_price - col("prediction") > log_misread_factor * 0.6
    first_pass_df = regression.fit(train_df).transform(train_df)
    corrected_df = first_pass_df.withColumn(
        "label", when(is_misread, log_price - log_misread_factor).otherwise(log_price)
    )
    city_level = F.sum(log_price - col("prediction")) / (count("*") + _PRIOR_ROOMS)
    city_levels = store.replace(
        CITY_PRICE_LEVELS,
        corrected_df.groupBy(*_CITY_KEYS).agg(city_level.alias("city_level")),
    )

    adjusted_df = _with_city_level(corrected_df, city_levels).select(
        "features", (log_price - col("city_level")).alias("label")
    )
    return PipelineModel([*encoder.stages, regression.fit(adjusted_df)])


def _with_city_level(rooms: DataFrame, city_levels: DataFrame) -> DataFrame:
    return rooms.join(city_levels, _CITY_KEYS, "left").fillna(0.0, "city_level")

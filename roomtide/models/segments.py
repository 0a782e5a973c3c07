"""Cluster hotels by weekly demand pattern, e.g. weekend versus business hotels."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    weekday,
    when,
)

from roomtide.operators.readings import (
    undo_backfills,
    occupancy,
    readings,
    sales_aggregates,
    with_sales,
)
from roomtide.schemas import DAILY_SNAPSHOTS, ROOM_MASTER, Table
from roomtide.session import run_concurrently, materialize
from roomtide.sources.store import TableStore

SEGMENT_PROFILES = Table(
    "segment_profiles",
    {"segment": "int", "hotels": "bigint", "profile": "array<double>"},
)

WEEKDAYS = range(7)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_hotels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    segments: int = 4,
    min_nights: int = 28
) -> DataFrame:
    """Assign a k-means `segment` to each hotel with readings on every weekday and at least `min_nights` nights.

    Hotels are clustered on their profile: mean-centered occupancy from Monday to Sunday. Each segment's mean profile
    is written to `segment_profiles`. Segments are numbered in order of their peak weekday.
    """
    store = TableStore(spark, data_dir, store_dir)
    sales = with_sales(
        readings(undo_backfills(store.read(DAILY_SNAPSHOTS))), store.read(ROOM_MASTER)
    )
    clustered_df = _cluster(
        materialize(weekly_profiles(sales).filter(col("nights") >= min_nights)),
        segments,
    )
    mean_profile = array(*(avg(col("profile")[day]) for day in WEEKDAYS))
    profiles = clustered_df.groupBy("segment").agg(
        count("*").alias("hotels"), mean_profile.alias("profile")
    )
    store.replace(SEGMENT_PROFILES, profiles)
    return clustered_df.select("hotel_id", "nights", "segment")


def weekly_profiles(sales: DataFrame) -> DataFrame:
    """Return the `profile` and number of `nights` for each hotel with readings on all seven weekdays."""
    rates = [F.max(when(col("weekday") == day, occupancy())) for day in WEEKDAYS]
    mean = sum(rates) / len(rates)
    return (
        sales.groupBy("hotel_id", weekday("checkin").alias("weekday"))
        .agg(count_distinct("checkin").alias("nights"), *sales_aggregates())
        .groupBy("hotel_id")
        .agg(
            F.sum("nights").alias("nights"),
            array(*(rate - mean for rate in rates)).alias("profile"),
        )
        .filter(col("profile")[0].isNotNull())
    )


def _cluster(profiles: DataFrame, segments: int) -> DataFrame:
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=50).fit(features_df)

    best_model = min(
        run_concurrently(profiles.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    sort_keys = [
        (int(centroid.argmax()), centroid.tolist())
        for centroid in best_model.clusterCenters()
    ]
    segment_ids = [sorted(sort_keys).index(sort_key) for sort_key in sort_keys]
    return best_model.transform(features_df).withColumn(
        "segment", lit(segment_ids)[col("prediction")]
    )

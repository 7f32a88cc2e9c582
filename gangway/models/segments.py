"""Customer segmentation using k-means on booking features."""

from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit

from gangway.functions.urls import decode_spaces
from gangway.functions.values import has_passenger_data
from gangway.operators import menu
from gangway.operators.history import build_booking_versions
from gangway.sources.folders import materialize, materialize_with_count

NUM_SEGMENTS = 5

# Spark's k-means initialization ignores weights, so a single fit often wastes a centroid on an outlier.
_NUM_RESTARTS = 6
_POINTS_PER_TASK = 200_000
_FEATURE_EXPRESSIONS = ("ln(bookings)", "paid_share", "pair_share", "mean_price")


def booking_habits(writes: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Aggregate bookings of priced menu rooms per customer: count, paid share, two-passenger share and mean price."""
    return (
        build_booking_versions(
            writes, as_pair=has_passenger_data("patch.passenger_two")
        )
        .withColumn("room", decode_spaces("room_type"))
        .join(menu.get_room_prices(menu_entries).dropna(), "room")
        .groupBy("uid")
        .agg(
            count("*").alias("bookings"),
            (count_if("paid") / count("*")).alias("paid_share"),
            (count_if("as_pair") / count("*")).alias("pair_share"),
            (F.sum("list_price").cast("double") / count("*")).alias("mean_price"),
        )
    )


def _fit_k_means(points: DataFrame, point_count: int, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    `points` has `point_count` rows with `features`, a `weight` and a unique `key`. Spark samples the
    initial centroids per partition, so the points are first repartitioned and sorted by key. This
    makes the result independent of the input's order and partitioning.
    """
    training_df = points.repartition(
        ceil(point_count / _POINTS_PER_TASK), "key"
    ).sortWithinPartitions("key")
    training_df = training_df.select("features", "weight").persist()

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="weight", seed=seed, tol=0.01).fit(training_df)

    try:
        with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
            return min(
                pool.map(fit, range(_NUM_RESTARTS)),
                key=lambda model: float(f"{model.summary.trainingCost:.6e}"),
            )
    finally:
        training_df.unpersist()


def segment_customers(
    booking_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a `segment` column by running k-means on each customer's standardized booking features."""
    booking_features = materialize(booking_features, "habits")
    feature_stats = booking_features.selectExpr(
        *[
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
            for expr in _FEATURE_EXPRESSIONS
        ]
    ).first()
    z_scores = [
        (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    ]
    scaled_df = booking_features.withColumn("key", array(*z_scores))

    # Most customers have one or two bookings, so there are far fewer distinct feature vectors than customers.
    points, point_count = materialize_with_count(
        scaled_df.groupBy("key").agg(count("*").alias("weight")), "points"
    )
    if point_count < 2:
        return booking_features.withColumn("segment", lit(0))
    feature_vector = array_to_vector("key")
    model = _fit_k_means(
        points.withColumn("features", feature_vector), point_count, num_segments
    )
    return model.transform(scaled_df.withColumn("features", feature_vector)).selectExpr(
        *booking_features.columns, "prediction AS segment"
    )

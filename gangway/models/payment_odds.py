"""Predict the probability that a submitted cart is paid on time, using features available at submission."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    isnull,
    lit,
    log1p,
    pmod,
    unix_seconds,
)

from gangway.functions.clock import DAY, shift_timestamp
from gangway.functions.urls import selection_from_url, decode_spaces
from gangway.functions.values import has_passenger_data
from gangway.operators import menu
from gangway.operators.bookings import passenger_struct, add_request_url
from gangway.operators.payments import (
    PAYMENT_TIMEOUT,
    abandoned_carts,
    get_submitted_carts,
)
from gangway.primitives.timeline import Timeline
from gangway.sources.folders import materialize

_PARTS_OF_DAY = 4
_REGULARIZATION = 0.003
# Floating-point sums across partitions vary slightly between runs, so round the weights for reproducibility.
_WEIGHT_DIGITS = 6
# Event types counted in the customer history features.
_HISTORY_EVENT_KINDS = ("cart", "accepted", "refused")


def _build_cart_features(
    forms: DataFrame, requests: DataFrame, menu_entries: DataFrame
) -> DataFrame:
    """Return deduplicated submitted carts with a second-passenger flag (`as_pair`) and the room's `list_price`."""
    forms = forms.withColumn("companion", passenger_struct(2)).withColumn(
        "as_pair", has_passenger_data("companion")
    )
    return (
        add_request_url(
            get_submitted_carts(forms, "request_id", "as_pair").distinct(), requests
        )
        .withColumn("room", decode_spaces(selection_from_url("url", "room_type")))
        .join(menu.get_room_prices(menu_entries), "room", "left")
        .select("form_id", "uid", "ts", "as_pair", "list_price")
    )


def _add_customer_history(carts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `earlier_<kind>` columns that count the customer's events strictly before each cart."""
    cart_events = carts.selectExpr("uid", "ts", "form_id AS event_id", "'cart' AS kind")
    payment_events = outcomes.selectExpr(
        "uid", "ts", "payment_id", "IF(status = 'accepted', 'accepted', 'refused')"
    )
    # The original cart rows have a null kind, so they sort before all events with the same timestamp.
    combined_df = carts.unionByName(
        cart_events.union(payment_events), allowMissingColumns=True
    )
    indicators = {
        f"earlier_{kind}": col("kind").eqNullSafe(kind).cast("int")
        for kind in _HISTORY_EVENT_KINDS
    }
    return (
        Timeline(combined_df, ["uid"], ["ts", "kind", "event_id", "form_id"])
        .scan(totals=indicators)
        .where("kind IS NULL")
    )


def build_payment_examples(
    forms: DataFrame, outcomes: DataFrame, requests: DataFrame, menu_entries: DataFrame
) -> DataFrame:
    """Build one example per submitted cart, with a `paid` label and a point-in-time `features` array.

    The features are the room's list price, a second-passenger flag, the time of day, and the
    customer's prior event counts.
    """
    carts = materialize(_build_cart_features(forms, requests, menu_entries), "carts")
    carts = materialize(abandoned_carts(carts, outcomes), "cart-outcomes")
    part_of_day = pmod(
        floor(unix_seconds("ts") / (DAY / _PARTS_OF_DAY).total_seconds()),
        lit(_PARTS_OF_DAY),
    )
    features = [
        coalesce("list_price", lit(0)) / 1000,
        isnull("list_price"),
        col("as_pair"),
        *[part_of_day == part for part in range(1, _PARTS_OF_DAY)],
        *[log1p(f"earlier_{kind}") for kind in _HISTORY_EVENT_KINDS],
    ]
    return _add_customer_history(carts, outcomes).select(
        "form_id",
        "ts",
        (col("outcome") == "paid").alias("paid"),
        array([feature.cast("double") for feature in features]).alias("features"),
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over `features`.

    With so few features, iteratively reweighted least squares (IRLS) converges in a few passes over the data.
    """
    total_count, paid_count = training_df.agg(count("*"), count_if("paid")).first()
    if paid_count in (0, total_count):
        return lit((paid_count + 1) / (total_count + 2))
    labelled_df = training_df.select(
        col("paid").cast("double").alias("label"),
        array_to_vector("features").alias("x"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", featuresCol="x", regParam=_REGULARIZATION
    ).fit(labelled_df)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * col("features")[i] for i, weight in enumerate(weights)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))


def predict_payment(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on examples whose outcome was known before `cutoff`, and score those at or after it."""
    examples = materialize(examples, "examples")
    score = _fit_logistic_regression(
        examples.where(shift_timestamp("ts", PAYMENT_TIMEOUT) < cutoff)
    )
    return examples.where(col("ts") >= cutoff).select(
        "form_id", "paid", score.alias("score")
    )

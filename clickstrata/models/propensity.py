"""Propensity models for cart-to-purchase conversion and user return."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import count_event_type, is_finite, is_event_type
from clickstrata.functions.utc import DAY, day_of, period_number
from clickstrata.models.holdout import Holdout
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_running_aggregate
from clickstrata.schema import CART, PURCHASE, SESSION_KEY
from clickstrata.sources.scratch import keeps_only_result, materialize

# Shrinkage towards zero, expressed as a pseudo-count so that it weakens as the data grows.
_REGULARIZATION = 30.0


def _with_probability(
    training: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression to the boolean ``label`` and add its ``probability`` to ``df``.

    If the training data lacks either class, all rows get the Laplace-smoothed base rate instead.
    """
    num_examples, num_positives = training.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=_REGULARIZATION / num_examples).fit(
        training.select(
            col("label").cast("double"),
            array_to_vector(array(*features)).alias("features"),
        )
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(col(name) * weight for name, weight in terms) + model.intercept
    return df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def _with_category_lift(carts: DataFrame, is_training: Column) -> DataFrame:
    """Add the category's smoothed, leave-one-out conversion lift over the training base rate."""
    base_rate = (
        carts.filter(is_training).agg(avg(col("label").cast("int"))).first()[0] or 0.0
    )
    residual = when(is_training, col("label").cast("int") - base_rate).otherwise(0.0)
    category_stats = carts.groupBy("category_code").agg(
        F.sum(residual).alias("surplus"), count_if(is_training).alias("examples")
    )
    lift = (col("surplus") - residual) / (col("examples") + _REGULARIZATION)
    return lookup_join(carts, category_stats, ["category_code"]).withColumn(
        "category_lift", lift
    )


def _first_cart_features(events: DataFrame, test_start: date) -> DataFrame:
    """Build point-in-time features and outcome labels for each session's first cart event."""
    event_time = col("event_time")
    cart_time = col("cart_time")
    purchase_time = when(is_event_type(PURCHASE), event_time)
    sessions = materialize(
        events.filter(is_event_type(CART, PURCHASE))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(when(is_event_type(CART), event_time)).alias("cart_time"),
            F.min(purchase_time).alias("first_purchase"),
            F.max(purchase_time).alias("last_purchase"),
            F.max(when(col("event_date") < test_start, purchase_time)).alias(
                "last_known"
            ),
        )
    )
    first_events = sessions.unpivot(
        SESSION_KEY, ["cart_time", "first_purchase"], "kind", "time"
    )
    is_cart = col("kind") == "cart_time"
    user_history = with_running_aggregate(
        first_events.filter(isnotnull("time")),
        keys=["user_id"],
        chunk=period_number("time", DAY),
        order=["time"],
        values={
            "carts_so_far": is_cart.cast("int"),
            "buys_so_far": (~is_cart).cast("int"),
        },
    ).filter(is_cart)
    valid_price = when(
        is_event_type(CART) & is_finite("price"), greatest("price", lit(0.0))
    )
    session_features = (
        lookup_join(events, sessions, SESSION_KEY)
        .filter(event_time <= cart_time)
        .groupBy(*sessions.columns)
        .agg(
            count("*").alias("events_so_far"),
            (unix_seconds(cart_time) - unix_seconds(F.min(event_time))).alias(
                "seconds_so_far"
            ),
            zeroifnull(F.max(valid_price)).alias("price"),
            F.min(when(is_event_type(CART), col("category_code"))).alias(
                "category_code"
            ),
        )
    )
    return session_features.join(user_history, list(SESSION_KEY)).withColumns(
        {
            "bought": coalesce(col("last_purchase") > cart_time, lit(False)),
            "label": coalesce(col("last_known") > cart_time, lit(False)),
        }
    )


@keeps_only_result
def cart_propensity(events: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict the purchase probability at each session's first cart event in the holdout period.

    The model is trained on the preceding days. Features cover the carted product, the session so
    far, and the user's cart and purchase history. ``bought`` is the actual outcome.
    """
    test_start = Holdout.last_days(events, test_days).test_start
    features = {
        "log_price": log1p("price"),
        "log_events": log("events_so_far"),
        "log_seconds": log1p("seconds_so_far"),
        "log_carts": log("carts_so_far"),
        "log_buys": log1p("buys_so_far"),
        "buy_rate": (col("buys_so_far") + 1) / (col("carts_so_far") + 1),
    }
    is_training = day_of("cart_time") < test_start
    carts = materialize(_first_cart_features(events, test_start).withColumns(features))
    carts = _with_category_lift(carts, is_training)
    feature_names = [*features, "category_lift"]
    scored = _with_probability(
        carts.filter(is_training), carts.filter(~is_training), feature_names
    )
    return scored.select(*SESSION_KEY, "cart_time", "bought", "probability")


def _user_profiles(active_days: DataFrame, as_of: date) -> tuple[DataFrame, list[str]]:
    """Build features for users seen before ``as_of``; ``label`` marks activity on or after it."""
    days_ago = datediff(lit(as_of), "event_date")

    def sum_before_cutoff(value: Column) -> Column:
        return F.sum(when(days_ago > 0, value))

    idle_days = F.min(when(days_ago > 0, days_ago))
    features = {
        "log_idle": log(idle_days),
        "log_tenure": log(F.max(days_ago)),
        "log_days": log(sum_before_cutoff(lit(1))),
        "log_events": log(sum_before_cutoff(col("events"))),
        "log_purchases": log1p(sum_before_cutoff(col("purchases"))),
        "log_recent_days": log1p(sum_before_cutoff(exp(-days_ago / 14))),
    }
    profiles = active_days.groupBy("user_id").agg(
        idle_days.alias("idle_days"),
        bool_or(days_ago <= 0).alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    return profiles.filter(isnotnull("idle_days")), list(features)


@keeps_only_result
def return_prediction(events: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict which users seen before the holdout period return during it.

    The model is trained on the same task shifted back one period, so its labels don't leak holdout
    data. ``returned`` is the actual outcome.
    """
    holdout = Holdout.last_days(events, test_days)
    active_days = materialize(
        events.groupBy("user_id", "event_date").agg(
            count("*").alias("events"), count_event_type(PURCHASE).alias("purchases")
        )
    )
    training_cutoff = holdout.test_start - timedelta(days=test_days)
    training, features = _user_profiles(holdout.history(active_days), training_cutoff)
    users, _ = _user_profiles(active_days, holdout.test_start)
    scored = _with_probability(
        materialize(training), users.withColumnRenamed("label", "returned"), features
    )
    return scored.select("user_id", "idle_days", "returned", "probability")

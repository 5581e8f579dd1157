"""How likely recent orders are to arrive late, learned from past deliveries."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORED_DAYS = 90
PRIOR_ORDERS = 50  # how many ordinary orders a state or payment method starts with in its usual delivery time
FEW = 20  # late and timely orders that a fit needs at least


def promised_days(purchased: str = "order_purchased_at", estimated: str = "order_estimated_delivery_date") -> Column:
    """Days from the purchase to the end of the estimated delivery day."""
    seconds = F.timestamp_diff("SECOND", F.col(purchased), F.date_add(F.to_date(estimated), 1).cast("timestamp_ntz"))
    return F.greatest(seconds / 86400.0, F.lit(0.1))


def known_at_purchase() -> dict[str, Column]:
    """What is known of an order when it is placed, as numbers that are never null."""
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    season = F.dayofyear("order_date") * (2 * math.pi / 365.25)
    return {
        "promised": promised_days(),
        "log_promised": F.log(promised_days()),
        # the promise beside what deliveries to this state, and orders paid this way, usually take
        "spare_by_state": promised_days() - F.col("usual_customer_state"),
        "spare_by_payment": F.log(promised_days() / F.col("usual_primary_payment_type")),
        "items": F.log1p(number("total_items")),
        "price": F.log1p(F.greatest(number("total_item_price_brl"), F.lit(0.0))),
        "freight": F.log1p(F.greatest(number("total_freight_brl"), F.lit(0.0))),
        "installments": number("max_installments"),
        "weekend": (F.weekday("order_date") >= 5).cast("double"),
        "season_sin": F.sin(season), "season_cos": F.cos(season),
    }


def with_usual_days(orders: DataFrame, past: DataFrame) -> DataFrame:
    """Add how many days past deliveries took, by customer state and by payment method.

    Small groups are drawn to the mean of all; groups without a past have that mean.
    """
    overall = past.agg(F.coalesce(F.avg("days_to_deliver"), F.lit(10.0)).alias("usual"))
    for group in ("customer_state", "primary_payment_type"):
        usual = past.groupBy(F.col(group).alias("group")).agg(
            F.sum("days_to_deliver").alias("days"), F.count("days_to_deliver").alias("deliveries"))
        orders = orders.join(usual, F.col(group).eqNullSafe(F.col("group")), "left").crossJoin(F.broadcast(overall))
        orders = orders.withColumn(f"usual_{group}", F.greatest(F.lit(0.5), (
            F.coalesce("days", F.lit(0)) + PRIOR_ORDERS * F.col("usual")) / (
                F.coalesce("deliveries", F.lit(0)) + PRIOR_ORDERS))).drop("group", "days", "deliveries", "usual")
    return orders


def late_delivery_risk(orders: DataFrame, scored_days: int = SCORED_DAYS) -> DataFrame:
    """The probability of a late delivery for every order of the last `scored_days` days.

    orders is the stored order fact; it is read several times. A logistic model
    is fitted with Spark on orders that were both placed and delivered before
    these days, from what is known at purchase alone, so what happens to an
    order later does not change its score. With too few late or timely orders
    to learn from, every order gets the late share of the past. was_late is
    null until an order is delivered.
    """
    newest = orders.agg(F.max("order_date").alias("newest")).scalar()
    cutoff = F.date_sub(newest, scored_days)
    delivered = F.col("is_delivered") & F.col("order_delivered_customer_date").isNotNull()
    past = orders.where(delivered & (F.col("order_date") < cutoff) & (F.to_date("order_delivered_customer_date") < cutoff))
    label = F.coalesce(F.col("is_late_delivery"), F.lit(False)).cast("double")

    recent = with_usual_days(orders.where(F.col("order_date") >= cutoff), past)
    was_late = F.when(delivered, F.col("is_late_delivery")).alias("was_late")
    counts = past.agg(F.count("*").alias("orders"), F.coalesce(F.sum(label), F.lit(0.0)).alias("late")).first()
    if min(counts.late, counts.orders - counts.late) < FEW:
        return recent.select("order_id", F.lit((counts.late + 1) / (counts.orders + 2)).alias("late_probability"), was_late)

    features = known_at_purchase()
    numbers = with_usual_days(past, past).select(label.alias("label"), *[c.alias(name) for name, c in features.items()])
    model = LogisticRegression(regParam=1e-4, maxIter=30).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(numbers).select("features", "label"))
    # written out as an expression, so scoring needs no Python and no model on the executors
    weighted = sum((weight * c for weight, c in zip(model.coefficients.toArray().tolist(), features.values())), F.lit(model.intercept))
    return recent.select("order_id", (1 / (1 + F.exp(-weighted))).alias("late_probability"), was_late)

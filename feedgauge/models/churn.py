"""Predict which recently active feed users will churn in the next week."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import DAY, to_calendar_date, instant
from feedgauge.functions.numbers import total
from feedgauge.models.logistic import fit_probability
from feedgauge.operators.distributions import count_daily_events_by_user
from feedgauge.operators.periods import start_of_day, filter_time_range
from feedgauge.workspace import checkpoint_dataframe


def predict_churn(
    feed: DataFrame,
    users: DataFrame,
    cutoff: datetime,
    lookback_days: int = 14,
    horizon_days: int = 7,
    num_training_cutoffs: int = 2,
) -> DataFrame:
    """Return ``user_id, churned, score`` for users active in the ``lookback_days`` before the ``cutoff`` date.

    ``cutoff`` is truncated to midnight, and a user has churned if they are inactive for the next ``horizon_days``.
    The model is trained on earlier cutoffs whose labels are fully observed by ``cutoff``. Features cover the
    recency, frequency and volume of activity, as well as account age.
    ``num_training_cutoffs`` is the number of earlier cutoffs, which bounds the training rows per user.
    """
    cutoff = start_of_day(cutoff)
    shifts = [horizon_days * step for step in range(num_training_cutoffs + 1)]
    events = filter_time_range(
        feed, cutoff - DAY * (max(shifts) + lookback_days), cutoff + DAY * horizon_days
    )

    def days_before_cutoff(day: Column) -> Column:
        return F.datediff(to_calendar_date(instant(cutoff)), day) - F.col("shift")

    days_ago, is_past = F.col("ago"), F.col("ago") > 0
    activity_features = {
        "recency": F.log(F.min(F.when(is_past, days_ago))),
        "history": F.log(F.max(F.when(is_past, days_ago))),
        "frequency": F.log1p(F.count_if(is_past)),
        "recent_frequency": F.log1p(F.count_if(is_past & (days_ago <= horizon_days))),
        "volume": F.round(F.log1p(total("events", is_past)), 1),
    }
    account_age = F.greatest(
        days_before_cutoff(to_calendar_date("registered_at")), F.lit(0)
    )
    age_decay = F.when(
        F.col("registered_at").isNotNull(),
        F.round(F.exp(-account_age / lookback_days), 1),
    )
    account_features = {
        "novelty": age_decay.otherwise(0.0),
        "from_ads": F.lower("acquired_via").eqNullSafe("ads").cast("int"),
    }
    examples = checkpoint_dataframe(
        count_daily_events_by_user(events)
        .withColumn("shift", F.explode(F.lit(shifts)))
        .withColumn("ago", days_before_cutoff(F.col("day")))
        .where(days_ago.between(1 - horizon_days, lookback_days))
        .groupBy("user_id", "shift")
        .agg(
            F.bool_and(is_past).alias("churned"),
            *(expr.alias(name) for name, expr in activity_features.items())
        )
        .dropna(subset="recency")
        .join(
            users.select("user_id", "registered_at", "acquired_via"), "user_id", "left"
        )
        .withColumns(account_features)
        .drop("registered_at", "acquired_via")
    )
    score = fit_probability(
        examples.where(F.col("shift") > 0),
        [*activity_features, *account_features],
        "churned",
    )
    return examples.where(F.col("shift") == 0).select(
        "user_id", "churned", score.alias("score")
    )

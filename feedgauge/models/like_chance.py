"""Predict the probability that a viewed post is liked, from user and post features.

The daily mean score is the expected click-through rate for that day's mix of users and posts.
A difference from the observed rate indicates a change in behaviour, not in the mix.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.clock import to_calendar_date, instant
from feedgauge.models.logistic import fit_probability
from feedgauge.operators.activity import is_like, is_view
from feedgauge.operators.periods import aggregate_by_day
from feedgauge.operators.skew import join_lookups
from feedgauge.workspace import materialize

# Like rates are smoothed with a prior of this many exposures at the global rate.
PRIOR_EXPOSURES = 15
PLAUSIBLE_AGES = (10, 100)
TYPICAL_AGE = 30

_LIKE_RATE_KEYS = {"user_habit": "user_id", "post_appeal": "post_id", "os_habit": "os"}


def build_exposures(feed: DataFrame) -> DataFrame:
    """Return ``user_id, post_id, day, views, liked`` and a hashed ``os`` per user, viewed post and day."""
    return aggregate_by_day(
        feed.dropna(subset=["user_id", "post_id"]).where(is_view() | is_like()),
        ["user_id", "post_id"],
        F.count_if(is_view()).alias("views"),
        F.bool_or(is_like()).alias("liked"),
        F.min(F.when(is_view(), F.hash(F.lower(F.trim("os"))))).alias("os"),
    ).where(F.col("views") > 0)


def predict_likes(feed: DataFrame, users: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``user_id, post_id, day, liked, score`` for exposures on or after the ``cutoff`` date.

    The main features are the like rates per user, post and OS on earlier days, always excluding
    days on or after the cutoff. Unseen users and posts fall back to the global rate.
    """
    exposures = materialize(build_exposures(feed))
    is_training = F.col("day") < to_calendar_date(instant(cutoff))
    like_count, row_count = (
        exposures.where(is_training).agg(F.count_if("liked"), F.count("*")).first()
    )
    global_rate = (like_count + 1) / (row_count + 2)

    valid_age = F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age"))
    lookups = []
    for feature, key in _LIKE_RATE_KEYS.items():
        like_rates = _compute_historical_like_rates(
            exposures, key, is_training, global_rate
        ).withColumnRenamed("log_odds", feature)
        if key == "user_id":
            like_rates = like_rates.join(
                users.select("user_id", valid_age.alias("age")), "user_id", "left"
            )
        lookups.append((materialize(like_rates), [key, "day"]))
    binned_features = {
        "decade": F.round(F.coalesce("age", F.lit(TYPICAL_AGE)) / 10),
        "repetition": F.round(F.log2("views")),
    }
    examples = join_lookups(exposures, *lookups).withColumns(binned_features)
    score = fit_probability(
        examples.where(is_training), [*_LIKE_RATE_KEYS, *binned_features], "liked"
    )
    return examples.where(~is_training).select(
        "user_id", "post_id", "day", "liked", score.alias("score")
    )


def _compute_historical_like_rates(
    exposures: DataFrame, key: str, is_training: Column, global_rate: float
) -> DataFrame:
    """Return ``key, day, log_odds``: the smoothed log-odds of a like over the training days before ``day``."""
    daily_counts = exposures.groupBy(key, "day").agg(
        F.count_if(is_training).alias("rows"),
        F.count_if(is_training & F.col("liked")).alias("likes"),
    )
    cumulative_window = Window.partitionBy(key).orderBy("day")
    likes, rows = (
        F.sum(name).over(cumulative_window) - F.col(name) for name in ("likes", "rows")
    )
    odds = (likes + PRIOR_EXPOSURES * global_rate) / (
        rows - likes + PRIOR_EXPOSURES * (1 - global_rate)
    )
    return daily_counts.select(key, "day", F.round(F.log(odds), 1).alias("log_odds"))

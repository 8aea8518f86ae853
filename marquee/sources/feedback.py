"""Client feedback: validation, classification and title resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import blank, strip_ws

# Feedback classes by exact action text: clicks are implicit, watching or
# rating is explicit, dismissing is negative; anything else is 'other'.
ACTION_CLASSES = {
    "clicked": "implicit",
    "watched": "explicit",
    "rated": "explicit",
    "dismissed": "negative",
}


def feedback_class(action: str = "action") -> Column:
    a = F.col(action)
    expr = None
    for name, cls in ACTION_CLASSES.items():
        expr = (F.when(a == name, F.lit(cls)) if expr is None
                else expr.when(a == name, F.lit(cls)))
    return expr.otherwise(F.lit("other"))


def feedback_reject_reason() -> Column:
    """The first failed rule: missing_user, missing_title, missing_action or bad_rating."""
    return (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
            .when(blank("movie_title"), F.lit("missing_title"))
            .when(blank("action"), F.lit("missing_action"))
            .when(F.col("rating").isNotNull() & ~F.col("rating").between(1.0, 5.0),
                  F.lit("bad_rating")))


def classify_feedback(feedback: DataFrame) -> DataFrame:
    """Adds feedback_class and reject_reason to raw feedback rows."""
    return feedback.select("*", feedback_class().alias("feedback_class"),
                           feedback_reject_reason().alias("reject_reason"))


def accepted_feedback(feedback: DataFrame) -> DataFrame:
    """Valid feedback, one row per event_id (redeliveries are identical copies)."""
    return (classify_feedback(feedback).filter(F.col("reject_reason").isNull())
            .drop("reject_reason").dropDuplicates(["event_id"]))


def resolve_feedback_titles(feedback: DataFrame, titles: DataFrame) -> DataFrame:
    """Adds movie_id by the trimmed title; unmatched feedback is dropped.

    ``titles`` is :func:`marquee.sources.catalog.title_index`, catalog sized,
    so the adaptive planner turns this into a broadcast join when it is small.
    """
    keyed = feedback.withColumn("title_key", strip_ws("movie_title"))
    return keyed.join(titles.withColumnRenamed("title", "title_key"), "title_key").drop("title_key")

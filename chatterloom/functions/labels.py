"""Label constants for features, and rules that map scores to sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = SENTIMENT_LABELS = ("negative", "neutral", "positive")
UNDETERMINED = "undetermined"
ENGLISH = "en"
UNKNOWN_LANGUAGE = "unknown"
NO_TOPIC_ID = -1
NO_TOPIC = "no_topic"

# Scores with an absolute value below this threshold are neutral.
NEUTRAL_BAND = 0.05


def label_from_score(score: Column) -> Column:
    """Map a score between -1 and 1 to a sentiment label."""
    return (
        F.when(score >= NEUTRAL_BAND, POSITIVE)
        .when(score <= -NEUTRAL_BAND, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def label_from_sign(rating: Column) -> Column:
    """Map a training rating to a sentiment label by its sign, with no neutral band around zero."""
    return F.when(rating > 0, POSITIVE).when(rating < 0, NEGATIVE).otherwise(NEUTRAL)

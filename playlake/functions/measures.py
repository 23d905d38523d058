"""Business rules for durations and distances."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

KILOMETRES_PER_MILE = 1.60934

# Track duration classes with their exclusive upper bounds in seconds; longer tracks are "high".
DURATION_CLASSES = (("low", 150), ("medium", 300))
LONGEST_DURATION_CLASS = "high"

# A play shorter than this is a skip and earns no royalty.
SKIP_BELOW_SECONDS = 30
# A play duration above this is treated as a measurement error.
LONGEST_PLAY_SECONDS = 7_200


def miles_to_km(miles: Column) -> Column:
    """Convert miles to kilometres as a 32-bit float."""
    return (miles * KILOMETRES_PER_MILE).cast("float")


def classify(
    value: Column, classes: Sequence[tuple[str, float]], default: str
) -> Column:
    """Return the first class whose upper bound exceeds `value`, or `default` for larger values and nulls."""
    return coalesce(
        *(when(value < upper_bound, name) for name, upper_bound in classes),
        lit(default),
    )


def duration_class(seconds: Column) -> Column:
    """Return the duration class of a track."""
    return classify(seconds, DURATION_CLASSES, LONGEST_DURATION_CLASS)


def credible_seconds(duration: Column) -> Column:
    """Return a play's listening time: its duration, or 0 if that is null, negative or above the maximum."""
    return (
        when(duration.between(0, LONGEST_PLAY_SECONDS), duration)
        .otherwise(0)
        .cast("long")
    )

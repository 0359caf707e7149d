"""Early and late arrival checks for feed records, based on ``received_at`` rather than processing time."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from doorstep.functions.clock import seconds

ALLOWED_LAG_SECONDS = 3600


def is_early(event_time: Column) -> Column:
    """Return whether the record arrived before its event time, which indicates sender clock skew."""
    return col("received_at") < event_time


def is_late(event_time: Column) -> Column:
    """Return whether the record arrived more than the allowed lag after its event time."""
    return col("received_at") > event_time + seconds(ALLOWED_LAG_SECONDS)


def is_on_time(event_time: Column) -> Column:
    """Return whether the record is neither early nor late. False if the event time is null."""
    return event_time.isNotNull() & ~is_early(event_time) & ~is_late(event_time)

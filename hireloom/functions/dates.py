"""Convert posting dates to UTC timestamps, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATE = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
_LOCAL_DATETIME_LENGTH = len("yyyy-MM-ddTHH:mm:ss")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, truncated to seconds.

    The time defaults to midnight and the offset to UTC. Other formats and invalid dates return null.
    """
    local_ts = F.substring(text, 1, _LOCAL_DATETIME_LENGTH).try_cast("timestamp_ntz")
    sign = F.when(F.length(text) > _LOCAL_DATETIME_LENGTH, F.substring(text, -6, 1))
    offset_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    minutes_to_utc = (
        F.when(sign == "+", -offset_minutes)
        .when(sign == "-", offset_minutes)
        .otherwise(0)
    )
    return F.when(
        text.rlike(_ISO_DATE), local_ts + F.make_dt_interval(mins=minutes_to_utc)
    )


def utc_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal, truncated to seconds. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat(timespec="seconds")).cast("timestamp_ntz")

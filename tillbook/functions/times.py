"""UTC timestamp and date helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import ASCII_WHITE_SPACE

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# These patterns only detect the format. The cast validates the length and range of each field.
_ZONE = r"(?:[A-Z][\w/+-]*+|[+-]\d\d(?::?\d\d)?+)"
_WITH_ZONE = rf"^\s*+\d++-[^:]++:\d++:\d++(?:\.\d++)?+ ?+{_ZONE}\s*+\z"
_WITHOUT_ZONE = (
    r"^\d++(?:-\d++(?:-\d++(?:[T ]\d++(?::\d++(?::\d++(?:\.\d++)?)?)?)?)?)?\z"
)

# Pads a bare year to a full timestamp. Skip three characters per additional field in the input.
_DEFAULT_TIMESTAMP_SUFFIX = "-01-01T00:00:00Z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string that may be truncated after any field; null for anything else.

    Strings without a time zone are treated as UTC and padded before the cast, which would otherwise
    use the session time zone. A time without a date returns null, as the cast would assume today.
    """
    stripped = F.btrim(text, F.lit(ASCII_WHITE_SPACE))
    separator_count = F.regexp_count(stripped, F.lit("[-T :]"))
    padded = F.concat(
        stripped, F.substr(F.lit(_DEFAULT_TIMESTAMP_SUFFIX), separator_count * 3 + 1)
    )
    normalized = F.when(text.rlike(_WITH_ZONE), text).when(
        stripped.rlike(_WITHOUT_ZONE), padded
    )
    return normalized.try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def audit_timestamp(run_time: datetime | None) -> Column:
    """Return the audit timestamp: the current time, or a fixed `run_time` for reproducible reruns.

    A timezone-naive `run_time` is treated as UTC.
    """
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc))


def delivery_time(feed_date: date) -> datetime:
    """Return the run time for a feed replayed from the archive: midnight UTC on its feed date."""
    return datetime.combine(feed_date, time.min, timezone.utc)

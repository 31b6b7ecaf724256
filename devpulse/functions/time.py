"""Time text parsing and durations that do not depend on the session time zone.

Export times are ISO-8601 text.  Only ``YYYY-MM-DDTHH:MM:SS`` followed by
``Z`` or a ``+HH:MM``/``-HH:MM`` offset is accepted; the date and clock time
must be real.  Everything else (empty text, the text ``NULL``, fractional
seconds, impossible dates or hours) becomes null instead of failing the job.
Durations are differences of epoch seconds, so clock changes in the session
zone never stretch or shrink a span.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of export time text: date, 'T', time, then Z or +HH:MM / -HH:MM.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"

# Datetime pattern matching TIME_PATTERN; XXX reads both Z and +HH:MM offsets.
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Offset form of a parsable time: ends in +HH:MM or -HH:MM rather than Z.
OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """UTC instant of export time text, or null when the text is malformed."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.try_to_timestamp(c, F.lit(_PARSE_FORMAT)))


def is_offset_form(c) -> Column:
    """True for parsable time text written with a numeric offset instead of Z."""
    c = _col(c)
    return parse_time(c).isNotNull() & c.rlike(OFFSET_PATTERN)


def epoch_seconds(c) -> Column:
    """Whole seconds since the epoch of a timestamp column."""
    return F.unix_seconds(_col(c))


def elapsed_hours(start, end) -> Column:
    """Signed hours from ``start`` to ``end``; null if either is null."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def age_days(created, as_of) -> Column:
    """Signed days from ``created`` to the instant ``as_of``."""
    return (epoch_seconds(as_of) - epoch_seconds(created)) / F.lit(86400.0)


def as_instant(value) -> Column:
    """A timestamp literal for a Python datetime, ISO text or Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return parse_time(F.lit(value))
    return F.lit(value).cast("timestamp")


def utc_month(c) -> Column:
    """``YYYY-MM`` of the instant in UTC."""
    return F.date_format(utc_date(c), "yyyy-MM")


def utc_date(c) -> Column:
    """UTC calendar date of the instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / 86400).cast("int"))


def utc_hour(c) -> Column:
    """Start of the UTC hour holding the instant, as a timestamp."""
    secs = epoch_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))

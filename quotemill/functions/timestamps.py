"""Timestamp parsing and time-zone alignment.

Sessions run in UTC, so an instant (``timestamp``) and its UTC wall time
(``timestamp_ntz``) convert by a plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date, or date-time with optional seconds, fraction and offset.
ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:\d{2})?)?)?$"
)
# Offsets that state UTC.
UTC_OFFSET_PATTERN = r"(Z|\+00(:00)?)$"
HAS_OFFSET_PATTERN = r":\d{2}(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)$"

# Object-name stamp of a poll: yyyy-MM-dd-HH-mm-ss in UTC.
POLL_STAMP_FORMAT = "yyyy-MM-dd-HH-mm-ss"
# ISO text with microseconds and offset, as the snapshot extractor writes it.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_8601(text) -> Column:
    return _col(text).rlike(ISO_8601_PATTERN)


def parse_iso_instant(text) -> Column:
    """ISO 8601 text to an instant, shifted to UTC by its offset; NULL if absent
    or unparseable (including impossible dates such as February 30)."""
    t = _col(text)
    return F.when(is_iso_8601(t), F.try_to_timestamp(t))


def states_non_utc(text) -> Column:
    """True when parseable text carries an offset other than Z or +00:00."""
    t = _col(text)
    return (
        parse_iso_instant(t).isNotNull()
        & t.rlike(HAS_OFFSET_PATTERN)
        & ~t.rlike(UTC_OFFSET_PATTERN)
    )


def to_wall_time(instant) -> Column:
    """Instant to UTC wall time (timestamp_ntz). Requires a UTC session."""
    return _col(instant).cast("timestamp_ntz")


def poll_stamp_instant(poll_id) -> Column:
    """The poll time to the second encoded at the end of a poll id."""
    stamp = F.regexp_extract(_col(poll_id), r"(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit(POLL_STAMP_FORMAT))


def iso_micros_text(instant) -> Column:
    """Instant as ISO text with six fraction digits and +00:00."""
    return F.date_format(_col(instant), ISO_MICROS_FORMAT)

"""Time parsing: strict formats, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed frame time: date, 'T', time, a point, 1 to 6 fraction digits, 'Z'.
FRAME_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\.\d{1,6}Z\z"
# Message time as stored in the log.
MESSAGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def _wall_clock(text: Column, date_end: int) -> Column:
    """Calendar-checked ``timestamp_ntz`` from text already matching a pattern."""
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, date_end + 2, 2).cast("int"),
        F.substring(text, date_end + 5, 2).cast("int"),
        F.substring(text, date_end + 8, 2).cast("decimal(16,6)"),
    )


def whole_second(time: Column) -> Column:
    """A ``timestamp_ntz`` cut to the second. ``date_trunc`` would take it through the session time zone,
    where an hour is missing once a year."""
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time) % 1)


def whole_minute(time: Column) -> Column:
    """A ``timestamp_ntz`` cut to the minute, as ``whole_second``."""
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time))


def message_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; NULL if it does not convert."""
    return F.when(text.rlike(MESSAGE_TIME_PATTERN), _wall_clock(text, 10))


def frame_time_is_valid(text: Column) -> Column:
    """True when a frame time has the feed's format and is a real calendar time."""
    return F.coalesce(text.rlike(FRAME_TIME_PATTERN) & _wall_clock(text, 10).isNotNull(), F.lit(False))


def frame_time_to_second(text: Column) -> Column:
    """Frame time cut (not rounded) to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))

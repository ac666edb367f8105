"""Event time at the start of a log line: ``yyyy-MM-dd HH:mm:ss.SSS``, UTC wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}"


def event_time(line: Column | str) -> Column:
    """TIMESTAMP_NTZ from the line's first 23 characters, or null when they are not a valid
    ``yyyy-MM-dd HH:mm:ss.SSS`` time.  Built from its parts, so no time zone is involved."""
    col = F.col(line) if isinstance(line, str) else line

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    seconds = F.substring(col, 18, 6).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(col.rlike(EVENT_TIME_PATTERN), made)


def event_hour(line: Column | str) -> Column:
    """TIMESTAMP_NTZ of the whole hour containing the line's event time, or null."""
    col = F.col(line) if isinstance(line, str) else line

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), F.lit(0),
                                    F.lit(0).cast("decimal(8,6)"))
    return F.when(event_time(col).isNotNull(), made)

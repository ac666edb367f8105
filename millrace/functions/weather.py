"""Fixed-width weather observation lines.

Character positions count from 0 and ends are exclusive.  The reading's sign and four digits sit
at ``[87, 92)`` in tenths of a degree, the quality code at ``[92, 93)``; ``+9999`` marks a missing
reading.  A line is well formed when it has at least 93 characters and the reading is a sign
followed by four ASCII digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WeatherLayout:
    """0-based ``(start, end)`` character ranges of the fields that are read."""

    station: tuple[int, int] = (4, 10)
    wban: tuple[int, int] = (10, 15)
    year: tuple[int, int] = (15, 19)
    month: tuple[int, int] = (19, 21)
    temperature: tuple[int, int] = (87, 92)
    quality: tuple[int, int] = (92, 93)
    missing: int = 9999
    # Quality codes that mark a trustworthy reading.
    valid_quality: tuple[str, ...] = ("0", "1", "4", "5", "9")

    @property
    def min_length(self) -> int:
        return max(self.temperature[1], self.quality[1])


def _cut(line: Column, span: tuple[int, int]) -> Column:
    start, end = span
    return F.substring(line, start + 1, end - start)


def weather_fields(line: Column | str, layout: WeatherLayout = WeatherLayout()) -> dict[str, Column]:
    """Named column expressions for one weather line.

    ``cause`` is null for a valid reading, otherwise the first of ``short``,
    ``bad_temperature``, ``missing`` and ``bad_quality`` that applies.  ``temperature`` is null
    for malformed lines, so the cast never fails.
    """
    col = F.col(line) if isinstance(line, str) else line
    raw_temp = _cut(col, layout.temperature)
    long_enough = F.length(col) >= layout.min_length
    well_formed = long_enough & raw_temp.rlike("^[+-][0-9]{4}$")
    temperature = F.when(well_formed, raw_temp.cast("int"))
    quality = _cut(col, layout.quality)
    is_missing = temperature == F.lit(layout.missing)
    good_quality = quality.isin(*layout.valid_quality)
    cause = (F.when(~long_enough, F.lit("short"))
             .when(~well_formed, F.lit("bad_temperature"))
             .when(is_missing, F.lit("missing"))
             .when(~good_quality, F.lit("bad_quality")))
    return {
        "station": _cut(col, layout.station),
        "wban": _cut(col, layout.wban),
        "year": _cut(col, layout.year),
        "month": _cut(col, layout.month),
        "temperature": temperature,
        "quality": quality,
        "well_formed": well_formed,
        "is_missing": well_formed & is_missing,
        "valid": well_formed & ~is_missing & good_quality,
        "cause": cause,
    }

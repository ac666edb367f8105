"""Fixed-width weather observations: parsing, validation and per-year statistics.

Parsing is a projection in generated code; every statistic is a grouped aggregate whose partial
step runs inside each task (max, min, counts, sums and the quantile sketch all merge), so a year
or station holding a large share of all lines does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.weather import WeatherLayout, weather_fields


def parse_readings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                   layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """All parsed fields of each line, plus ``keep`` columns and the raw line."""
    fields = weather_fields(line_col, layout)
    return lines.select(*keep, F.col(line_col).alias("line"),
                        *[expr.alias(name) for name, expr in fields.items()])


def valid_readings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                   layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """``keep..., station, year, temperature, quality`` for lines with a valid reading."""
    parsed = parse_readings(lines, line_col, keep, layout)
    return parsed.where("valid").select(*keep, "station", "year", "temperature", "quality")


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                   layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """``keep..., line, cause`` for lines without a valid reading; the first cause that applies
    of ``short``, ``bad_temperature``, ``missing``, ``bad_quality``."""
    parsed = parse_readings(lines, line_col, keep, layout)
    return parsed.where(F.col("cause").isNotNull()).select(*keep, "line", "cause")


def max_by_group(readings: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., max_temperature`` over valid readings; groups without one have no row."""
    return readings.groupBy(*keys).agg(F.max("temperature").alias("max_temperature"))


def yearly_summary(lines: DataFrame, line_col: str = "line",
                   layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """Per year with a well-formed line: line counts by outcome and the valid readings' range
    and mean (null when a year has no valid reading)."""
    parsed = parse_readings(lines, line_col, (), layout).where("well_formed")
    valid_t = F.when(F.col("valid"), F.col("temperature"))
    return (parsed.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("valid")).alias("n_valid"),
                 F.count_if(F.col("is_missing")).alias("n_missing"),
                 F.count_if(~F.col("is_missing") & ~F.col("valid")).alias("n_bad_quality"),
                 F.min(valid_t).alias("min_temperature"),
                 F.max(valid_t).alias("max_temperature"),
                 F.avg(valid_t).alias("mean_temperature")))


def yearly_quantiles(readings: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """``year, p10, p50, p90``: approximate percentiles of valid readings per year.

    Each task keeps a Greenwald-Khanna sketch; the rank error is at most ``n / accuracy``, and
    every answer is one of the year's readings.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (readings.groupBy("year").agg(q.alias("q"))
            .select("year", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def station_coverage(lines: DataFrame, line_col: str = "line",
                     layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """Per station (characters 4 to 9, as cut even from a short line): lines, years with a valid
    reading, and lines rejected by each cause, in one grouped aggregate."""
    parsed = parse_readings(lines, line_col, (), layout)

    def with_cause(cause: str):
        return F.count_if(F.col("cause") == F.lit(cause)).alias(f"n_{cause}")

    return (parsed.groupBy("station")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(F.when(F.col("valid"), F.col("year"))).alias("n_valid_years"),
                 with_cause("short"), with_cause("bad_temperature"), with_cause("missing"),
                 with_cause("bad_quality")))


def yearly_against_normal(lines: DataFrame, line_col: str = "line", row_key: tuple[str, ...] = ("source_file", "byte_offset"),
                          layout: WeatherLayout = WeatherLayout()) -> DataFrame:
    """``year, n_readings, mean_temperature, normal_temperature``: each year's mean beside the mean of what the same
    stations give in the same months over all years, so that new stations don't look like a trend.

    Rows equal in ``row_key`` count once.  Readings are added up per station, year and month first; everything after
    works on those sums.
    """
    readings = (parse_readings(lines, line_col, row_key, layout).where("valid").dropDuplicates(list(row_key))
                .groupBy("station", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")))
    normals = readings.groupBy("station", "month").agg((F.sum("total") / F.sum("n")).alias("normal"))
    return (readings.join(normals, ["station", "month"]).groupBy("year")
            .agg(F.sum("n").alias("n_readings"), (F.sum("total") / F.sum("n")).alias("mean_temperature"),
                 (F.sum(F.col("n") * F.col("normal")) / F.sum("n")).alias("normal_temperature")))

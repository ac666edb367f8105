"""Weather queries over ``weather_records``, and the max-temperature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import readings as ops
from millrace.sinks.guards import refuse_overlaps
from millrace.sinks.text import write_kv_text
from millrace.sources.files import read_text_lines, scan_with_positions, with_line_numbers
from millrace.sources.tables import read_table

_KEEP = ("source_file", "byte_offset")


def _records(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_records").select(*cols)


def max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's highest valid reading, in tenths of a degree."""
    readings = ops.valid_readings(_records(spark, tables_dir, "line"))
    return ops.max_by_group(readings, ["year"])


def station_year_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's highest valid reading per year."""
    readings = ops.valid_readings(_records(spark, tables_dir, "line"))
    return ops.max_by_group(readings, ["station", "year"])


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table of valid readings, one row per input row with one."""
    return ops.valid_readings(_records(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)


def rejected_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that give no valid reading, with the first cause that applies."""
    return ops.rejected_lines(_records(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)


def yearly_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: usable lines, rejections by cause, and the range and mean of valid readings."""
    return ops.yearly_summary(_records(spark, tables_dir, "line"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each year's valid readings."""
    readings = ops.valid_readings(_records(spark, tables_dir, "line"))
    return ops.yearly_quantiles(readings)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: lines, years with a valid reading, and rejected lines by cause."""
    return ops.station_coverage(_records(spark, tables_dir, "line"))


def yearly_temperature_vs_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's mean temperature beside what its stations and months normally give."""
    return ops.yearly_against_normal(_records(spark, tables_dir, *_KEEP, "line"))


def max_temperature_job(spark: SparkSession, inputs: str | list[str], output: str,
                        quarantine: str, mode: str = "errorifexists") -> None:
    """The max-temperature job over text folders.

    Writes ``year<TAB>max_temperature`` lines ascending by year to ``output``, and every line
    that gives no reading because it is malformed, with its file, line number and cause, to
    ``quarantine`` (Parquet) instead of dropping it silently.  An input given twice is quarantined once.
    """
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    refuse_overlaps([output, quarantine], paths)
    numbered = with_line_numbers(scan_with_positions(spark.read.text(sorted(set(paths)))))
    (ops.parse_readings(numbered, keep=("file_path", "line_no")).where(~F.col("well_formed"))
        .select("file_path", "line_no", "line", "cause").write.mode(mode).parquet(quarantine))
    parsed = ops.parse_readings(read_text_lines(spark, paths), keep=("file_path",))
    result = ops.max_by_group(parsed.where("valid"), ["year"])
    write_kv_text(result, "year", "max_temperature", output, mode=mode, inputs=paths)


_PARSED_SQL = """
WITH p AS (
  SELECT source_file, byte_offset, line,
         length(line) >= 93 AS long_enough,
         substr(line, 88, 5) AS raw_t,
         substr(line, 93, 1) AS quality,
         substr(line, 5, 6) AS station,
         substr(line, 16, 4) AS year
  FROM weather_records),
q AS (SELECT *, long_enough AND regexp_full_match(raw_t, '[+-][0-9]{4}') AS well_formed FROM p),
r AS (SELECT *, CASE WHEN well_formed THEN CAST(raw_t AS INTEGER) END AS temperature FROM q),
parsed AS (
  SELECT *, well_formed AND temperature = 9999 AS is_missing,
         well_formed AND temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') AS valid
  FROM r)
"""

MAX_TEMPERATURE_SQL = _PARSED_SQL + """
SELECT year, max(temperature) AS max_temperature FROM parsed WHERE valid GROUP BY year
"""

STATION_YEAR_MAX_SQL = _PARSED_SQL + """
SELECT station, year, max(temperature) AS max_temperature
FROM parsed WHERE valid GROUP BY station, year
"""

VALID_READINGS_SQL = _PARSED_SQL + """
SELECT source_file, byte_offset, station, year, temperature, quality FROM parsed WHERE valid
"""

REJECTED_WEATHER_LINES_SQL = _PARSED_SQL + """
SELECT source_file, byte_offset, line,
       CASE WHEN NOT long_enough THEN 'short'
            WHEN NOT well_formed THEN 'bad_temperature'
            WHEN is_missing THEN 'missing'
            ELSE 'bad_quality' END AS cause
FROM parsed WHERE NOT valid
"""

YEARLY_READING_SUMMARY_SQL = _PARSED_SQL + """
SELECT year,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE is_missing) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE NOT is_missing AND NOT valid) AS BIGINT) AS n_bad_quality,
       min(temperature) FILTER (WHERE valid) AS min_temperature,
       max(temperature) FILTER (WHERE valid) AS max_temperature,
       avg(temperature) FILTER (WHERE valid) AS mean_temperature
FROM parsed WHERE well_formed GROUP BY year
"""

STATION_COVERAGE_SQL = _PARSED_SQL + """,
caused AS (
  SELECT *, CASE WHEN NOT long_enough THEN 'short'
                 WHEN NOT well_formed THEN 'bad_temperature'
                 WHEN is_missing THEN 'missing'
                 WHEN NOT valid THEN 'bad_quality' END AS cause
  FROM parsed)
SELECT station, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT CASE WHEN valid THEN year END) AS BIGINT) AS n_valid_years,
       CAST(count(*) FILTER (WHERE cause = 'short') AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE cause = 'bad_temperature') AS BIGINT) AS n_bad_temperature,
       CAST(count(*) FILTER (WHERE cause = 'missing') AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE cause = 'bad_quality') AS BIGINT) AS n_bad_quality
FROM caused GROUP BY station
"""

YEARLY_TEMPERATURE_VS_NORMAL_SQL = _PARSED_SQL + """,
once AS (SELECT DISTINCT source_file, byte_offset, station, year, substr(line, 20, 2) AS month, temperature
         FROM parsed WHERE valid),
beside AS (SELECT *, avg(temperature) OVER (PARTITION BY station, month) AS normal FROM once)
SELECT year, CAST(count(*) AS BIGINT) AS n_readings, avg(temperature) AS mean_temperature,
       avg(normal) AS normal_temperature
FROM beside GROUP BY year
"""

"""Weather lines: the fixed-width rules, causes, and agreement with DuckDB."""

from __future__ import annotations

import os

import pytest

from millrace.operators import readings as ops
from millrace.plans import readings as plans
from tests.oracle import assert_same


def weather_line(year: str, temp: str, quality: str, station: str = "700001", tail: str = "") -> str:
    """A made-up 105-character observation with the given fields."""
    body = "0105" + station + "99999" + year + "0101" + "1200" + "0" * 60
    assert len(body) == 87
    return body + temp + quality + "X" * 12 + tail


def df_of(spark, lines):
    return spark.createDataFrame([(f"f{i % 3}", i, x) for i, x in enumerate(lines)],
                                 "source_file string, byte_offset bigint, line string")


def test_maximum_of_each_year(spark):
    lines = [weather_line("1931", "-0150", "1"), weather_line("1931", "-0027", "5"), weather_line("1931", "+0300", "3"),
             weather_line("1944", "+0256", "0"), weather_line("1944", "+0256", "4"), weather_line("1978", "+0001", "9")]
    got = sorted(tuple(r) for r in ops.max_by_group(ops.valid_readings(df_of(spark, lines)), ["year"]).collect())
    assert got == [("1931", -27), ("1944", 256), ("1978", 1)]


def test_causes_and_sentinels(spark):
    lines = [weather_line("1950", "+9999", "1"), weather_line("1950", "-9999", "1"),
             weather_line("1951", "-0045", "5"), weather_line("1951", "-0050", "4"),
             weather_line("1952", "+0O12", "1"), weather_line("1952", "+  12", "1"),
             weather_line("1953", "+0010", "7"), weather_line("1953", "+0010", "1")[:92], ""]
    df = df_of(spark, lines)
    causes = [r.cause for r in ops.rejected_lines(df, keep=("byte_offset",)).orderBy("byte_offset").collect()]
    assert causes == ["missing", "bad_temperature", "bad_temperature", "bad_quality", "short", "short"]
    got = sorted(tuple(r) for r in ops.max_by_group(ops.valid_readings(df), ["year"]).collect())
    assert got == [("1950", -9999), ("1951", -45)]
    summary = {r.year: r for r in ops.yearly_summary(df).collect()}
    assert summary["1953"].n_valid == 0 and summary["1953"].max_temperature is None
    assert summary["1950"].n_missing == 1 and summary["1953"].n_bad_quality == 1
    assert "1952" not in summary


def test_partition_invariance(spark):
    lines = [weather_line(str(1900 + i % 7), f"+{i % 500:04d}", "1") for i in range(200)]
    one = df_of(spark, lines).coalesce(1)
    many = df_of(spark, lines).repartition(7)
    a = sorted(tuple(r) for r in ops.max_by_group(ops.valid_readings(one), ["year"]).collect())
    b = sorted(tuple(r) for r in ops.max_by_group(ops.valid_readings(many), ["year"]).collect())
    assert a == b


def test_quantiles_within_rank_error(spark, sf_small):
    exact = {}
    for r in plans.valid_readings(spark, sf_small).select("year", "temperature").collect():
        exact.setdefault(r.year, []).append(r.temperature)
    for r in plans.approx_temperature_quantiles(spark, sf_small).collect():
        values = sorted(exact[r.year])
        n = len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= n / 100 + 1


@pytest.mark.parametrize("name", ["max_temperature", "station_year_max", "valid_readings",
                                  "rejected_weather_lines", "yearly_reading_summary", "station_coverage",
                                  "yearly_temperature_vs_normal"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_job_writes_years_in_order_and_quarantines(spark, tmp_dir):
    src = os.path.join(tmp_dir, "wx")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("\n".join([weather_line("1902", "+0010", "1"), weather_line("1901", "-0020", "1"),
                           "short line"]) + "\n")
    out, bad = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "bad")
    plans.max_temperature_job(spark, src, out, bad)
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert text == "1901\t-20\n1902\t10\n"
    assert [(r.line_no, r.cause) for r in spark.read.parquet(bad).collect()] == [(3, "short")]

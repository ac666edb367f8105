"""Whitening against a full decomposition by numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.whitening import leading_components, whiten_vectors


@pytest.mark.parametrize("dimensions", [1, 5, 9, 64, 300])
def test_components_reach_double_precision(dimensions):
    made = np.random.default_rng(dimensions).standard_normal((dimensions, 3 * dimensions)) * np.exp(-np.arange(dimensions) / 30)[:, None]
    matrix = made @ made.T
    values, axes = leading_components(lambda x: matrix @ x, dimensions, 8)
    expected, directions = np.linalg.eigh(matrix)
    count = min(8, dimensions)
    assert values == pytest.approx(expected[::-1][:count], rel=1e-12)
    assert np.abs(np.abs((axes * directions[:, ::-1][:, :count]).sum(axis=0)) - 1).max() < 1e-12


@pytest.mark.parametrize("spectrum", [np.ones(40), np.r_[np.ones(5), np.zeros(35)], np.r_[1, 1, 1, 0.5, 0.5, np.full(30, 0.2)], np.zeros(12)])
def test_equal_and_missing_variances(spectrum):
    values, axes = leading_components(lambda x: spectrum[:, None] * x, len(spectrum), 8)
    assert values == pytest.approx(spectrum[:8], abs=1e-13)
    assert axes.T @ axes == pytest.approx(np.eye(8), abs=1e-12)


def test_vectors_are_whitened(spark):
    made = np.random.default_rng(3)
    whole = np.floor(made.standard_normal((700, 12)) * np.arange(20, 80, 5)).astype(int) + 1_000_000
    whole[5] = whole[6]
    odd = [(900, None), (901, [None] * 12), (902, [7]), (None, whole[0].tolist())]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(whole)), *odd], "vec_id bigint, embedding array<bigint>").withColumn("block", F.lit("x"))
    got = sorted(whiten_vectors(df.repartition(3), components=4).collect(), key=lambda r: (r.vec_id is None, r.vec_id, r.component))
    whole = np.vstack([whole, whole[:1]])
    apart = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(whole))
    expected = apart @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert [r.vec_id for r in got[::4]] == [*range(700), None] and {r.n for r in got} == {701}
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-9)
    assert found.T @ found / 701 == pytest.approx(np.eye(4), abs=1e-9) and got[0].identity_error < 1e-12
    assert [int(r.deviation) for r in got[::4]] == ((701 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert [r.explained for r in got[:4]] == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-9)


def test_nothing_to_whiten(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id bigint, embedding array<bigint>")
    assert whiten_vectors(df).count() == whiten_vectors(df.limit(1)).count() == whiten_vectors(df.limit(0)).count() == 0
    assert whiten_vectors(df.select("vec_id", F.lit(None).cast("array<bigint>").alias("embedding"))).count() == 0


def test_large_entries_have_exact_deviations(spark):
    df = spark.createDataFrame([(1, [3 * 10**11, 0]), (2, [-3 * 10**11, 5])], "vec_id bigint, embedding array<bigint>")
    assert {int(r.deviation) for r in whiten_vectors(df).collect()} == {36 * 10**22 + 25}

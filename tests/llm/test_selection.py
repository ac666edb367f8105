"""Quality scores, rules, source mixing and vector search, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.line_rules import judge_documents
from millrace.llm.quality_ranking import GOOD_SCORE, held_out, score_quality, train_quality
from millrace.llm.source_mix import mix_sources
from millrace.llm.vector_search import CellIndex, Projection, distinct_vectors, nearest_vectors


def prose(seed, n=80):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghij", k=made.randint(2, 9))) for _ in range(n))


def test_quality_is_learnt_from_labels(spark):
    rows = [(i, prose(i) if i % 2 else prose(i).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (500, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    scored = score_quality(docs, train_quality(docs, labels)).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert len(scored) == 202 and all(0 <= r.quality_score <= 1 for r in scored)
    unseen = [r for r in scored if r.held and r.doc_id < 200]
    assert unseen and all((r.quality_score >= GOOD_SCORE) == r.doc_id % 2 for r in unseen)
    unlearnt = score_quality(docs, train_quality(docs.limit(0), labels))
    assert unlearnt.count() == 202 and unlearnt.where(F.abs(F.col("quality_score") - GOOD_SCORE) > 1e-9).isEmpty()


def test_sources_meet_their_targets(spark):
    rows = [(i, prose(i, 20), s) for i, s in enumerate(["a"] * 30 + ["b"] * 300 + ["c"] * 100 + [None] * 50)]
    rows += [(900, None, "a"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("x"))
    mixed = mix_sources(docs, ranges=8).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) == 3
    targets, taken = {r.source: r.target for r in mixed}, Counter()
    for r in mixed:
        taken[r.source] += r.size * r.copies
    # In order a 5, b 2, c 1, empty 5, null 2 of 9600 words; a stops at 3 * 600, null at 3 * 1000.
    assert targets == pytest.approx({"a": 1800, "b": 3200, "c": 1600, "empty": 0, None: 3000}, abs=1e-6)
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)
    again = mix_sources(docs.repartition(5), ranges=8).select("doc_id", "source", "mix.*").collect()
    assert Counter(again) == Counter(mixed)
    assert mix_sources(docs.limit(0)).count() == 0


def test_rules_measure_and_judge(spark):
    banner = "Shop online at our store today and save"
    rows = [(i, f"{banner}\n{prose(i)}", "shop") for i in range(6)] + [(10, f"{banner}\n" * 2 + prose(10, 45), "shop"), (11, f"{banner}\n{prose(10, 45)}", "other")]
    rows += [(20, "a b c a b c d " * 20, "x"), (21, None, None), (22, "# few\n\n# few\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("line", F.lit(0))
    got = {r.doc_id: r for r in judge_documents(docs, line_limit=5).collect()}
    assert {i for i, r in got.items() if r.kept} == {*range(6), 11}
    assert (got[10].n_frequent_words, got[10].base_failed, got[10].n_dup_lines) == (16, False, 1)
    assert [got[i].kept_text for i in (0, 10, 11, 21)] == [prose(0), prose(10, 45), f"{banner}\n{prose(10, 45)}", None]
    assert got[20].n_repeat_words == got[20].n_words == 140 and got[20].base_failed
    assert (got[21].n_words, got[21].word_chars, got[21].base_failed) == (0, 0, True)
    assert (got[22].n_symbols, got[22].n_dup_lines, got[22].word_chars) == (2, 1, 8)
    assert judge_documents(docs.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    made = np.random.default_rng(2)
    centres = made.standard_normal((20, 16))
    vectors = [(centres[i % 20] + 0.2 * made.standard_normal(16)).tolist() for i in range(600)]
    vectors[7] = vectors[100] = vectors[3]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0]), (None, vectors[0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, embedding array<double>").withColumn("score", F.lit(1))
    found = nearest_vectors(df, F.col("vec_id") % 50 == 0, cell_rows=100).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = unit @ unit[q]
        near[q] = -2
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([near[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 60
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r.rank)][:2] == [3, 7]
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_multiples_of_a_vector_are_its_neighbours(spark):
    made = np.random.default_rng(4).standard_normal((60, 16))
    df = spark.createDataFrame([(i + 100 * k, (v * (1 + 2 * k)).tolist()) for i, v in enumerate(made) for k in (0, 1)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id") < 100).collect()
    assert len(found) == 300 and all(r.vec_id != r.query_id for r in found)
    assert all(r.vec_id == r.query_id + 100 for r in found if r.rank == 1)


def test_a_cell_ranks_vectors_by_their_exact_cosines():
    made = np.random.default_rng(6).standard_normal((500, 16))
    # Multiples by powers of two have the same cosine, so their ids decide; squares of the largest ones leave the range of numbers.
    vectors = np.concatenate([made, 2 * made[::-1], 1e200 * made[:5]])
    ids, project = np.random.default_rng(7).permutation(len(vectors)), Projection(16, 8)
    with np.errstate(over="ignore"):
        cell = CellIndex(vectors, ids, project, float("inf"))
        for query, projected in zip(made[:40], project(made[:40]), strict=True):
            exact = (vectors * query).sum(axis=1) / (cell.lengths * np.sqrt((query ** 2).sum()))
            places, scores = cell.nearest(query, projected, 6, -1.0)
            assert places.tolist() == np.lexsort((ids, -exact))[:6].tolist()
            assert scores.tolist() == exact[places].tolist()


def test_a_cell_scores_only_vectors_that_may_be_among_the_nearest():
    made = np.random.default_rng(8).standard_normal((2_000, 16))
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return super().__getitem__(rows)

    project = Projection(16, 8)
    cell = CellIndex(made, np.arange(len(made)), project, float("inf"))
    cell.vectors = made.view(Counted)
    cell.nearest(made[0], project(made[:1])[0], 6, -1.0)
    assert sum(scored) < len(made) / 4


def test_equal_vectors_are_gathered_in_one_shuffle(spark):
    rows = [(i, [1.0, 2.0]) for i in range(9, 0, -1)] + [(10, [0.0, 1.0]), (11, [-0.0, 1.0]), (12, [3.0]), (12, [3.0]), (13, [2.0, 1.0])]
    found = distinct_vectors(spark.createDataFrame(rows, "id bigint, vector array<double>"), 3)
    assert sorted((r.vector, r.ids) for r in found.collect()) == [([0.0, 1.0], [10, 11]), ([1.0, 2.0], [1, 2, 3]), ([2.0, 1.0], [13]), ([3.0], [12, 12])]
    plan = found._jdf.queryExecution().toString().split("== Physical Plan ==")[1].split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(hash") == plan.count("Exchange") == 1

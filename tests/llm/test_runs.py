"""Periodic stretches of words against brute force."""

from __future__ import annotations

import random

import numpy as np

from millrace.llm.periodic_runs import find_periodic_runs, find_runs


def runs_by_brute_force(words, min_length):
    """Tries every period at every place; the smallest period of a stretch comes first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    made = random.Random(1)
    for _ in range(1_500):
        min_length, n_words = made.choice([2, 3, 5, 12]), made.choice([1, 2, 3, 5])
        words = [made.randrange(n_words) for _ in range(made.randint(0, 60))]
        period, start = made.randint(1, 9), made.randint(0, 60)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        assert find_runs(np.array(words, np.int64), min_length) == runs_by_brute_force(words, min_length)


def test_long_texts_of_few_words():
    assert find_runs(np.zeros(50_000, np.int64), 12) == [(0, 50_000, 1)]
    assert find_runs(np.arange(50_000) % 4_000, 12) == [(0, 50_000, 4_000)]


def test_documents_keep_the_first_period(spark):
    chant = "a b c\td " * 4
    rows = [(1, "say " + chant + "e"), (2, None), (3, ""), (4, " \n"), (1, "say " + chant + "e"), (None, "x " * 12), (5, "x " * 11), (6, "a b c d e f"), (7, "a b c d e f")]
    docs = spark.createDataFrame([(i, t, 0, "-") for i, t in rows], "doc_id bigint, text string, runs int, id string")
    for block_words in (200_000, 1):
        got = sorted(find_periodic_runs(docs, block_words=block_words).collect(), key=str)
        assert len(got) == len(rows)
        found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got]
        assert found.count((1, [(1, 12, 3)], "say a b c d e")) == 2
        assert (None, [(0, 12, 1)], "x") in found and (5, [], " ".join("x" * 11)) in found
        assert all((i, [], "") in found for i in (2, 3, 4)) and (6, [], "a b c d e f") in found
    assert find_periodic_runs(docs.limit(0)).count() == 0

"""Language identification against sets of n-grams held in memory, on made-up languages."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.language_id import LENGTHS, UNKNOWN, identify_languages, text_grams, train_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "ru", "sa"], "bb": ["sch", "ein", "ung", "ka", "öz", "ter"], "cc": ["при", "вет", "мо", "ре", "да", "ni"]}


def prose(language, seed, n=40):
    made = random.Random(f"{language}{seed}")
    return " ".join("".join(made.choices(SYLLABLES[language], k=made.randint(1, 4))).capitalize() + made.choice(["", ",", ".\n", " 12"]) for _ in range(n))


def grams(text):
    """The n-grams of a text, word by word."""
    return [word[i:i + n] for w in re.findall(r"[^\W\d_]+", text.lower()) for n in LENGTHS for word in [f"^{w}$"] for i in range(len(word) - n + 1)]


def test_ngrams_are_those_of_the_words():
    texts = ["The cat, the CAT", "", "a", "...", "Über-x2y", "ß" * 9]
    found = [[] for _ in texts]
    for block in (1 << 19, 20):
        found = [[] for _ in texts]
        for hashes, owners in text_grams(texts, block):
            for gram, owner in zip(hashes.tolist(), owners.tolist(), strict=True):
                found[owner].append(gram)
        assert [len(x) for x in found] == [len(grams(t)) for t in texts]
        assert [sorted(Counter(x).values()) for x in found] == [sorted(Counter(grams(t)).values()) for t in texts]


def test_shares_match_sets_of_ngrams(spark):
    rows = [(i, prose(x, i), x) for i in range(40) for x in SYLLABLES]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), n_slots=1 << 14)
    uses = {x: Counter(g for _, text, own in rows if own == x for g in set(grams(text))) for x in SYLLABLES}
    held = {x: {g for g, n in uses[x].items() if n > 1 and n >= 0.2 * max(u[g] for u in uses.values())} for x in SYLLABLES}
    texts = [prose(x, 1_000 + i) for i in range(20) for x in SYLLABLES]
    expected = [[sum(g in held[x] for g in grams(t)) / len(grams(t)) for x in model.languages] for t in texts]
    assert model.shares(texts) == pytest.approx(np.array(expected), abs=0.03)


def test_languages_of_unseen_texts(spark):
    rows = [(i, prose(x, i), x) for i in range(60) for x in SYLLABLES] + [(None, None, "aa"), (1, "ka lo", None), (2, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = [(f"{x}", prose(x, 500 + i, 5)) for i in range(30) for x in SYLLABLES]
    odd = [(UNKNOWN, None), (UNKNOWN, ""), (UNKNOWN, "12 !? \n"), ("cc", "привет")]
    asked = spark.createDataFrame(unseen + odd, "expected string, text string").withColumn("lang_pred", F.lit(1))
    for most in (5_000, 20):
        got = identify_languages(asked, train_languages(docs, most=most)).collect()
        assert len(got) == len(unseen) + len(odd) and all(0 <= r.lang_score <= 1 for r in got)
        assert [r for r in got if r.lang_pred != r.expected] == []


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    for known in (docs, docs.limit(0)):
        assert [(r.lang_pred, r.lang_score) for r in identify_languages(docs, train_languages(known)).collect()] == [(UNKNOWN, 0.0)]
    assert identify_languages(docs.limit(0), train_languages(docs)).count() == 0

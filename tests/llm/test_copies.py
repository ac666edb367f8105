"""Near copies, repeated lines and repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import fuzzy_lines, simhash
from millrace.llm.fuzzy_lines import drop_repeated_lines, likely_pairs_between_groups, signed_lines, similar_pairs, sketched_lines
from millrace.llm.repeated_text import drop_repeated_text
from millrace.llm.suffix_order import suffix_array

TEXT = "doc_id bigint, text string, line string, fingerprint int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], TEXT)


def sentence(seed, n=30):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghij", k=made.randint(2, 9))) for _ in range(n))


def components(values, linked):
    roots = list(range(len(values)))
    links, before = [(i, j) for i, x in enumerate(values) for j, y in enumerate(values) if linked(x, y)], None
    while roots != before:
        before = list(roots)
        for i, j in links:
            roots[i] = roots[j] = min(roots[i], roots[j])
    return roots


def test_fingerprints_link_as_in_brute_force(spark):
    made = np.random.default_rng(3)
    centres = made.integers(0, 1 << 64, 12, np.uint64)
    values = sorted({int(c) ^ sum(1 << int(b) for b in made.integers(0, 64, k)) for c in centres for k in range(7)})
    df = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint bigint")
    for chunk in (1_024, 2):  # crowded keys are split into chunks of two
        links = {(r.u, r.v) for r in simhash.link_fingerprints(df, 3, chunk).collect()}
        signed = [int(np.uint64(v).view(np.int64)) for v in values]
        got = components(signed, lambda x, y: (x, y) in links or (y, x) in links)
        assert got == components(values, lambda x, y: (x ^ y).bit_count() <= 3)


def test_near_copies_keep_one_document(spark):
    text = sentence(1, 400)
    rows = [(5, text), (3, text + " more"), (9, sentence(2)), (7, None), (8, " "), (3, text + " more"), (None, sentence(4))]
    got = {(r.doc_id, r.component_id) for r in simhash.group_near_copies(table(spark, rows)).collect()}
    assert got == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, None)}
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_copies(table(spark, rows)).collect()) == [0, 3, 7, 9]
    assert simhash.drop_near_copies(table(spark, rows).limit(0)).count() == 0


def test_different_texts_stay_without_ids_of_their_own(spark):
    rows = [(i, sentence(k, 50)) for k, i in enumerate([None, None, 4, 4])]
    got = simhash.drop_near_copies(table(spark, [*rows, *rows, (6, rows[0][1])])).collect()
    assert {(r.doc_id, r.text) for r in got} == {(6, rows[0][1]), *rows[1:]} and len(got) == 4


def test_first_of_similar_lines_stays(spark):
    line, other = sentence(1), sentence(2)
    near = line.replace(line.split()[7], "zzz", 1)
    rows = [(1, f"{line}\n\n{other}"), (2, f"{near}\nnew"), (3, f"  {other.upper()}\nnew\nlast"), (4, None), (5, ""), (6, "last")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (f"{line}\n\n{other}", None), 2: ("new", [0]), 3: ("last", [0, 1]), 4: (None, None), 5: ("", None), 6: ("", [0])}
    assert drop_repeated_lines(table(spark, rows).limit(0)).count() == 0


def test_many_variants_of_a_line_are_one_group(spark):
    words = sentence(3, 40).split()
    rows = [(0, " ".join(words))] + [(k + 1, " ".join([*words[:k], "changed", *words[k + 1:]])) for k in range(40)]
    assert [r.doc_id for r in drop_repeated_lines(table(spark, rows)).where("text != ''").collect()] == [0]


def test_long_words_are_compared_to_their_end(spark):
    links = [f"see https://example.com/{sentence(k, 6).replace(' ', '/')}" for k in range(6)]  # made-up addresses
    near = links[0][:-1] + "z"
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, list(enumerate([*links, near])))).collect()}
    assert got == {**dict(enumerate(links)), 6: ""}


def test_short_similar_lines_share_a_band(spark):
    made, texts = random.Random(8), []
    for _ in range(1_500):  # 18 shingles, and the same with 4 more: similarity 0.82
        text = "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=22))
        texts += [text, text + "".join(made.choices("0123456789", k=4))]
    lines = spark.createDataFrame(list(enumerate(texts)), "line bigint, text string")
    bands = {r.line: set(enumerate(r.bands)) for r in signed_lines(lines).collect()}
    assert sum(bool(bands[k] & bands[k + 1]) for k in range(0, 3_000, 2)) >= 0.99 * 1_500


def test_lines_match_brute_force(spark):
    made, lines = random.Random(21), []
    for k in range(120):  # each with a few variants, from equal to clearly different; every tenth is very long
        words = sentence(100 + k, 500 if k % 10 == 0 else made.randint(4, 25)).split()
        for n_changed in (0, 1, 1, 2, len(words) // 3):
            changed = list(words)
            for at in made.sample(range(len(words)), min(n_changed, len(words))):
                changed[at] = "".join(made.choices("klmnopqrst", k=4))
            lines.append(" ".join(changed))
    made.shuffle(lines)
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    roots = components(range(len(lines)), lambda i, j: i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    kept = {r.doc_id for r in drop_repeated_lines(table(spark, enumerate(lines))).where("text != ''").collect()}
    first = {i for i, root in enumerate(roots) if i == root}
    assert first <= kept and len(kept - first) <= 0.01 * len(lines)


def test_sketches_leave_few_pairs_of_a_family_and_lose_no_similar_one(spark):
    made, base = random.Random(5), sentence(11, 50).split()
    texts = []
    for k in range(60):  # variants of one line: those with few changes are similar, most others are about 0.6 alike
        words = list(base)
        for at in made.sample(range(50), 2 if k % 6 == 0 else 9):
            words[at] = "".join(made.choices("klmnopqrst", k=5))
        texts.append(" ".join(words))
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in texts]
    similar = {(i, j) for j in range(60) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    lines = spark.createDataFrame(list(enumerate(texts)), "line bigint, text string")
    apart = lines.selectExpr("1L band", "line", "60L crowd", "line root")
    for part_rows in (2_000, 7):
        likely = {(r.u, r.v) for r in likely_pairs_between_groups(apart, sketched_lines(lines), 0.8, part_rows).collect()}
        assert similar <= likely and len(likely) <= len(similar) + 60


def test_few_pairs_of_a_large_family_are_compared(spark, monkeypatch):
    made, base, rows = random.Random(6), sentence(12, 50).split(), []
    for k in range(800):  # variants of one line, most of them similar to some others but not to all
        words = list(base)
        for at in made.sample(range(50), made.choice((2, 3, 4, 5))):
            words[at] = "".join(made.choices("klmnopqrst", k=5))
        rows.append((k, " ".join(words)))
    compared = []

    def counted(pairs, lines, similarity):
        compared.append(pairs.count())
        return similar_pairs(pairs, lines, similarity)

    monkeypatch.setattr(fuzzy_lines, "similar_pairs", counted)
    drop_repeated_lines(table(spark, rows))
    assert sum(compared) <= 4 * len(rows)


def test_lines_are_compared_by_sql_functions_only(spark, capsys):
    lines = spark.createDataFrame([(1, sentence(1)), (2, sentence(1) + "s")], "line bigint, text string")
    pairs = spark.createDataFrame([(1, 2)], "u bigint, v bigint")
    assert similar_pairs(pairs, lines, 0.8).count() == 1
    signed_lines(lines).explain()
    similar_pairs(pairs, lines, 0.8).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not any(name in plans for name in ("Python", "Pandas", "Arrow"))


def test_lines_of_few_different_words_match_at_any_length(spark):
    rows = [(k, " ".join([sentence(9, 3)] * n)) for k, n in enumerate((30, 4, 200))] + [(3, "-" * 40), (4, "-" * 900)]
    assert [r.doc_id for r in drop_repeated_lines(table(spark, rows)).where("text != ''").orderBy("doc_id").collect()] == [0, 3]


def test_suffix_order():
    made = np.random.default_rng(1)
    for n in (1, 2, 40, 700):
        for text in (made.integers(1, 3, n), np.tile(made.integers(1, 3, 3), n)[:n]):
            own = [*text.tolist(), 0]
            assert suffix_array(np.array(own, np.int32), len(own)).tolist() == sorted(range(len(own)), key=lambda i: own[i:])


def test_repeated_passages_match_brute_force(spark):
    a, b = sentence(5, 60), sentence(6, 60)
    texts = [a, b + a[40:200] + b, "é" + a[100:], None, "", "ab " * 200, "short", "short", sentence(7)]
    raw = [(t or "").encode() for t in texts]
    want = []
    for i, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            own = text[k:k + 100]
            if any(t.startswith(own, p) for j, t in enumerate(raw) for p in range(len(t) - 99) if (i, k) != (j, p)):
                gone[k:k + 100] = True
        want.append((i, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    docs = table(spark, list(enumerate(texts)))
    got = drop_repeated_text(docs, length=100).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == want
    assert want[1][2] and want[5][2] == 600
    assert drop_repeated_text(docs.where(F.lit(False))).count() == 0

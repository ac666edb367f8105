"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n=60):
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghij", k=made.randint(2, 9))) for _ in range(n))


@pytest.fixture()
def tables(spark, tmp_dir, request):
    """Writes documents and labels: good prose, shouted junk, copies, and rows of nulls."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, prose(i) if i % 4 else prose(i).upper().replace(" ", "!! "), "en", f"s{i % 3}", 400) for i in range(60)]
    rows += [(100, prose(1), "en", "s1", 400), (100, prose(1), "en", "s1", 400), (101, "", None, None, 0), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(60)] + [(None, None, None)], "doc_id bigint, quality int, toxic int")
    if request.param == "empty":
        docs, labels = docs.limit(0), labels.limit(0)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels.write.parquet(f"{tmp_dir}/labels.parquet")
    return tmp_dir


@pytest.mark.parametrize("tables", ["full"], indirect=True)
def test_stages_keep_good_documents_once(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, path = docs.columns, f"{tables}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert name == "encode" or docs.columns == columns
    good = {i for i in range(60) if i % 4}
    assert good <= set(kept["keep good documents"]) and not {i for i in range(60) if not i % 4} & set(kept["keep good documents"])
    assert kept["drop repeated lines"][1] == prose(1) and kept["drop repeated lines"][100] == ""
    assert good <= set(kept["keep one copy"])
    assert all(text in (None, "") or text == prose(i) for i, text in kept["encode"].items())


@pytest.mark.parametrize("tables", ["empty"], indirect=True)
def test_no_documents_give_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() == 0

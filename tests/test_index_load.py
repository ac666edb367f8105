"""Loading a search index without a server: folders and made-up answers stand in for it."""

from __future__ import annotations

import io
import json
import os
import subprocess
import sys
import urllib.error
import urllib.request

import pyarrow as pa
import pytest

from millrace.plans.records import document_export_job
from millrace.sinks import index_writer
from millrace.sinks.documents import export_documents
from millrace.sinks.index_writer import HttpIndex, IndexWriter, send_all


def folder_index(path, refused=""):
    """An index that keeps each document as a file named by its id, or a file of its own if it has none."""
    class FolderIndex:
        def prepare(self):
            os.makedirs(path, exist_ok=True)

        def send(self, actions):
            results = []
            for action, doc in (a.split("\n") for a in actions):
                own_id = json.loads(action)["index"].get("_id", os.urandom(8).hex())
                if refused and refused in doc:
                    results.append((400, "made-up refusal"))
                    continue
                with open(os.path.join(path, own_id), "w") as held:
                    held.write(doc)
                results.append((201, ""))
            return results

        def finish(self):
            open(os.path.join(path, "finished"), "w").close()

    return FolderIndex()


def documents_in(path):
    return sorted(open(os.path.join(path, name)).read() for name in os.listdir(path) if name != "finished")


@pytest.fixture()
def records(tmp_dir):
    source = os.path.join(tmp_dir, "users")
    os.makedirs(source)
    for k in range(3):
        with open(os.path.join(source, f"batch-{k}.txt"), "w") as f:
            f.write(f"1#a#{k}#x\n2#b\n1#a#{k}#x\n#c##\n")  # repeated rows, a malformed line and an empty id
    return source


def test_every_record_is_its_own_document_and_reruns_replace_them(spark, tmp_dir, records):
    target = os.path.join(tmp_dir, "index")
    for _ in range(2):
        kept = document_export_job(spark, records, "users/doc", index=folder_index(target))
        assert sorted((r.source_file, r.line_no, r.line) for r in spark.read.parquet(kept).collect()) == [(f"batch-{k}.txt", 2, "2#b") for k in range(3)]
    same = [json.dumps({"id": "1", "name": "a", "age": str(k), "remark": "x"}, separators=(",", ":")) for k in range(3) for _ in range(2)]
    assert documents_in(target) == sorted([*same, *['{"id":"","name":"c","age":"","remark":""}'] * 3])
    assert os.path.exists(os.path.join(target, "finished"))


def test_latest_record_of_each_id(spark, tmp_dir, records):
    target, bulk = os.path.join(tmp_dir, "index"), os.path.join(tmp_dir, "bulk")
    kept = document_export_job(spark, records, "users", index=folder_index(target), bulk_path=bulk, upsert=True)
    assert kept == bulk + "-malformed" and spark.read.parquet(kept).count() == 3
    assert documents_in(target) == ['{"id":"","name":"c","age":"","remark":""}', '{"id":"1","name":"a","age":"2","remark":"x"}']


def test_a_refused_document_fails_the_job(spark, tmp_dir, records):
    target = os.path.join(tmp_dir, "index")
    with pytest.raises(Exception, match="made-up refusal"):
        document_export_job(spark, records, "users", index=folder_index(target, refused='"age":"1"'))
    assert not os.path.exists(os.path.join(target, "finished"))


def test_documents_need_ids(spark, tmp_dir):
    docs = spark.createDataFrame([("1", "a"), (None, "b")], "id string, name string")
    with pytest.raises(ValueError, match="ids"):
        export_documents(docs, "users", index=folder_index(tmp_dir))
    with pytest.raises(Exception, match="has no id"):
        export_documents(docs, "users", index=folder_index(tmp_dir), id_col="id")


RETRIED_LOAD = """
import os, sys
sys.path[:0] = sys.argv[3:]
from millrace.session import build_session
from tests.test_index_load import folder_index
from millrace.sinks.documents import export_documents

target, scratch = sys.argv[1:3]
spark = build_session("retried-load", master="local[2,3]", extra_conf={"spark.ui.enabled": "false", "spark.checkpoint.dir": scratch})

def stopping_once(inner):
    class Stopping(type(inner)):
        def send(self, actions):
            results = super().send(actions)
            first = os.path.join(scratch, "stopped-" + str(hash(actions[0])))
            if not os.path.exists(first):  # the documents are there, but the task ends before it can say so
                open(first, "w").close()
                os._exit(1)
            return results
    return Stopping()

docs = spark.range(0, 1000, 1, 4).selectExpr("id AS place", "'same' AS name")
export_documents(docs, "users", index=stopping_once(folder_index(target)), place_cols=("place",))
"""


def test_retried_tasks_write_each_document_once(tmp_dir):
    target, scratch = os.path.join(tmp_dir, "index"), os.path.join(tmp_dir, "scratch")
    os.makedirs(scratch)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", RETRIED_LOAD, target, scratch, root], env={**os.environ, "PYTHONHASHSEED": "0", "PYTHONPATH": paths},
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert [name for name in os.listdir(scratch) if name.startswith("stopped-")]
    assert documents_in(target) == ['{"name":"same"}'] * 1000


def test_busy_documents_are_sent_again(monkeypatch):
    monkeypatch.setattr(index_writer.time, "sleep", lambda _: None)
    asked = []

    class Busy:
        def send(self, actions):
            asked.append(list(actions))
            if len(asked) == 1:
                raise OSError("nobody there")
            return [(429 if a == "b" and len(asked) < 4 else 200, "busy") for a in actions]

    send_all(Busy(), ["a", "b", "c"])
    assert asked == [["a", "b", "c"], ["a", "b", "c"], ["b"], ["b"]]
    asked.clear()
    with pytest.raises(RuntimeError, match="left 1 documents"):
        send_all(Busy(), ["b"], tries=3)


def test_requests_and_answers_of_the_bulk_interface(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append((request.get_method(), request.full_url, request.data))
        if request.get_method() == "PUT":
            raise urllib.error.HTTPError(request.full_url, 400, "Bad Request", {}, io.BytesIO(b'{"error":{"type":"resource_already_exists_exception"}}'))
        return io.BytesIO(json.dumps({"items": [{"index": {"status": 201}}, {"index": {"status": 400, "error": {"type": "made-up"}}}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    index = HttpIndex("one:9200", "users/doc")
    index.prepare()
    assert index.send(["a\n1", "b\n2"]) == [(201, "null"), (400, '{"type": "made-up"}')]
    index.finish()
    assert asked == [("PUT", "http://one:9200/users", None), ("POST", "http://one:9200/users/doc/_bulk", b"a\n1\nb\n2\n"), ("POST", "http://one:9200/users/_refresh", None)]


def test_requests_stay_below_their_size():
    sizes = []

    class Counting:
        prepare = finish = lambda self: None

        def send(self, actions):
            sizes.append(sum(map(len, actions)))
            return [(200, "")] * len(actions)

    batch = pa.RecordBatch.from_pydict({"value": ["x" * n for n in (40, 50, 30, 200, 10)]})
    assert IndexWriter(Counting(), 100).write(iter([batch, batch])).documents == 10
    assert sizes == [90, 30, 200, 100, 30, 200, 10]

"""Writing documents to a search index through Spark's data source interface.

Every task sends its rows in bulk requests and reports how many it sent.  Each document has an id of its own, so a task that
runs again, or a second copy of it, replaces what the first one sent.  A document that the index refuses fails the task
and, once its retries are used up, the job.
"""

from __future__ import annotations

import json
import random
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

#: Statuses of a single document or a whole request that may pass when it is sent again.
BUSY = (429, 502, 503, 504)


class Index(Protocol):
    """Where documents go.  Tasks get copies, so it must be possible to pickle it."""

    def prepare(self) -> None:
        """Called once before the load: create the index if it doesn't exist."""

    def send(self, actions: list[str]) -> list[tuple[int, str]]:
        """Send bulk actions, each with its document, and return a status and a reason for each; raises OSError if nobody answers."""

    def finish(self) -> None:
        """Called once after all tasks have succeeded: make the documents visible."""


class HttpIndex:
    """An index behind the bulk interface of Elasticsearch or OpenSearch.

    ``nodes`` are addresses such as ``host:9200``, separated by commas, each with ``http://`` or ``https://`` in front if
    needed; ``resource`` is ``index`` or, for old servers, ``index/type``.
    """

    def __init__(self, nodes: str, resource: str, timeout: float = 60):
        self.nodes = [node if "://" in node else f"http://{node}" for node in (x.strip().rstrip("/") for x in nodes.split(",")) if node]
        self.resource, self.timeout = resource.strip("/"), timeout

    def request(self, method: str, path: str, body: bytes | None = None) -> dict:
        """Ask any of the nodes."""
        asked = urllib.request.Request(f"{random.choice(self.nodes)}/{path}", body, {"Content-Type": "application/x-ndjson"}, method=method)
        with urllib.request.urlopen(asked, timeout=self.timeout) as answer:
            return json.load(answer)

    def prepare(self) -> None:
        try:
            self.request("PUT", self.resource.split("/")[0])
        except urllib.error.HTTPError as refused:
            if refused.code != 400 or b"already_exists" not in refused.read():
                raise

    def send(self, actions: list[str]) -> list[tuple[int, str]]:
        try:
            answer = self.request("POST", f"{self.resource}/_bulk", "\n".join([*actions, ""]).encode())
        except urllib.error.HTTPError as refused:
            return [(refused.code, refused.reason)] * len(actions)
        return [(done["status"], json.dumps(done.get("error"))) for item in answer["items"] for done in item.values()]

    def finish(self) -> None:
        self.request("POST", f"{self.resource.split('/')[0]}/_refresh")


def send_all(index: Index, actions: list[str], tries: int = 6, pause: float = 1.0) -> None:
    """Send ``actions``, and those again that find the index busy, with growing pauses; raises if any is refused or left over."""
    for attempt in range(tries):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1) * random.uniform(0.5, 1))
        try:
            results = index.send(actions)
        except OSError as unanswered:
            results = [(503, str(unanswered))] * len(actions)
        refused = [reason for status, reason in results if status >= 300 and status not in BUSY]
        if refused:
            raise RuntimeError(f"the index refused {len(refused)} documents, the first because of: {refused[0]}")
        actions = [action for action, (status, _) in zip(actions, results, strict=True) if status in BUSY]
        if not actions:
            return
    raise RuntimeError(f"the index left {len(actions)} documents unanswered after {tries} tries: {results[-1][1]}")


@dataclass
class Sent(WriterCommitMessage):
    """What a task reports when it has sent all its rows."""

    documents: int


class IndexWriter(DataSourceArrowWriter):
    """Sends rows of one column, a bulk action with its document, in requests of at most ``most_bytes`` or one document."""

    def __init__(self, index: Index, most_bytes: int):
        self.index, self.most_bytes = index, most_bytes
        index.prepare()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        held, size, sent = [], 0, 0
        for batch in iterator:
            for action in batch.column(0).to_pylist():
                n_bytes = len(action.encode())
                if held and size + n_bytes > self.most_bytes:
                    send_all(self.index, held)
                    held, size = [], 0
                held.append(action)
                size, sent = size + n_bytes, sent + 1
        if held:
            send_all(self.index, held)
        return Sent(sent)

    def commit(self, messages: list[Sent | None]) -> None:
        self.index.finish()

    def abort(self, messages: list[Sent | None]) -> None:
        """Documents that were sent stay: a load that runs again replaces them, whereas others may already rely on them."""


def load_index(actions: DataFrame, index: Index, most_bytes: int = 5_000_000) -> None:
    """Send all rows of ``actions``, as ``render_bulk_actions`` makes them, to ``index``; returns once all are there.

    Raises when any task fails for good.  What was sent until then stays in the index.
    """
    class IndexSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source

        def writer(self, schema, overwrite: bool) -> IndexWriter:
            return IndexWriter(index, most_bytes)

    source = f"index_load_{uuid.uuid4().hex}"
    actions.sparkSession.dataSource.register(IndexSource)
    actions.write.format(source).mode("append").save()

"""Loading documents into a search index.

Two targets are supported:

- a live index, to which tasks send bulk requests;
- bulk-API files: newline-delimited JSON, each document preceded by its ``index`` action, ready
  for the ``_bulk`` endpoint.  Each action and its document are one row, so they always land in
  the same file.

Documents are known by ``id_col``, or by the place that ``place_cols`` give their row in the input.
Either makes a load repeatable: a rerun or a restarted task replaces documents.  Files may do
without; every load of them then adds new documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sinks.index_writer import HttpIndex, Index, load_index


def _doc_json(docs: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    cols = [c for c in docs.columns if c not in exclude]
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def speculation_enabled(spark) -> bool:
    """Whether the application runs speculative task copies (a fixed, start-up setting)."""
    return spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true"


def render_bulk_actions(docs: DataFrame, index: str, id_col: str | None = None, place_cols: tuple[str, ...] = ()) -> DataFrame:
    """One ``value`` row per document: the action line, a line feed, then the document.

    The document's id is ``id_col``, or a digest of ``place_cols``, which aren't part of the document.  No index takes an
    empty id, so that becomes ``#``.
    """
    action = {"_index": F.lit(index)}
    if id_col:
        own = F.col(id_col).cast("string")
        action["_id"] = F.when(own == "", "#").otherwise(own)
    elif place_cols:
        action["_id"] = F.sha2(F.to_json(F.struct(*place_cols), {"ignoreNullFields": "false"}), 256)
    action_json = F.to_json(F.struct(F.struct(*[v.alias(k) for k, v in action.items()]).alias("index")))
    return docs.select(F.concat(action_json, F.lit("\n"), _doc_json(docs, place_cols)).alias("value"))


def export_documents(docs: DataFrame, resource: str, nodes: str | None = None,
                     bulk_path: str | None = None, id_col: str | None = None,
                     mode: str = "errorifexists", place_cols: tuple[str, ...] = (), index: Index | None = None) -> None:
    """Load ``docs`` into ``resource`` (``index`` or ``index/type``).

    With ``nodes`` the rows go to a live index, which is created if absent, and the job fails when
    any document is refused; another kind of ``index`` may be given instead.  Its documents need
    ``id_col`` or ``place_cols``, since a task that runs again would load them twice.  Speculative
    task copies would send everything twice for nothing, so the load is refused while
    ``spark.speculation`` is on.  With ``bulk_path`` the bulk-API files are written there instead.
    """
    if nodes and not index:
        index = HttpIndex(nodes, resource)
    if not index and not bulk_path:
        raise ValueError("give index nodes, a bulk file path, or both")
    if index and id_col:
        docs = docs.withColumn(id_col, F.coalesce(id_col, F.raise_error(F.lit(f"a document has no {id_col}"))))
    actions = render_bulk_actions(docs, resource.split("/")[0], id_col, place_cols)
    if index:
        if speculation_enabled(docs.sparkSession):
            raise RuntimeError("turn off spark.speculation: speculative copies load documents twice")
        if not id_col and not place_cols:
            raise ValueError("a live index needs document ids: give id_col or place_cols")
        load_index(actions, index)
    if bulk_path:
        actions.write.mode(mode).text(bulk_path)

"""Writers: key/value text results, bulk index documents and landed tables."""

from millrace.sinks.documents import export_documents, render_bulk_actions
from millrace.sinks.text import format_set, write_kv_text

__all__ = ["export_documents", "format_set", "render_bulk_actions", "write_kv_text"]

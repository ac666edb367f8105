"""Decoding raw bytes in legacy charsets such as GBK."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.session import enable_legacy_charsets


def decode_text(spark: SparkSession, raw: Column | str, charset: str = "GBK") -> Column:
    """STRING decoded from BINARY ``raw``; undecodable byte sequences become U+FFFD.

    Enables the session's legacy charset switches, which ``decode`` needs for GBK.
    """
    enable_legacy_charsets(spark)
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.decode(col, charset)

"""Whitespace tokenising.

A token is a maximal run of characters other than space, tab, line feed, carriage return and
form feed.  Every other character, including vertical tab, no-break space and the ideographic
space, stays inside its token; case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = " \t\n\r\f"

# Java regular expression for one or more separators (``\s`` would also match vertical tab).
SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"


def tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``line``, in order; empty for a blank line.

    ``split`` leaves an empty string where the line starts or ends with separators, and
    ``array_remove`` drops it; both run in generated code.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(col, SEPARATOR_RUN, -1), F.lit(""))

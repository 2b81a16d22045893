"""Text cleanup for hand-typed identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (spaces, tabs, line breaks, no-break spaces...).
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space and case are kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")

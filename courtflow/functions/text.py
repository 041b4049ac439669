"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII space and controls
# \t\n\v\f\r, the separators \x1c-\x1f, NEL (\x85) and every Unicode separator.
SPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip(col: Column) -> Column:
    """Trim white space at both ends; null becomes the empty string."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), _EDGE_SPACE, "")

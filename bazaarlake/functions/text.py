"""Text clean-up used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode space separators (ordinary and no-break spaces).
# Tabs and newlines are not space separators and stay, and so do spaces before a final newline.
EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def trim_spaces_or_null(value: Column) -> Column:
    """Strip edge space separators; an empty result becomes NULL."""
    trimmed = F.regexp_replace(value, EDGE_SPACES, "")
    return F.when(trimmed != "", trimmed)

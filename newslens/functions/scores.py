"""Reading stored scores back as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_score(c) -> Column:
    """A stored score as a double: outer white space trimmed, decimal text only.

    ``NaN``, ``n/a``, empty and null are not scores and give null; a widened
    float such as ``0.44040000438690186`` keeps its exact value."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(F.regexp_like(trimmed, F.lit(DECIMAL_NUMBER)), trimmed.try_cast("double"))

"""Text normalisation and tokenising, as column expressions.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return, which is exactly Java's ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"\s"
# Everything except ASCII letters, ASCII digits and white space.
NON_WORD_CHARS = r"[^A-Za-z0-9\s]"

# Cell texts that a CSV reader with pandas defaults turns into missing values.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c) -> Column:
    """Delete every character other than ASCII letters, digits and white space."""
    return F.regexp_replace(_col(c), NON_WORD_CHARS, "")


def strip_then_lower(c) -> Column:
    """The word-count normalisation: strip symbols, then lower-case."""
    return F.lower(strip_symbols(c))


def lower_then_strip(c) -> Column:
    """The scoring normalisation: lower-case, then strip symbols.

    The order matters for letters whose lower case is ASCII (the Kelvin sign
    becomes ``k``; a dotted capital I becomes ``i``)."""
    return strip_symbols(F.lower(_col(c)))


def words(c) -> Column:
    """Split at white space and discard empty tokens."""
    return F.filter(F.split(_col(c), WS + "+"), lambda t: t != "")


def scoring_tokens(c) -> Column:
    """Split at white space and keep tokens of two or more characters."""
    return F.filter(F.split(_col(c), WS + "+"), lambda t: F.length(t) >= 2)


def tokenize_keep_empty(c) -> Column:
    """Split at each single white-space character after trimming the tail.

    Leading and inner empty tokens stay (``'a  b'`` gives a, '', b); a
    non-empty text of only white space gives an empty list, the empty text a
    list of one empty token, and null stays null.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, WS + r"+\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WS)))


def remove_stop_words(tokens, stop_words: list[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay.

    The list becomes a hashed set literal (``InSet``), so each token costs one
    lookup whatever the list length."""
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def is_blank(c) -> Column:
    """Null, empty, or only white space."""
    c = _col(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*\z"))


def collection_key(c) -> Column:
    """A source collection's name: outer white space trimmed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))


def null_token_to_null(c) -> Column:
    """Turn a cell equal, as a whole and case-sensitively, to a null token into null."""
    c = _col(c)
    return F.when(c.isin(list(NULL_TOKENS)), F.lit(None)).otherwise(c)


def utc_hour(ts) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def count_words(c) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(words(c))

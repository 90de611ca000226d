"""Decoding article records from JSON text (landed lines and topic messages).

A text is a record when it is one JSON object. Writers of this feed emit
missing cells as a bare ``NaN`` token, which is not JSON; it reads here as
null. Missing keys give null, extra keys are ignored, and any other text is
flagged corrupt with all fields null.

One ``from_json`` into ``map<string,string>`` parses each text once, in the
JVM: a malformed text gives a null map, and the map also tells a present
key holding null apart from an absent key. Spark's parser renders a bare
``NaN`` as the five characters ``"NaN"``; the same text also comes from a
JSON string with escaped quotes, so in a text that has any the field is
re-read as a double to tell the two apart. A bare infinity makes a text corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output column name -> JSON key of the article record.
RECORD_KEYS = (
    ("row_index", "Unnamed: 0"),
    ("id", "ID"),
    ("content", "Content"),
    ("summary", "Summary"),
    ("dataset", "Dataset"),
)
RECORD_COLUMNS = tuple(name for name, _ in RECORD_KEYS)
PAYLOAD_COLUMNS = ("content", "summary", "dataset")

_BARE_NAN_TEXT = '"NaN"'
# What the parser reads as bare infinities; they are no JSON either, and no writer of this feed emits them.
_INFINITIES = ("Infinity", "INF")


def json_object(text: Column) -> Column:
    """Parse a text into a key-to-raw-value map; null unless it is one JSON object.

    The text is parsed as the only element of an array, because the parser would
    otherwise stop after a first object and ignore what follows it."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    one = (F.size(listed) == 1) & F.regexp_like(text, F.lit(r"\}\s*\z"))
    return F.when(one & ~_has_bare_infinity(text), F.get(listed, F.lit(0)))


def _has_bare_infinity(text: Column) -> Column:
    """True where a valid text holds an infinity outside of strings, at any depth.

    With a letter more, such a token is no longer valid; inside a string the letter does no harm."""
    marked, found = text, F.lit(False)
    for word in _INFINITIES:
        marked, found = F.replace(marked, F.lit(word), F.lit(f"{word}_")), found | text.contains(word)
    return found & F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<map<string,string>>",
                               {"allowSingleQuotes": "false"}).isNull()


def _has_escaped_quote(text: Column) -> Column:
    return text.contains('\\"') | text.contains("\\u0022")


def is_bare_nan(text: Column, obj: Column, key: str) -> Column:
    """True where the key's value in the text is the bare token NaN."""
    raw = obj.getItem(key)
    as_double = F.from_json(text, f"struct<`{key}`: double>").getField(key)
    return F.coalesce(
        (raw == _BARE_NAN_TEXT) & (~_has_escaped_quote(text) | F.isnan(as_double)),
        F.lit(False))


def record_field(text: Column, obj: Column, key: str, as_long: bool = False) -> Column:
    """The decoded value of one key: null when absent, JSON null or bare NaN."""
    raw = obj.getItem(key)
    value = F.when(is_bare_nan(text, obj, key), F.lit(None)).otherwise(raw)
    if not as_long:
        return value
    # Writers put a column of whole numbers out as 5.0 where one of them is missing.
    number = value.try_cast("decimal(38,10)")
    return F.coalesce(value.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def decode_records(df: DataFrame, text_col: str, keep_object: bool = False) -> DataFrame:
    """Add the five article fields and a ``corrupt`` flag decoded from ``text_col``.

    With ``keep_object`` the parsed map stays as column ``_obj`` for callers
    that inspect key presence.
    """
    text = F.col(text_col)
    # The parsed map comes out of a one-row generator: predicates on the
    # decoded fields cannot be pushed below it, so each text is parsed once,
    # after any redistribution of the input, instead of once per predicate.
    parsed = df.select("*", F.inline(F.array(F.struct(json_object(text).alias("_obj")))))
    obj = F.col("_obj")
    fields = [record_field(text, obj, key, as_long=(name == "row_index")).alias(name)
              for name, key in RECORD_KEYS]
    out = parsed.select("*", *fields, obj.isNull().alias("corrupt"))
    return out if keep_object else out.drop("_obj")


def batch_number(file_name: Column) -> Column:
    """The batch number n of a file named ``news_data_{n}.json``; null otherwise."""
    digits = F.regexp_extract(file_name, r"(?:^|/)news_data_([0-9]+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def message_text(value: Column) -> Column:
    """A message value decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))

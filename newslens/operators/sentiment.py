"""Rule-based compound sentiment against a lexicon table (VADER-style).

Tokens are the normalised text split at white space, tokens under two
characters dropped. A token with a valence starts ``v = valence``; for
``d = 1, 2, 3`` the token ``d`` places earlier, if it is a booster, adds
``sign(v) * boost * s_d`` (``s = 1, 0.95, 0.9``) and, if it negates,
multiplies ``v`` by ``-0.74``. Values before the first ``but`` are halved and
those after it scaled by 1.5. ``S = sum(v)`` and the score is
``S / sqrt(S^2 + 15)`` rounded to four places; text without valence tokens,
null or empty text, scores 0.0.

Plan: the tokens of each row are exploded with their positions and
hash-joined to the broadcast lexicon (size checked). Only lexicon hits and
one carrier row per input row (holding the columns to return) go through a
single shuffle by the row key; a window over the hits finds the modifiers
up to three positions back, and an aggregate sums the values. The input row
is never joined back, so text crosses the network once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import lower_then_strip, scoring_tokens
from newslens.operators.joins import broadcast_if_small

# Method constants of the compound score.
NEGATION_FACTOR = -0.74
DISTANCE_SCALES = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALISATION_ALPHA = 15.0
CONTRAST_WORD = "but"


def normalise_summary(c) -> Column:
    """The scoring normalisation: lower-case, then delete non-word characters."""
    return lower_then_strip(c)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows that can affect a score: valence words, boosters, negators."""
    return (lexicon
            .where(F.col("valence").isNotNull() | F.col("boost").isNotNull() | F.col("negates"))
            .select(F.col("word").alias("_word"), F.col("valence").alias("_valence"),
                    F.col("boost").alias("_boost"),
                    F.coalesce(F.col("negates"), F.lit(False)).alias("_negates")))


def compound(total: Column) -> Column:
    return F.round(total / F.sqrt(total * total + F.lit(NORMALISATION_ALPHA)), 4)


def score_texts(df: DataFrame, key_cols: Sequence[str], texts: Mapping[str, Column],
                lexicon: DataFrame, carry_cols: Sequence[str] = ()) -> DataFrame:
    """Score each normalised text column; one output row per input row.

    ``key_cols`` must identify input rows uniquely. ``texts`` maps each
    output score column to an already-normalised text expression. The result
    holds the keys, ``carry_cols`` and one double score per text.
    """
    keys = list(key_cols)
    names = list(texts)
    carried = [c for c in carry_cols if c not in keys]
    per_text = F.array(*[
        F.struct(F.lit(i).alias("_field"), scoring_tokens(texts[name]).alias("_tokens"))
        for i, name in enumerate(names)])
    carry_struct = F.struct(*[F.col(c) for c in carried]) if carried else F.lit(None)
    by_text = df.select(*keys, carry_struct.alias("_carry"), F.inline(per_text))
    tokens = by_text.select(
        *keys, "_carry", "_field",
        F.array_position("_tokens", CONTRAST_WORD).alias("_but"),
        F.posexplode_outer("_tokens").alias("_pos", "_token"))
    lex = broadcast_if_small(lexicon_entries(lexicon))
    joined = tokens.join(lex, F.col("_token") == F.col("_word"), "left")
    carrier = (F.col("_field") == 0) & (F.col("_pos").isNull() | (F.col("_pos") == 0))
    hits = joined.where(F.col("_word").isNotNull() | carrier).select(
        *keys, "_field", "_pos", "_but", "_valence", "_boost", "_negates",
        F.when(carrier, F.col("_carry")).alias("_carry"),
        carrier.alias("_carrier"))

    # Partitioned by the row key alone, so the sum below reuses this shuffle
    # and its sort order; look-backs are matched on text and position.
    w = Window.partitionBy(*keys).orderBy("_field", "_pos")
    back = [F.lag(F.struct("_field", "_pos", "_boost", "_negates"), k).over(w) for k in (1, 2, 3)]
    with_back = hits.select("*", F.array(*back).alias("_back"))
    # The token d places back, when it is a lexicon entry, is one of the three
    # previous hits; apply d = 1, 2, 3 in turn.
    def at_distance(d):
        found = F.filter("_back", lambda m: (m.getField("_field") == F.col("_field"))
                         & (m.getField("_pos") == F.col("_pos") - d))
        return F.try_element_at(found, F.lit(1))

    modifiers = F.array(*[
        F.struct(F.lit(scale).alias("scale"), at_distance(d).alias("m"))
        for d, scale in zip((1, 2, 3), DISTANCE_SCALES)])

    def apply_modifier(v, step):
        m = step.getField("m")
        boosted = F.when(m.getField("_boost").isNotNull(),
                         v + F.signum(v) * m.getField("_boost") * step.getField("scale")).otherwise(v)
        return F.when(F.coalesce(m.getField("_negates"), F.lit(False)),
                      boosted * F.lit(NEGATION_FACTOR)).otherwise(boosted)

    modified = F.aggregate(modifiers, F.col("_valence"), apply_modifier)
    contrast = (F.when(F.col("_but") == 0, 1.0)
                .when(F.col("_pos") < F.col("_but") - 1, BEFORE_BUT)
                .when(F.col("_pos") > F.col("_but") - 1, AFTER_BUT)
                .otherwise(1.0))
    valued = with_back.select(
        *keys, "_field", "_carry", "_carrier",
        F.when(F.col("_valence").isNotNull(), modified * contrast).alias("_v"))
    sums = [F.coalesce(F.sum(F.when(F.col("_field") == i, F.col("_v"))), F.lit(0.0)).alias(f"_s{i}")
            for i in range(len(names))]
    agg = valued.groupBy(*keys).agg(F.first("_carry", ignorenulls=True).alias("_carry"), *sums)
    out = [F.col(k) for k in keys] + [F.col("_carry").getField(c).alias(c) for c in carried]
    out += [compound(F.col(f"_s{i}")).alias(name) for i, name in enumerate(names)]
    return agg.select(*out)


def score_sentiment(df: DataFrame, key_cols: Sequence[str], text_col: str, lexicon: DataFrame,
                    score_col: str = "sentiment_score", carry_cols: Sequence[str] = ()) -> DataFrame:
    """Normalise ``text_col`` in place and add its compound score."""
    normalised = df.withColumn(text_col, normalise_summary(text_col))
    carried = list(dict.fromkeys([*carry_cols, text_col]))
    return score_texts(normalised, key_cols, {score_col: F.col(text_col)}, lexicon, carried)

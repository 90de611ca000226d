"""Plain-Python statements of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

WS = "[ \t\n\x0b\f\r]"


def parse_record(line):
    """The decoded record of a landed line: 'blank', None (corrupt) or a dict."""
    if line is None or re.fullmatch(WS + "*", line):
        return "blank"
    try:
        obj = json.loads(line, parse_constant=lambda c: float("nan") if c == "NaN" else (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in obj.items()}


def normalise(text):
    return None if text is None else re.sub(r"[^A-Za-z0-9 \t\n\x0b\f\r]", "", text.lower())


def compound(text, lexicon):
    """The compound score of a text under the rule set, rounded half up to four places."""
    norm = normalise(text)
    if norm is None:
        return 0.0
    tokens = [t for t in re.split(WS + "+", norm) if len(t) >= 2]
    but = tokens.index("but") if "but" in tokens else None
    total, hit = 0.0, False
    for i, tok in enumerate(tokens):
        entry = lexicon.get(tok)
        if entry is None or entry[0] is None:
            continue
        hit = True
        v = entry[0]
        for d, scale in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d < 0:
                break
            prev = lexicon.get(tokens[i - d])
            if prev is None:
                continue
            if prev[1] is not None and v != 0:
                v = v + math.copysign(1.0, v) * prev[1] * scale
            if prev[2]:
                v = -0.74 * v
        if but is not None:
            v = v * (0.5 if i < but else 1.5 if i > but else 1.0)
        total += v
    if not hit:
        return 0.0
    x = total / math.sqrt(total * total + 15)
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def lexicon_dict(pdf):
    def clean(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x
    return {r.word: (clean(r.valence), clean(r.boost), bool(r.negates)) for r in pdf.itertuples()}

"""Hard negatives and the intervals of sign codes against brute force, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm.hard_negatives import mine
from newslens.llm.sign_codes import SignCodes, rotated

SCHEMA = "vec_id long, label int, embedding array<long>, row string"


def brute_force(rows, is_anchor, positives, negatives, lowest):
    found = []
    for at, (anchor, label, vector) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, kind) for other, (i, kind, v) in enumerate(rows)
                        if other != at and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(-m, i) for m, i, kind in scored
                    if kind != label and lowest * -minus <= 100 * -m <= 100 * -minus][:negatives]
            found += [(anchor, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [4, 40])
def test_mining_matches_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    # Small numbers give many ties; some ids repeat, some vectors are longer, one label stands alone.
    rows = [(i // 2 * 2 if i < 20 else i, int(rng.integers(0, 3)), rng.integers(-spread, spread, 7 if i % 9 else 9).tolist())
            for i in range(300)] + [(300, 99, [1] * 7)]
    odd = [(1000, 1, None), (1010, 1, [1, None, 2, 3, 4, 5, 6]), (None, 1, [1] * 7), (1020, None, [9] * 7)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    got = mine(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4, lowest=70, shard_rows=64).collect()
    assert sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score)
                  for r in got) == brute_force(rows, lambda i: i % 10 == 0, 3, 4, 70)


def test_an_empty_table_and_one_without_anchors_give_nothing(spark):
    frame = spark.createDataFrame([(1, 0, [1, 2], "x"), (2, 0, [], "x")], SCHEMA)
    assert mine(frame.where("false"), F.lit(True)).count() == 0
    assert mine(frame, F.col("vec_id") == 7).count() == 0


@pytest.mark.parametrize("width", [1, 64, 100])
def test_intervals_hold_the_true_products_and_narrow_with_more_levels(width):
    vectors = np.random.default_rng(width).integers(-300, 300, (500, width))
    vectors[:3] = [[0], [7], [-7]]
    products, widths = vectors[:20] @ vectors.T, []
    for levels in (1, 4):
        codes = SignCodes.of(vectors, levels)
        low, high = np.array([codes.intervals(query) for query in rotated(vectors[:20])]).transpose(1, 0, 2)
        assert (low <= products).all() and (products <= high).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0] or width == 1

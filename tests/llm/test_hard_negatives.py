"""Hard negatives against a plain scan, on vectors made up for the test."""

import math

import numpy as np
import pytest

from glyphdraw.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, cell int"


def brute_force(rows, anchors, positives=5, negatives=10):
    known = [
        (i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in known:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in known if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [(i, -s) for s, i, own in ranked if own != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            yield from ((anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1))


@pytest.mark.parametrize("size", [1, 3000])
def test_negatives_equal_a_plain_scan(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives.in_cells, "__defaults__", (12, 150))
    monkeypatch.setattr(hard_negatives, "LEAF", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 8))
    data = centres[rng.integers(9, size=900)] + rng.normal(size=(900, 8)) * rng.choice([0.05, 0.6, 3], size=(900, 1))
    data[300:500] = data[7]  # many equal rows
    data[20] = 0
    rows = [(i * 3, int(rng.integers(4)), (v * size).tolist(), 1) for i, v in enumerate(data)]
    rows += [(5001, None, [1.0] * 8, 1), (5002, 1, None, 1), (5003, 1, [math.nan] * 8, 1), (5004, 1, [None] * 8, 1), (5005, 77, [0.5] * 8, 1), (5006, 2, [math.inf] * 8, 1)]
    anchors = {r[0] for r in rows if r[0] % 20 == 0 or r[0] > 5000}
    whole = hard_negatives.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = hard_negatives.mine(whole, whole.where("id % 20 = 0 or id > 5000")).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, anchors))


def test_no_rows(spark):
    none = hard_negatives.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert hard_negatives.mine(none, none).count() == 0

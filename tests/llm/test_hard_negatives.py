"""Hard negatives against a plain scan of all rows."""

import math

import numpy as np
import pytest

from stratus.llm.hard_negatives import hard_negatives, packed_products

NAN = float("nan")


@pytest.mark.parametrize("size", [1, 9, 256, 5000, 1 << 20, 1 << 40, 1e300])
@pytest.mark.parametrize("length", [0, 1, 7, 64, 768])
def test_packed_products_are_exact(size, length):
    rng = np.random.default_rng(0)
    a, b = (np.floor(rng.uniform(-size, size, (n, length))) for n in (3, 19))
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b.tolist()] for u in a.tolist()]
    assert packed_products(a, b).tolist() == exact


def _scan(rows, anchors):
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in anchors:
        if anchor not in good:
            continue
        label, own = good[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in good.items() if i != anchor and len(v) == len(own))
        for p, positive in [(-s, i) for s, i, other in scores if other == label][:5]:
            near = [(-s, i) for s, i, other in scores if other != label and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_a_scan(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 12))
    rows = [(i, int(i % 5), [float(np.float32(x)) for x in 0.3 * centres[i % 8] + 0.1 * rng.standard_normal(12)]) for i in range(900)]
    rows += [(1000 + i, i % 3, rows[10][2]) for i in range(40)]  # many ties
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [NAN] * 12), (2030, 1, []), (2040, 1, [1.0, None]), (2050, 2, [1.0, 2.0]), (2060, 3, [0.9, 2.0]), (2070, 2, [1.1, 2.0]), (2080, 1, [1e6] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 as chunk", "'x' as rank")
    table = table.union(table.where("vec_id % 7 = 0"))  # repeated rows count once
    found = hard_negatives(table, table.where("vec_id % 10 = 0")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _scan(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives(table, table.limit(0)).count() == 0

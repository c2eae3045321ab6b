"""Soil breaks against all ways to split the values."""

import itertools

import numpy as np
import pytest

from stratus.operators.soil_breaks import best_groups, soil_breaks


def _spread(values, weights, cuts):
    parts = [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(values)])]
    return sum((weights[p] * (values[p] - np.average(values[p], weights=weights[p])) ** 2).sum() for p in parts)


@pytest.mark.parametrize("top", [20, 1_000_001])
def test_groups_have_the_least_spread(top):
    rng = np.random.default_rng(1)
    for _ in range(80):
        n = int(rng.integers(4, 13))
        values, weights = np.sort(rng.choice(top, n, replace=False)), rng.integers(1, 9, n)
        least = min(_spread(values, weights, cuts) for cuts in itertools.combinations(range(1, n), 3))
        assert _spread(values, weights, best_groups(values, weights, 4)) == pytest.approx(least, abs=1e-6)


def test_breaks_of_stations(spark):
    means = {1: [100.0] * 50 + [100.01, 500.5, 900.0, 901.0, 3000.0], 2: [1.0, 2.0, 3.0], 3: [4.0, 1.0, 3.0, 2.0, 2.0], 4: [None]}
    bursts = spark.createDataFrame([(s, v) for s, values in means.items() for v in values], "station_id long, humidity_soil_raw double")
    found = {r.station_id: tuple(r)[1:] for r in soil_breaks(bursts).collect()}
    assert sorted(found) == [1, 3]
    assert found[3] == (5, 1.5, 2.5, 3.5)
    bursts, one, two, three = found[1]
    assert bursts == 55 and 100.01 < one < 500.5 < two < 900 and 901 < three < 3000

"""Joins on unevenly spread keys."""

from collections import Counter

import pytest

from presswork.operators.joins import join_by_frequency


@pytest.mark.parametrize("different", [900, 2500])
def test_join_by_frequency_equals_a_plain_left_join(spark, different):
    keys = ["hot"] * 5000 + [f"k{i % different}" for i in range(3000)] + [None] * 3 + ["unknown"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int")
    lookup = spark.createDataFrame([(k, None if k == "k7" else k.upper(), c) for k, c in Counter(keys).items()
                                    if k not in (None, "unknown")], "key string, name string, held long")
    got = join_by_frequency(rows, lookup, ["key"], "held")
    assert got.columns == ["key", "n", "name"]
    want = {(k, i, None if k in (None, "unknown", "k7") else k.upper()) for i, k in enumerate(keys)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) and set(found) == want
    assert join_by_frequency(rows, lookup.limit(0), ["key"], "held").count() == len(keys)

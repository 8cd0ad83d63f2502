"""Join helpers equal the plain joins they replace."""

import collections

from teamusage.operators.joins import anti_join_null_safe, left_join_children


def bag(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_left_join_children_equals_left_join(spark):
    parents = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c"), (4, "d"), (4, "d2")], "k bigint, p string")
    # Key 1 owns most children, as a hot key would.
    children = spark.createDataFrame(
        [(1, i) for i in range(50)] + [(2, 100), (3, 200), (None, 300)], "k bigint, c bigint")
    cols = ["k", "p", "c"]
    want = bag(parents.join(children, "k", "left"), cols)
    for small in (True, False):
        assert bag(left_join_children(parents, children, ["k"], parent_small=small), cols) == want


def test_anti_join_null_safe(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v bigint")
    right = spark.createDataFrame([(None,), ("a",)], "k string")
    assert bag(anti_join_null_safe(left, right, ["k"]), ["k", "v"]) == collections.Counter([("b", 3)])

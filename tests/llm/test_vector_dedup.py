import numpy as np

from teamusage.llm.vector_dedup import vector_groups


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for group in range(60):
        base = rng.standard_normal(24)
        for _ in range(rng.integers(1, 7)):
            rows.append(((base + rng.standard_normal(24) * rng.choice([0, 0.15, 0.3])).tolist(), group % 3))
    rows += [(rows[0][0], rows[0][1])] * 3 + [(rows[0][0], None), (None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1),
                                              ([None] * 24, 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1e30] * 24, 2), ([], 1)]
    table = spark.createDataFrame([(i * 2, v, k, "x") for i, (v, k) in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(table.repartition(4)).collect()}
    assert len(got) == len(rows)

    near = {}
    for i, (v, k) in enumerate(rows):
        a = np.array([np.nan if x is None else x for x in v or []], np.float32).astype(float)
        near[i] = [j for j, (w, m) in enumerate(rows) if i != j and k is not None and k == m and w and len(w) == len(a)
                   and None not in w and len(a) and np.isfinite(a).all() and a.any() and np.any(w)
                   and a @ (b := np.array(w, np.float32).astype(float)) >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)]
    root = {i: i for i in near}
    for _ in near:
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in near}
    assert got == {i * 2: (len(near[i]), root[i] * 2, root[i] == i) for i in near}
    assert vector_groups(table.limit(0)).count() == 0

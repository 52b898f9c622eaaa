import numpy as np

from quarry.llm import cover_tree
from quarry.llm.components import connected_components
from quarry.llm.cover_tree import near_vectors


def brute_force(rows, cosine):
    usable = [(i, np.array(v, float), g) for i, v, g in rows
              if v is not None and g is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    low, links = {i: i for i, _, _ in rows}, {i: [] for i, _, _ in rows}
    for i, v, g in usable:
        for j, w, h in usable:
            if i != j and g == h and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].append(j)
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in low}
    return {i: (len(links[i]), low[i], low[i] == i) for i in low}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 40)
    monkeypatch.setattr(cover_tree, "STRIP", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[rng.integers(40)] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.08 * rng.integers(0, 3)).tolist(),
             int(rng.integers(2))) for i in range(400)]
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(90)]
    rows += [(600, None, 1), (601, [0.0] * 8, 1), (602, [float("nan")] * 8, 1), (603, [None, 1.0], 1), (604, rows[0][1], None),
             (605, [float("inf")] * 8, 0), (606, [1.0, 0.0], 1), (607, [2.0, 0.0], 1), (608, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, n_links string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect()}
    assert got == brute_force(rows, 0.98)
    assert near_vectors(df.limit(0)).count() == 0


def test_a_block_travels_once_for_each_strip_that_it_meets(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "STRIP", 100)
    blocks = [(1, 2, f"{i:02}", 10, [1.0, 0.0], 1.0) for i in range(40)]
    trees = spark.createDataFrame(blocks, "label int, size int, block string, vectors long, centre array<double>, radius double")
    sent = cover_tree.meeting_strips(trees, 0.98).groupBy("block").count().collect()
    assert [r["count"] for r in sent] == [4] * 40


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 160)}}

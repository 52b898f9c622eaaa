import numpy as np

from quarry.llm import small_world
from quarry.llm.small_world import nearest_vectors


def exact(rows, query, k=10):
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    own = dict(usable)[query]
    return sorted((float(np.sqrt(((v - own) ** 2).sum())), i) for i, v in usable if i != query and len(v) == len(own))[:k]


def test_recall_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD", 500)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=24).tolist()) for i in range(1500)]
    rows += [(1500 + i, (np.array(rows[0][1]) + rng.normal(size=24) * 0.01).tolist()) for i in range(300)]
    rows += [(3000 + i, rows[100][1]) for i in range(60)]
    rows += [(4000, None), (4100, [0.0] * 24), (4200, [float("nan")] * 24), (4300, [None]), (4400, [1.0, 2.0]), (4500, [1.0, 3.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert set(got) == {i for i, _ in rows if i % 100 == 0} - {4000, 4100, 4200, 4300}
    want = {q: exact(rows, q) for q in got}
    assert got[4400] == [(1.0, 4500)] and [i for _, i in got[100]] == [i for _, i in want[100]]
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in got)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_search_ends_when_the_upper_layer_is_small():
    rng = np.random.default_rng(1)
    for n in (97, 130, 300):
        vectors = rng.normal(size=(n, 8))
        graph = small_world.build_graph(np.arange(n), vectors)
        nodes, away = small_world.search(graph, graph.vectors[:20], 96)
        assert (nodes[:, 0] == np.arange(20)).all() and (np.diff(away[:, :10]) >= 0).all()

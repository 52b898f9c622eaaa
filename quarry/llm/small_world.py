"""Approximate nearest neighbours with one navigable small-world graph per shard.

Rows are dealt into shards of bounded size. A shard's graph has layers: every vector is in the
lowest, a random sixteenth of each layer also in the next. A vector links to near vectors that
are not already better reached through a nearer one, so its few links point in many directions.
Layers are stored as flat neighbour arrays. A search walks down from the top layer, keeps the
best candidates met so far, and visits their neighbours until none is left to visit; all queries
of a block walk at once. The shards' results are merged by distance.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import is_usable, to_matrix
from quarry.session import cut_lineage

#: Rows in a shard and queries in a block, about.
SHARD, QUERIES = 2048, 512


@dataclass
class Graph:
    """``layers`` holds (members, neighbours) from the top; neighbours are rows of indexes into
    ``vectors``, padded with -1. ``copies`` has the smallest ids of the rows with each vector."""

    vectors: np.ndarray
    copies: list[np.ndarray]
    layers: list[tuple[np.ndarray, np.ndarray]]


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def build_graph(ids: np.ndarray, vectors: np.ndarray, links: int = 16, candidates: int = 48, most_copies: int = 11,
                seed: int = 7) -> Graph:
    """Build a shard's graph. Equal vectors are one node with its ``most_copies`` smallest ids."""
    order = np.argsort(ids, kind="stable")
    distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
    by_node = np.argsort(node.ravel(), kind="stable")
    copies = [c[:most_copies] for c in np.split(ids[order][by_node], np.cumsum(np.bincount(node.ravel()))[:-1])]
    rng = np.random.default_rng(seed)
    members, layers = np.arange(len(distinct)), []
    while True:
        layers.append((members, _layer(distinct, members, links * (1 if layers else 2), candidates)))
        upper = members[rng.random(len(members)) < 1 / links]
        if len(upper) < 2:
            return Graph(distinct, copies, layers[::-1])
        members = upper


def _layer(vectors: np.ndarray, members: np.ndarray, links: int, candidates: int) -> np.ndarray:
    """Neighbours of each member among the members, one row for each row of ``vectors``."""
    n, k = len(members), min(candidates, len(members) - 1)
    out = np.full((len(vectors), links), -1, np.int32)
    if k < 1:
        return out
    own = vectors[members]
    away = squared_distances(own, own)
    np.fill_diagonal(away, np.inf)
    near = np.argpartition(away, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), axis=1), 1)
    # A candidate is kept if it is nearer to the vector than to every neighbour kept before it.
    chosen = np.zeros((n, k), bool)
    rows = np.arange(n)
    nearest = np.full((n, k), np.inf)
    for c in range(k):
        keep = away[rows, near[:, c]] < nearest[:, c]
        chosen[:, c] = keep
        between = away[near[:, c][:, None], near]
        nearest = np.where(keep[:, None], np.minimum(nearest, between), nearest)
    a, c = np.nonzero(chosen)
    pairs = np.unique(np.concatenate([np.stack([a, near[a, c]], 1), np.stack([near[a, c], a], 1)]), axis=0)
    pairs = pairs[np.lexsort([away[pairs[:, 0], pairs[:, 1]], pairs[:, 0]])]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    fits = place < links
    out[members[pairs[fits, 0]], place[fits]] = members[pairs[fits, 1]]
    return out


def search(graph: Graph, queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes met for each query, nearest first, and their squared distances.

    Missing entries are -1 at an infinite distance. ``breadth`` is how many candidates a query
    keeps; a graph with no more nodes than that is compared whole.
    """
    n = len(graph.vectors)
    rows = np.arange(len(queries))[:, None]
    if n <= breadth:
        away = squared_distances(queries, graph.vectors)
        best = np.argsort(away, axis=1)
        return best, np.take_along_axis(away, best, 1)
    squares = (graph.vectors ** 2).sum(axis=1)

    def distances(nodes):
        dots = np.einsum("qkd,qd->qk", graph.vectors[nodes], queries)
        return np.where(nodes < 0, np.inf, np.maximum(squares[nodes] - 2 * dots + (queries ** 2).sum(axis=1)[:, None], 0))

    best = np.broadcast_to(graph.layers[0][0][:breadth], (len(queries), min(breadth, len(graph.layers[0][0]))))
    away = distances(best)
    for _, neighbours in graph.layers:
        seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for padding
        seen[:, n] = True
        seen[rows, best] = True
        done = best < 0
        while not done.all():
            at = np.where(done, np.inf, away).argmin(axis=1)[:, None]
            idle = np.take_along_axis(done, at, 1)
            np.put_along_axis(done, at, True, 1)
            new = np.where(idle, -1, neighbours[np.take_along_axis(best, at, 1)[:, 0]])
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            best = np.concatenate([best, new], axis=1)
            away = np.concatenate([away, distances(new)], axis=1)
            done = np.concatenate([done, new < 0], axis=1)
            order = np.argsort(away, axis=1, kind="stable")[:, :breadth]
            best, away, done = (np.take_along_axis(x, order, 1) for x in (best, away, done))
    return best, away


def nearest_vectors(df: DataFrame, queries: DataFrame, k: int = 10, breadth: int = 96, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``, itself left out.

    Columns: ``query_id``, ``rank`` from 1, the id, and ``score``, the Euclidean distance of the
    original vectors; ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers take no part, and only vectors of equal length are compared. Ids are
    unique integers, and a query with an id of ``df`` is that row.
    """
    def usable(rows: DataFrame, per_part: int) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_usable("vector"))
        rows = rows.withColumn("size", F.size("vector"))
        parts = rows.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / per_part).alias("parts"))
        return rows.join(parts, "size").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(pdf.id.to_numpy(), to_matrix(pdf.vector), most_copies=k + 1)
        return pd.DataFrame([(pdf["size"].iloc[0], pdf.part.iloc[0], pdf.parts.iloc[0], pickle.dumps(graph))])

    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(pdf["size"].iloc[0], pickle.dumps((pdf.id.to_numpy(), to_matrix(pdf.vector))))])

    graphs = cut_lineage(usable(df, SHARD).groupBy("size", "part").applyInPandas(
        index, "size int, part long, parts long, graph binary"), "graphs")
    blocks = usable(queries, QUERIES).groupBy("size", "part").applyInPandas(block, "size int, queries binary")
    # Each block of queries visits each shard.
    shards = graphs.groupBy("size").agg(F.max("parts").alias("parts"))
    visits = blocks.join(shards, "size").select("size", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def visit(batches):
        for pdf in batches:
            for stored, asked in zip(pdf.graph, pdf.queries):
                graph, (ids, vectors) = pickle.loads(stored), pickle.loads(asked)
                nodes, _ = search(graph, vectors, breadth)
                found = []
                for query, vector, near in zip(ids, vectors, nodes[:, :k + 1]):
                    near = near[near >= 0]
                    exact = np.sqrt(((graph.vectors[near] - vector) ** 2).sum(axis=1))
                    copies = [graph.copies[n] for n in near]
                    found.append(pd.DataFrame({"query_id": query, "id": np.concatenate(copies),
                                               "score": np.repeat(exact, [len(c) for c in copies])}))
                out = pd.concat(found)
                out = out[out.query_id != out.id].sort_values(["query_id", "score", "id"])
                yield out.groupby("query_id").head(k)

    found = visits.join(graphs.select("size", "part", "graph"), ["size", "part"]).select("graph", "queries").mapInPandas(
        visit, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Near-duplicate vectors by dual traversal of cover trees.

Vectors with the same label are dealt into blocks of bounded size, near ones together. Each block
gets a cover tree: nested levels of centres whose balls halve in radius from level to level, each
node knowing how far its furthest vector really lies. Two nodes can hold a link only if their
centres are no further apart than both radii plus the threshold, so whole node pairs are
discarded at once, first between blocks and then level by level inside block pairs. What is left
is compared exactly.

Blocks travel in strips, and a task compares all blocks of two strips. A tree is thus sent once
for each strip that it meets, not once for each block.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.vectors import is_usable, to_matrix
from quarry.session import cut_lineage

#: Vectors in a block, about.
BLOCK = 2048
#: Vectors in a strip, about. A task holds two strips.
STRIP = 64 * BLOCK
#: Slack for rounding in the bounds, which only discard; links are decided exactly.
SLACK = 1e-6
#: The same for cosines in single precision.
SINGLE_SLACK = 1e-4


@dataclass
class CoverTree:
    """A cover tree over the directions of ``vectors``, its nodes numbered from the root.

    Node k holds the vectors ``order[first[k]:last[k]]``, of which the furthest lies at ``radius[k]``
    from the vector ``centre[k]``. Its children are the nodes from ``down[k]`` to before ``up[k]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    down: np.ndarray
    up: np.ndarray

    def points(self, node: int) -> np.ndarray:
        return self.order[self.first[node]:self.last[node]]

    def below(self, node: int) -> np.ndarray:
        """The children of a node, or itself if it has none."""
        return np.arange(self.down[node], self.up[node]) if self.up[node] else np.array([node])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_radius: float) -> CoverTree:
    """Cover the vectors by balls of radius 1, 1/2, 1/4 ... down to ``leaf_radius``."""
    unit = unit_vectors(vectors)
    apart = np.sqrt(np.maximum(2 - 2 * (unit @ unit.T), 0))
    np.fill_diagonal(apart, 0)
    order = np.arange(len(unit), dtype=np.int32)
    nodes = [[0, apart[0].max(), 0, len(unit), 0, 0]]  # centre, radius, first, last, down, up
    level, radius = [0], 1.0
    while level and radius >= leaf_radius:
        below = []
        for at in level:
            centre, reach, start, end = nodes[at][:4]
            if reach <= radius:  # the ball is already this small: it stands for the next level too
                below += [at] if reach > leaf_radius else []
                continue
            left, nodes[at][4] = order[start:end].copy(), len(nodes)
            while len(left):
                away = apart[centre, left]
                inside = away <= radius
                held, left = left[inside], left[~inside]
                order[start:start + len(held)] = held
                nodes.append([centre, away[inside].max(), start, start + len(held), 0, 0])
                if nodes[-1][1] > leaf_radius:
                    below.append(len(nodes) - 1)
                start += len(held)
                centre = left[0] if len(left) else centre
            nodes[at][5] = len(nodes)
        level, radius = below, radius / 2
    centre, reach, *places = zip(*nodes)
    return CoverTree(ids, vectors, order, np.array(centre, np.int32), np.array(reach, np.float64),
                     *[np.array(p, np.int32) for p in places])


def linked_pairs(left: CoverTree, right: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index in left, index in right) with at least that cosine.

    For a tree with itself, each pair is found in both orders, and each vector with itself.
    """
    reach = np.float32(math.sqrt(2 - 2 * cosine) + SLACK)
    found_left, found_right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    x, y = left.vectors.astype(np.float64), right.vectors.astype(np.float64)
    x_norm, y_norm = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    x_unit, y_unit = (x / x_norm[:, None]).astype(np.float32), (y / y_norm[:, None]).astype(np.float32)
    x_radius, y_radius = left.radius.astype(np.float32), right.radius.astype(np.float32) + reach
    leaf_a, leaf_b = left.up == 0, right.up == 0
    single_a, single_b = leaf_a & (left.last - left.first == 1), leaf_b & (right.last - right.first == 1)
    queue = [(np.array([0]), np.array([0]))]
    while queue:
        some_a, some_b = queue.pop()
        # Centres no further apart than both radii and the threshold: 2 - 2 * cosine <= bound ** 2.
        bound = np.add.outer(x_radius[some_a], y_radius[some_b])
        bound *= bound
        bound *= np.float32(0.5)
        bound += x_unit[left.centre[some_a]] @ y_unit[right.centre[some_b]].T
        near_a, near_b = np.divmod(np.flatnonzero(bound >= 1 - SINGLE_SLACK), len(some_b))
        near_a, near_b = some_a[near_a], some_b[near_b]
        alone = single_a[near_a] & single_b[near_b]
        i, j = left.centre[near_a[alone]], right.centre[near_b[alone]]
        for at in range(0, len(i), 100_000):
            p, q = i[at:at + 100_000], j[at:at + 100_000]
            similar = (x[p] * y[q]).sum(axis=1) / (x_norm[p] * y_norm[q]) >= cosine
            found_left.append(p[similar])
            found_right.append(q[similar])
        near_a, near_b = near_a[~alone], near_b[~alone]
        wide_a, wide_b = ~leaf_a[near_a], ~leaf_b[near_b]
        for a, b in zip(near_a[~wide_a & ~wide_b], near_b[~wide_a & ~wide_b]):
            p, q = left.points(a), right.points(b)
            i, j = np.nonzero((x[p] @ y[q].T) / np.outer(x_norm[p], y_norm[q]) >= cosine)
            found_left.append(p[i])
            found_right.append(q[j])
        # A node goes down together with all nodes that it may be linked with.
        for a in np.unique(near_a[wide_a]):
            queue.append((left.below(a), np.concatenate([right.below(b) for b in near_b[near_a == a]])))
        only_b = wide_b & ~wide_a
        for b in np.unique(near_b[only_b]):
            queue.append((near_a[only_b & (near_b == b)], right.below(b)))
    return np.concatenate(found_left), np.concatenate(found_right)


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id the smallest one reachable by the links ids[a] - ids[b]."""
    low = ids.copy()
    order = np.argsort(ids, kind="stable")
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = np.minimum(low, low[order[np.searchsorted(ids[order], low)]])
        if np.array_equal(low, before):
            return low


def meeting_strips(trees: DataFrame, cosine: float) -> DataFrame:
    """The pairs of strips (``strip``, ``strip_2``) that may hold links, with the blocks that each
    pair needs and the strip of each block (``own``).

    ``trees`` has a row for each block: ``label``, ``size``, ``block``, ``vectors`` (their number),
    ``centre`` and ``radius``. A strip takes blocks in their order, in which near ones are neighbours.
    """
    group = ["label", "size"]
    before = F.sum("vectors").over(Window.partitionBy(*group).orderBy("block")) - F.col("vectors")
    balls = trees.select(*group, "block", "centre", "radius", F.floor(before / STRIP).alias("strip"))
    other = balls.select(*group, *[F.col(c).alias(f"{c}_2") for c in ("block", "centre", "radius", "strip")])
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "centre_2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    near = balls.join(other, group).where((F.col("block") <= F.col("block_2")) & (
        apart <= F.col("radius") + F.col("radius_2") + math.sqrt(2 - 2 * cosine) + SLACK))
    strips = [*group, "strip", "strip_2"]
    return near.select(*strips, "block", F.col("strip").alias("own")).union(
        near.select(*strips, "block_2", "strip_2")).distinct()


def near_vectors(df: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    One row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is the row's own). Vectors that
    are null, zero or hold null or non-finite numbers, and rows without a label, link with
    nothing. Ids must be unique; vectors of different length never link.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    id_type = rows.schema["id"].dataType.simpleString()
    usable = rows.where(F.col("label").isNotNull() & is_usable("vector")).withColumn("size", F.size("vector"))
    group = ["label", "size"]

    # Near vectors share the signs of their sums over ever smaller parts; groups with more rows
    # use more signs. Cells that stay large, such as thousands of copies, are dealt out by id.
    # Both counts are stored, so that Spark knows how small they are and leaves the vectors in place.
    total = cut_lineage(usable.groupBy(*group).agg(
        F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / BLOCK))).cast("int").alias("signs")), "groups")
    sign = F.transform(F.sequence(F.lit(1), F.col("signs")), lambda i: F.aggregate(
        F.transform("vector", lambda x, at: F.when(F.xxhash64(at, i) % 2 == 0, x).otherwise(-x).cast("double")), F.lit(0.0),
        lambda s, x: s + x) > 0)
    celled = usable.join(total, group).withColumn("cell", F.when(F.col("signs") > 0, F.concat_ws("", F.transform(
        sign, lambda s: F.when(s, "1").otherwise("0")))).otherwise(""))
    parts = cut_lineage(celled.groupBy(*group, "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "cells")
    blocks = celled.join(parts, [*group, "cell"]).withColumn(
        "block", F.concat_ws("/", "cell", F.pmod(F.xxhash64("id"), "parts")))
    leaf = math.sqrt(2 - 2 * cosine) / 4

    number = np.float32 if df.schema[vector_col].dataType.elementType.typeName() == "float" else np.float64

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(pdf.id.to_numpy(), to_matrix(pdf.vector).astype(number), leaf)
        return pd.DataFrame([(pdf.label.iloc[0], pdf["size"].iloc[0], pdf.block.iloc[0], len(pdf),
                              unit_vectors(tree.vectors[:1])[0].tolist(), tree.radius[0], pickle.dumps(tree))])

    label_type = rows.schema["label"].dataType.simpleString()
    trees = cut_lineage(blocks.select("id", "vector", *group, "block").groupBy(*group, "block").applyInPandas(
        index, f"label {label_type}, size int, block string, vectors long, centre array<double>, radius double, tree binary"), "trees")

    meeting = cut_lineage(meeting_strips(trees, cosine), "strips")
    strips = [*group, "strip", "strip_2"]

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        held = [pickle.loads(tree) for tree in pdf.tree]
        names, ids = np.unique(np.concatenate([tree.ids for tree in held]), return_inverse=True)
        n, low = np.zeros(len(ids), np.int64), np.arange(len(names))
        places = np.split(np.arange(len(ids)), np.cumsum([len(tree.ids) for tree in held])[:-1])
        same = pdf.strip.iloc[0] == pdf.strip_2.iloc[0]
        for a in np.flatnonzero(pdf.own == pdf.strip):
            # Many links of two trees shrink to one for each vector before they meet other trees' links.
            stars = [(np.arange(len(names)), low)]
            for b in np.flatnonzero(pdf.own == pdf.strip_2):
                if same and b < a:
                    continue
                i, j = linked_pairs(held[a], held[b], cosine)
                if a == b:
                    i, j = i[i != j], j[i != j]
                    at = places[a]
                    n[at] += np.bincount(i, minlength=len(at))
                else:
                    n[places[a]] += np.bincount(i, minlength=len(places[a]))
                    n[places[b]] += np.bincount(j, minlength=len(places[b]))
                    at, j = np.concatenate([places[a], places[b]]), j + len(places[a])
                if len(i):
                    stars.append((ids[at], smallest_reachable(ids[at], i, j)))
            if len(stars) > 1:
                low = smallest_reachable(np.arange(len(names)), *map(np.concatenate, zip(*stars)))
        return pd.DataFrame({"id": names[ids], "n": n, "low": names[low[ids]]})[n > 0]

    compared = meeting.join(trees.select(*group, "block", "tree"), [*group, "block"]).repartition(
        max(8, 2 * meeting.select(*strips).distinct().count()), *strips)
    links = cut_lineage(compared.groupBy(*strips).applyInPandas(compare, f"id {id_type}, n long, low {id_type}"), "near")
    components = connected_components(links.select("id", "low"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(counts, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))

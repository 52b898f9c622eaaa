"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, and only classes are compared. Each class is
found by the rarest shingles of its set, its prefix. Sets that are similar enough share at least
one shingle of their shortest prefixes, and k shingles once both prefixes are k - 1 longer. A
longer prefix costs more look-ups but leaves fewer candidates to verify, so each class takes the
length with the lowest estimated cost, and a pair must share as many prefix shingles as the less
demanding of the two asks for.

Large groups of near copies share most shingles, the rarest included. Each class is therefore first
compared with one lead, the most copied text that it shares prefix shingles with, if the two share
enough of them. Classes close to
the same lead are then matched by what sets them apart from it: two sets differ from each other just
as their differences from the lead do, and these hold nothing that the whole group shares.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.llm.components import connected_components
from quarry.llm.hashing import SubstringHasher, joined_bytes, mix, runs
from quarry.session import cut_lineage

#: Cells of the table of shingle frequencies, whatever the size of the input, and cells in a chunk.
CELLS, CHUNK = 1 << 20, 1 << 12
#: A class is compared with a lead if it shares one in so many of its prefix shingles with it.
LEAD_SHARE = 8
#: The most prefix shingles that a class may ask for, and the cost of verifying in look-ups.
MOST_MATCHES, VERIFY_COST = 8, 16


def shingle_sets(texts: list[str | None], words: int = 3) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words, A-Z in lower case.

    A text with fewer words has one shingle, one without words none.
    """
    data, stops = joined_bytes(texts, 32)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = runs((data != 32) & ((data < 9) | (data > 13)))
    hashes = SubstringHasher(data).hash(starts, ends)
    weights = mix(np.arange(1001, 1001 + words, dtype=np.uint64))
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i, weight in enumerate(weights):
        rolled += hashes[i:i + len(rolled)] * weight
    rolled = mix(rolled)
    first = 0
    for last in np.searchsorted(starts, stops):
        n = last - first
        if n >= words:
            yield np.unique(rolled[first:last - words + 1])
        else:
            yield mix((hashes[first:last] * weights[:n]).sum(keepdims=True) + np.uint64(n)) if n else hashes[:0]
        first = last


def choose_prefix(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, and how many of them a similar set must share.

    At most ``total / k`` sets share k of the prefix shingles, if these occur ``total`` times in
    other sets; that bounds the candidates of each k.
    """
    size = len(shingles)
    overlap = -(-size * percent // 100)
    often = frequencies[shingles & np.uint64(CELLS - 1)]
    order = np.lexsort((shingles, often))[:size - overlap + MOST_MATCHES]
    matches = np.arange(1, min(MOST_MATCHES, overlap) + 1)
    others = np.cumsum(np.maximum(often[order].astype(np.float64) - 1, 0))[size - overlap + matches - 1]
    best = int(matches[np.argmin(others * (1 + VERIFY_COST / matches) + matches)])
    return shingles[order[:size - overlap + best]], best


def difference_prefix(apart: np.ndarray, size: int, lead_size: int, frequencies: np.ndarray,
                      percent: int) -> tuple[np.ndarray, int, int]:
    """The shingles that only one of a set and its lead has, rarest first; how many of them a
    similar set must share one of, and how many suffice if that set differs from the lead more.

    Similar sets X and Y with the same lead differ in at most (100 - percent) / (100 + percent) of
    |X| + |Y| shingles, so their differences from the lead share at least half of the excess over
    that. Where there is no excess, both are linked to the lead.
    """
    rest, n = 100 - percent, len(apart)
    least = max(1, -((rest * (size + lead_size) - (100 + percent) * n) // (2 * (100 + percent))))
    least_of_shorter = max(1, -((rest * size - 2 * percent * n) // (2 * percent)))
    order = np.lexsort((apart, frequencies[apart & np.uint64(CELLS - 1)]))
    return apart[order], n + 1 - min(least, least_of_shorter), n + 1 - least_of_shorter


def pairs_with_same_lead(led: DataFrame, percent: int) -> DataFrame:
    """Pairs ``key``, ``key_2`` of sets that may be similar and aren't both linked to their common lead.

    ``led`` has a row per set: ``key``, ``lead``, ``linked``, ``size``, and ``apart``, ``long`` and
    ``short`` as ``difference_prefix`` gives them. A pair comes once for each shingle it is found by.
    """
    spread = led.select("key", "lead", "linked", "size", "short", F.size("apart").alias("n"),
                        F.posexplode(F.slice("apart", F.lit(1), F.col("long"))).alias("place", "shingle"))
    longer = spread.select("lead", "shingle", *[F.col(c).alias(f"{c}_2") for c in ("key", "linked", "size", "n", "place")])
    # From their first common shingle on, two differences share at most the shorter rest of both. In a
    # large group many texts lack the same shingle of the lead, but few have enough left after it.
    return spread.where("place < short").join(longer, ["lead", "shingle"]).where(
        "(n < n_2 or n = n_2 and key < key_2) and not (linked and linked_2) "
        f"and 100 * least(size, size_2) >= {percent} * greatest(size, size_2) and {2 * (100 + percent)}L * least(n - place, n_2 - place_2) "
        f">= {100 + percent}L * (n + n_2) - {100 - percent}L * (size + size_2)").select("key", "key_2")


def count_shingles(df: DataFrame, text_col: str, words: int) -> np.ndarray:
    """How many texts hold a shingle of each cell; the table has the same size for any input."""
    def make():
        counts = np.zeros(CELLS, np.int64)

        def apply(texts):
            cells = np.concatenate(list(shingle_sets(texts, words))) & np.uint64(CELLS - 1)
            np.add(counts, np.bincount(cells.astype(np.int64), minlength=CELLS), out=counts)
            return []

        task = TaskContext.get().partitionId()
        apply.finish = lambda: ((task % 1000, i, counts[i * CHUNK:(i + 1) * CHUNK].astype("<u4").tobytes())
                                for i in range(CELLS // CHUNK)) if counts.any() else ()
        return apply

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, np.uint64)
        for part in pdf.counts:
            total += np.frombuffer(part, "<u4")
        return pd.DataFrame([(pdf.part.iloc[0], pdf.chunk.iloc[0], np.minimum(total, 2**32 - 1).astype("<u4").tobytes())])

    schema = "part int, chunk int, counts binary"
    counted = map_records(df, [text_col], make, schema, max_chars=1_000_000)
    counted = counted.groupBy("part", "chunk").applyInPandas(add, schema).groupBy("chunk").applyInPandas(add, schema)
    table = np.zeros(CELLS, np.uint32)
    for row in counted.collect():
        table[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, "<u4")
    return table


def _key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def similar_documents(df: DataFrame, percent: int = 90, words: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    One row per input row: the id, ``n_shingles`` (distinct shingles) and ``component_id`` (the
    smallest id reachable by links, its own included). Null and empty texts, texts without words
    and rows without an id link with nothing. Rows that repeat an id each count on their own.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequencies = count_shingles(rows, "text", words)

    def describe():
        def apply(ids, texts):
            for i, shingles in zip(ids, shingle_sets(texts, words)):
                if len(shingles):
                    prefix, matches = choose_prefix(shingles, frequencies, percent)
                    yield i, _key(shingles), len(shingles), matches, prefix.view(np.int64).tolist()
                else:
                    yield i, None, 0, 0, []
        return apply

    described = cut_lineage(map_records(rows, ["id", "text"], describe,
                                        f"id {id_type}, key binary, size int, matches int, prefix array<long>", max_chars=1_000_000), "shingles")
    known = described.where("key is not null and id is not null")
    # From here on a class goes by its number, half as long as the key of its set.
    classes = cut_lineage(known.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("number", F.monotonically_increasing_id()), "classes")
    prefixes = known.join(classes, ["key", "id"]).dropDuplicates(["key", "id"]).select(
        F.col("number").alias("key"), "copies", "size", "matches", F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "shingle"))
    leads = prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("copies", "key")).alias("lead"))
    shared = cut_lineage(prefixes.join(leads.where("n > 1"), "shingle").select(
        "shingle", "key", "size", "matches", "length", (F.col("place") + 1).alias("place"), F.col("lead.key").alias("lead")), "prefixes")

    def store():
        seen = set()

        def apply(numbers, keys, texts):
            for number, key, shingles in zip(numbers, keys, shingle_sets(texts, words)):
                # another row with the same id may hold another text, or the same again
                if number not in seen and len(shingles) and _key(shingles) == key:
                    seen.add(number)
                    yield number, shingles.tobytes()
        return apply

    def sets_of(pairs: DataFrame) -> DataFrame:
        """The sets of the classes in pairs; only these texts are read again."""
        wanted = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct(), "number")
        return cut_lineage(map_records(rows.join(wanted, "id"), ["number", "key", "text"], store, "key long, shingles binary",
                                       max_chars=1_000_000), "sets")

    def verify():
        def apply(left, right, a, b):
            for i, j, x, y in zip(left, right, a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    yield i, j
        return apply

    def with_sets(pairs: DataFrame) -> DataFrame:
        sets = sets_of(pairs)
        return pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")

    def compare():
        def apply(keys, leads, a, b):
            for key, lead, x, y in zip(keys, leads, a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                apart = np.setxor1d(x, y, assume_unique=True)
                both = (len(x) + len(y) - len(apart)) // 2
                if 2 * both >= both + len(apart):
                    apart, long, short = difference_prefix(apart, len(x), len(y), frequencies, percent)
                    linked = 100 * both >= percent * (both + len(apart))
                    yield key, lead, linked, len(x), long, short, apart.view(np.int64).tolist()
        return apply

    nearest = shared.where("key != lead").groupBy("key", "lead", "length").count().where(f"count * {LEAD_SHARE} >= length").groupBy("key").agg(
        F.max(F.struct("count", "lead")).alias("best"))
    nearest = cut_lineage(nearest.select(F.col("key").alias("a"), F.col("best.lead").alias("b")), "nearest")
    led = cut_lineage(map_records(
        with_sets(nearest), ["a", "b", "set_a", "set_b"], compare,
        "key long, lead long, linked boolean, size int, long int, short int, apart array<long>"), "led")

    # Classes with the same lead, unless both are linked to it.
    alike = pairs_with_same_lead(led, percent).distinct()
    apart = led.select("key", "size", "apart")
    alike = alike.join(apart, "key").join(apart.toDF("key_2", "size_2", "apart_2"), "key_2").withColumn(
        "differ", F.size("apart") + F.size("apart_2") - 2 * F.size(F.array_intersect("apart", "apart_2"))).where(
        f"100 * (size + size_2 - differ) >= {percent} * (size + size_2 + differ)").select("key", "key_2")

    # Classes with different leads.
    grouped = shared.drop("lead", "length").join(led.select("key", F.col("lead").alias("team")), "key", "left").withColumn(
        "team", F.coalesce("team", "key"))
    mixed = grouped.groupBy("shingle").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low != high")
    # Similar sets lie in the same band of sizes or in neighbouring ones, so only these meet.
    band = F.floor(F.log("size") / (math.log(100 / percent) * 1.0001)) if percent < 100 else F.col("size")
    left = cut_lineage(grouped.join(mixed.select("shingle"), "shingle").withColumn("band", band.cast("long")), "open")
    right = left.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("key", "size", "matches", "place", "team", "band")])
    teams = left.select("shingle", "team", "band").distinct()
    others = teams.select("shingle", F.col("team").alias("team_2"), F.col("band").alias("band_2"), F.explode(
        F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    facing = teams.join(others, ["shingle", "band"]).where("team < team_2")
    enough = f"{percent} * (size + size_2)"
    # What both sets can still share after a common shingle is bounded by the shorter rest.
    pairs = left.join(facing, ["shingle", "team", "band"]).join(right, ["shingle", "team_2", "band_2"]).where(
        f"{100 + percent} * (least(place, place_2) + least(size - place, size_2 - place_2)) >= {enough}")
    pairs = pairs.groupBy("key", "key_2", "size", "size_2").agg(
        F.count(F.lit(1)).alias("n"), F.max("place").alias("place"), F.max("place_2").alias("place_2"),
        F.min(F.least("matches", "matches_2")).alias("matches"))
    # All common shingles up to the last one found are counted in n.
    pairs = pairs.where(f"n >= matches and {100 + percent} * (n + least(size - place, size_2 - place_2)) >= {enough}")
    pairs = cut_lineage(pairs.select(F.col("key").alias("a"), F.col("key_2").alias("b")), "pairs")
    found = map_records(with_sets(pairs), ["a", "b", "set_a", "set_b"], verify, "a long, b long")
    links = led.where("linked").select(F.col("key").alias("a"), F.col("lead").alias("b")).union(alike).union(found)

    components = connected_components(links).toDF("number", "component")
    members = classes.join(components, "number").select("key", "component", "id")
    lowest = members.groupBy("component").agg(F.min("id").alias("lowest"))
    reached = classes.select("key", "id").join(members.join(lowest, "component").select("key", "lowest"), "key", "left")
    reached = reached.select("key", F.coalesce("lowest", "id").alias("lowest"))
    return described.select("id", "key", "size").join(reached, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id")).alias("component_id"))

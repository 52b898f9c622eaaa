"""Removal of long byte strings that occur more than once, found with suffix arrays.

Each window of ``length`` bytes is known by an anchor, the least hash among its short substrings.
Neighbouring windows mostly share an anchor and form a segment; equal windows have equal anchors
wherever they stand. Segments are therefore gathered by anchor, equal ones are counted as one,
and those of an anchor with several different ones go to a shard. A shard's suffix array and
its common prefixes then show which windows really repeat, so hashes only route the bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.llm.hashing import SubstringHasher, joined_bytes, runs
from quarry.llm.suffix_array import SEPARATOR, common_prefixes, suffix_array
from quarry.session import cut_lineage

#: Length of the substrings that can be anchors; bytes in a shard, about.
ANCHOR, SHARD_BYTES = 32, 1_000_000
#: Anchors with more different segments are settled by counting single windows over all tasks.
MOST_SEGMENTS = 16_384


def segments(texts: list[str | None], length: int):
    """For each text: first window, number of windows, anchor and hash of each of its segments."""
    data, stops = joined_bytes(texts, 255)
    first = np.append(1, stops[:-1] + 1)
    width = length - ANCHOR + 1
    n = len(data) - length + 1
    if n < 1:
        return [([], [], [], [])] * len(texts)
    hasher = SubstringHasher(data)
    grams = np.arange(len(data) - ANCHOR + 1)
    hashes = hasher.hash(grams, grams + ANCHOR)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)  # ties: the leftmost
    blocks = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:n], forward[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    out = []
    for start, stop in zip(first, stops):
        last = stop - length  # the last window's start, before the gap at ``stop``
        if last < start:
            out.append(([], [], [], []))
            continue
        own = anchor[start:last + 1]
        cuts = np.append(0, np.flatnonzero(own[1:] != own[:-1]) + 1)
        count = np.diff(np.append(cuts, len(own)))
        whole = hasher.hash(start + cuts, start + cuts + count - 1 + length)
        out.append((cuts, count, hashes[own[cuts]].view(np.int64), whole.view(np.int64)))
    return out


def repeated_windows(pieces: list[bytes], windows: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, which of its first ``windows`` windows occur again in any piece.

    ``copies`` tells how often each piece stands in the whole input.
    """
    joined = np.frombuffer(b"\xfe".join(pieces) + b"\xfe", np.uint8) + np.uint8(1)
    assert joined[-1] == SEPARATOR
    data = np.append(joined, np.uint8(0))
    ends = np.cumsum([len(p) + 1 for p in pieces])
    starts = np.append(0, ends[:-1])
    weight = np.zeros(len(data), np.int64)
    for start, n, times in zip(starts, windows, copies):
        weight[start:start + n] = times
    order = suffix_array(data)
    same = np.cumsum(common_prefixes(data, order) < length)
    often = np.bincount(same, weights=weight[order]) > 1
    repeated = np.zeros(len(data), bool)
    repeated[order] = often[same]
    return [repeated[start:start + n] for start, n in zip(starts, windows)]


def _true_runs(inside: np.ndarray):
    starts, ends = runs(np.concatenate([[False], inside, [False]]))
    return zip(starts - 1, ends - 1)


def repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """``key`` and ``ranges``: for each text with repeated windows, the ranges of their starts.

    ``rows`` has ``id``, ``text`` and ``key``, a digest of the text. Ranges count bytes.
    """
    def cut():
        def apply(ids, keys, texts):
            for i, key, parts in zip(ids, keys, segments(texts, length)):
                if len(parts[0]):
                    yield i, key, *parts
        return apply

    id_type = rows.schema["id"].dataType.simpleString()
    found = cut_lineage(map_records(
        rows, ["id", "key", "text"], cut, f"id {id_type}, key binary, first array<int>, windows array<int>, anchor array<long>, "
        "whole array<long>", max_chars=1_000_000).withColumn("number", F.monotonically_increasing_id()), "segments")
    single = found.select("number", F.explode(F.arrays_zip("first", "windows", "anchor", "whole")).alias("s")).select("number", "s.*")
    # Most anchors occur once, and no window of theirs can repeat. Only the others take their text's id and key along.
    again = found.select(F.explode("anchor").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = single.join(again, "anchor", "left_semi").join(found.select("number", "id", "key"), "number").drop("number")
    single = cut_lineage(single, "recurring")
    distinct = cut_lineage(single.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "id", "first", "windows")).alias("at")), "distinct")
    # Segments that occur again as a whole.
    whole = single.join(distinct.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "key", "first", (F.col("first") + F.col("windows")).alias("last"))

    # Anchors with different segments, at least one of which is not known to repeat.
    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("copies").alias("least")).where(
        "different > 1 and least = 1")
    wanted = distinct.join(mixed, "anchor").select("anchor", "copies", "different", "at.*")
    by_text = wanted.groupBy("key", "id").agg(F.collect_list(F.struct("first", "windows", "anchor", "copies", "different")).alias("parts"))
    texts = rows.select("key", F.col("id").alias("own"), "text").join(by_text, "key").where(F.col("own").eqNullSafe(F.col("id")))

    def take():
        def apply(keys, texts, parts):
            for key, text, wanted in zip(keys, texts, parts):
                data = text.encode()
                for p in wanted:
                    yield (key, p["first"], p["windows"], p["anchor"], p["copies"], p["different"],
                           data[p["first"]:p["first"] + p["windows"] - 1 + length])
        return apply

    pieces = cut_lineage(map_records(texts, ["key", "text", "parts"], take, "key binary, first int, windows int, anchor long, "
                                     "copies long, different long, piece binary", max_chars=1_000_000), "pieces")
    usual = pieces.where(F.col("different") <= MOST_SEGMENTS)
    size = usual.agg(F.sum(F.length("piece"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1))

    def sort(pdf: pd.DataFrame) -> pd.DataFrame:
        marks = repeated_windows(list(pdf.piece), pdf.windows.to_numpy(), pdf.copies.to_numpy(), length)
        return pd.DataFrame([(key, first + a, first + b) for key, first, copies, mark in zip(pdf.key, pdf["first"], pdf.copies, marks)
                             if copies == 1 for a, b in _true_runs(mark)], columns=["key", "first", "last"])

    partly = usual.groupBy(shard).applyInPandas(sort, "key binary, first int, last int")

    def windows():
        def apply(keys, firsts, counts, copies, pieces):
            for key, first, n, times, piece in zip(keys, firsts, counts, copies, pieces):
                for i in range(n):
                    yield key, first + i, times, hashlib.blake2b(piece[i:i + length], digest_size=16).digest()
        return apply

    counted = map_records(pieces.where(F.col("different") > MOST_SEGMENTS), ["key", "first", "windows", "copies", "piece"], windows,
                          "key binary, first int, copies long, window binary", max_chars=100_000)
    repeated = counted.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    often = counted.join(repeated, "window").select("key", "first", (F.col("first") + 1).alias("last"))
    return whole.union(partly).union(often).distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def remove_repeats(df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   keep_columns: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    One row per input row: the id, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining bytes joined. A removed run can begin or
    end inside a character. Null texts count as empty. Repeated rows are copies of each other.
    ``length`` must be over 32. With ``keep_columns``, ``row`` holds all other columns of the
    input, and ``kept`` leaves out characters that were cut.
    """
    others = [c for c in df.columns if c != text_col] if keep_columns else [id_col]
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.struct(*others).alias("row"))
    rows = rows.withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))

    def drop():
        def apply(rows, texts, ranges):
            for row, text, found in zip(rows, texts, ranges):
                data = text.encode()
                covered = np.zeros(len(data) + 2, np.int64)
                for r in found or ():
                    covered[r["first"] + 1] += 1
                    covered[r["last"] + length] -= 1
                covered = np.cumsum(covered) > 0
                kept = np.frombuffer(data, np.uint8)[~covered[1:-1]].tobytes()
                if keep_columns:
                    kept = kept.decode(errors="ignore").encode()
                yield row, len(data), int(covered.sum()), len(runs(covered)[0]), kept
        return apply

    marked = rows.join(repeated_ranges(rows, length), "key", "left")
    row_type = rows.schema["row"].dataType.simpleString()
    cleaned = map_records(marked, ["row", "text", "ranges"], drop, f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary",
                          max_chars=1_000_000)
    return cleaned if keep_columns else cleaned.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")

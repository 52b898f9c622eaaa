"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so two tokens are linked where their byte ranges overlap. How
often each pair of token ids is linked in the whole corpus tells which tokens stand for each
other. Both encodings of every document are stored, since encoding is most of the work. A first pass
over them counts the pairs of every task. The distinct pairs get a minimal perfect hash, and the
tasks' counts are added up as a tree of dense vectors indexed by it. A second pass links the tokens
again and looks the counts up, comparing the stored keys.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.llm.perfect_hash import PerfectHash, block_of, build_block
from quarry.llm.tokens import TreeEncoder
from quarry.session import cut_lineage

#: Pairs in a block of the hash, on average.
BLOCK_PAIRS = 1 << 12
#: Count vectors added up by one task of the tree.
FAN_IN = 16
#: Pairs that are looked up at once: 13 bytes each in every Python worker. More take further passes.
TABLE_PAIRS = 1 << 23
#: Distinct pairs that a task collects before it hands them on.
HELD_PAIRS = 1 << 21
_SPACE_MARK = "▁"


class _PlainEncoder(TreeEncoder):
    """Takes the strings of special tokens as ordinary text."""

    def encode(self, text: str | None) -> list[int]:
        return self._encode_part(text) if text else []


@dataclass
class Aligned:
    """The tokens and links of a list of texts, one text after the other.

    ``first`` and ``second`` are token ids; ``links`` holds the linked id pairs in order
    (first id x 65536 + second id) and ``marks`` which of the two tokens ends with the link (1, 2,
    3: both, which ends a group). ``*_until`` say how many belong to the texts up to each one.
    """

    first: np.ndarray
    second: np.ndarray
    links: np.ndarray
    marks: np.ndarray
    first_until: np.ndarray
    second_until: np.ndarray
    links_until: np.ndarray


class Aligner:
    """Encodes texts with both vocabularies in ``folder`` and links their tokens."""

    def __init__(self, folder: str, bytes_file: str = "byte_bpe_50k.tiktoken", pieces_file: str = "piece_bpe_32k.model"):
        self.bytes_encoder = _PlainEncoder(folder, ranks_file=bytes_file)
        self.pieces_encoder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces_file))
        self.piece_bytes = []
        for i in range(self.pieces_encoder.get_piece_size()):
            piece = self.pieces_encoder.id_to_piece(i)
            self.piece_bytes.append(bytes([int(piece[3:5], 16)]) if self.pieces_encoder.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode())
        self.first_sizes = np.array([len(b) for b in self.bytes_encoder.token_bytes])
        self.second_sizes = np.array([len(b) for b in self.piece_bytes])
        names = [str(i) for i in range(max(len(self.first_sizes), len(self.second_sizes)))]
        self.names = np.array([n + mark for mark in (",", "|", ";") for n in names], object)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's ids in both vocabularies, two bytes an id. Texts that the second vocabulary
        doesn't give back unchanged have no tokens."""
        for text, pieces in zip(texts, self.pieces_encoder.encode([t or "" for t in texts], num_threads=1)):
            spaced = f" {text or ''}"
            whole = bool(text) and b"".join(map(self.piece_bytes.__getitem__, pieces)) == spaced.encode()
            both = (self.bytes_encoder.encode(spaced), pieces) if whole else ((), ())
            yield tuple(np.array(ids, np.uint16).tobytes() for ids in both)

    def align(self, firsts: list[bytes], seconds: list[bytes]) -> Aligned:
        """Link the tokens of encoded texts."""
        first, second = (np.frombuffer(b"".join(many), np.uint16).astype(np.int64) for many in (firsts, seconds))
        first_ends, second_ends = self.first_sizes[first].cumsum(), self.second_sizes[second].cumsum()
        size = int(first_ends[-1]) if len(first) else 0
        ends = np.zeros(size, np.uint8)
        ends[first_ends - 1] = 1
        ends[second_ends - 1] |= 2
        at = np.flatnonzero(ends)
        marks = ends[at].astype(np.int64)
        links = first[np.cumsum(marks & 1) - (marks & 1)] << 16 | second[np.cumsum(marks >> 1) - (marks >> 1)]
        first_until, second_until = (np.cumsum([len(ids) // 2 for ids in many]) for many in (firsts, seconds))
        text_ends = np.concatenate([[0], first_ends])[first_until]
        return Aligned(first, second, links, marks, first_until, second_until, np.searchsorted(at, text_ends))

    def groups(self, aligned: Aligned) -> list[str]:
        """For each text its groups between common ends: ``a1,a2|b1;a3|b2,b3``, ids in order."""
        common = aligned.marks == 3
        group = np.cumsum(common) - common
        of_first, of_second = group[aligned.marks & 1 == 1], group[aligned.marks >> 1 == 1]
        firsts_before = np.concatenate([[0], np.cumsum(aligned.marks & 1)[common]])
        seconds_before = np.concatenate([[0], np.cumsum(aligned.marks >> 1)[common]])
        kinds = len(self.names) // 3
        names = np.empty(len(aligned.first) + len(aligned.second), np.int64)
        names[np.arange(len(aligned.first)) + seconds_before[of_first]] = aligned.first + kinds * common[aligned.marks & 1 == 1]
        names[np.arange(len(aligned.second)) + firsts_before[of_second + 1]] = aligned.second + 2 * kinds * common[aligned.marks >> 1 == 1]
        until = [0, *(aligned.first_until + aligned.second_until).tolist()]
        return ["".join(self.names[names[a:b]].tolist())[:-1] for a, b in zip(until, until[1:])]


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs in order, with the sums of their counts."""
    every, count = np.concatenate(pairs), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[starts], np.add.reduceat(count, starts)


def encode_both(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the ids of every text in both vocabularies: ``id, first, second``."""
    def make():
        aligner = Aligner(folder)
        return lambda ids, texts: ((i, *encoded) for i, encoded in zip(ids, aligner.encode(texts)))

    id_type = df.schema[id_col].dataType.simpleString()
    return cut_lineage(map_records(df, [id_col, text_col], make, f"id {id_type}, first binary, second binary", max_chars=1_000_000), "encoded")


def task_pair_counts(encoded: DataFrame, folder: str) -> DataFrame:
    """How often the texts of each task link each pair of ids: ``task, pair, links``."""
    def make():
        aligner, task = Aligner(folder), TaskContext.get().partitionId()
        pairs: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def flush() -> Iterator[tuple]:
            if pairs:
                every, count = _added(pairs, counts)
                pairs.clear(), counts.clear()
                yield task, every, count

        def apply(firsts, seconds):
            every, count = np.unique(aligner.align(firsts, seconds).links.astype(np.uint32), return_counts=True)
            if len(every):
                pairs.append(every.astype(np.int64)), counts.append(count)
            if len(pairs) > 1 and sum(map(len, pairs)) > HELD_PAIRS:
                every, count = _added(pairs, counts)
                pairs[:], counts[:] = [every], [count]
                if len(every) > HELD_PAIRS // 2:
                    yield from flush()

        apply.finish = flush
        return apply

    counted = map_records(encoded, ["first", "second"], make, "task int, pair array<long>, links array<long>", max_chars=1_000_000)
    return cut_lineage(counted, "task-pairs").select("task", F.inline(F.arrays_zip("pair", "links")))


def hash_pairs(counted: DataFrame) -> tuple[DataFrame, int]:
    """The distinct pairs in blocks of a perfect hash, and the number of blocks.

    A row holds ``block``, its hash (``sizes, bits``) and its ``keys`` by number.
    """
    pairs = cut_lineage(counted.select("pair").distinct(), "pairs")
    blocks = max(1, pairs.count() // BLOCK_PAIRS)

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, placed = build_block(group["pair"].to_numpy())
        return pd.DataFrame({"block": [key[0]], "sizes": [sizes], "bits": [bits], "keys": [placed.astype(np.uint32).tobytes()]})

    dealt = pairs.groupBy(block_of("pair", blocks).alias("block"))
    return cut_lineage(dealt.applyInPandas(build, "block long, sizes array<int>, bits binary, keys binary"), "pair-hash"), blocks


def sum_counts(counted: DataFrame, hashes: DataFrame, blocks: int) -> DataFrame:
    """The corpus-wide count of every pair: for each ``block`` a dense vector ``counts`` by number.

    Vectors of ``FAN_IN`` tasks are added up to one, then those of as many such groups, and so on.
    """
    found = {r["block"]: (list(r["sizes"]), bytes(r["bits"])) for r in hashes.select("block", "sizes", "bits").toLocalIterator()}

    def dense(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashed = PerfectHash([found[key[1]]], key[1], blocks)
        total = np.zeros(hashed.size, np.int64)
        np.add.at(total, hashed.numbers(group["pair"].to_numpy()), group["links"].to_numpy())
        return pd.DataFrame({"part": [key[0]], "block": [key[1]], "counts": [total.tobytes()]})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"part": [key[0]], "block": [key[1]], "counts": [total.tobytes()]})

    schema = "part long, block long, counts binary"
    parts = (counted.agg(F.max("task")).first()[0] or 0) // FAN_IN + 1
    part = F.expr(f"task div {FAN_IN}").alias("part")
    summed = counted.groupBy(part, block_of("pair", blocks).alias("block")).applyInPandas(dense, schema)
    while parts > 1:
        parts = (parts - 1) // FAN_IN + 1
        summed = summed.groupBy(F.expr(f"part div {FAN_IN}").alias("part"), "block").applyInPandas(add, schema)
    return summed.select("block", "counts")


class PairCounts:
    """Counts of the pairs in consecutive blocks of a perfect hash."""

    def __init__(self, rows: list, blocks: int):
        self.hash = PerfectHash([(list(r["sizes"]), bytes(r["bits"])) for r in rows], rows[0]["block"] if rows else 0, blocks)
        self.keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint32)
        self.counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The count of every pair; 0 for those that aren't here."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64)
        number = self.hash.numbers(pairs)
        return np.where((number >= 0) & (self.keys[number] == pairs), self.counts[number], 0)


def _count_tables(encoded: DataFrame, folder: str) -> Iterator[PairCounts]:
    """The counts of all pairs in tables of about ``TABLE_PAIRS``, one at a time."""
    counted = task_pair_counts(encoded, folder)
    hashes, blocks = hash_pairs(counted)
    rows = cut_lineage(hashes.join(sum_counts(counted, hashes, blocks), "block"), "pair-counts")
    step = max(1, TABLE_PAIRS // BLOCK_PAIRS)
    for first in range(0, blocks, step):
        own = rows.where(F.col("block").between(first, first + step - 1))
        yield PairCounts(sorted(own.collect(), key=lambda r: r["block"]), blocks)


def align_tokens(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text and weigh its links by the whole corpus.

    Columns: the id; ``n_a`` and ``n_b``, tokens by the byte-level vocabulary (A, of the text after
    a space) and by the pieces (B); ``n_groups`` and ``groups``, the ids between common ends as
    ``a1,a2|b1;a3|b2,b3``; ``n_links``, pairs of tokens whose bytes overlap; ``n_best``, links whose
    count in the corpus is the highest of their B id; ``count_sum``, the counts of all links.

    Texts that are null or empty, or that B doesn't give back unchanged, have no tokens: zeros and
    ''. Repeated rows each count and keep a row.
    """
    spark = df.sparkSession
    id_type = df.schema[id_col].dataType.simpleString()
    best = np.zeros(1 << 16, np.int64)
    tables = []
    encoded = encode_both(df, folder, id_col, text_col)
    for table in _count_tables(encoded, folder):
        np.maximum.at(best, table.keys & 0xFFFF, table.counts)
        tables.append(spark.sparkContext.broadcast(table))
    highest = spark.sparkContext.broadcast(best)
    rows = encoded.select("*", *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")))

    def make(table, last: bool):
        aligner = Aligner(folder)

        def apply(ids, firsts, seconds, n_best, count_sum):
            aligned = aligner.align(firsts, seconds)
            counts = table.value.look_up(aligned.links)
            is_best = (counts > 0) & (counts == highest.value[aligned.links & 0xFFFF])
            until = [0, *aligned.links_until.tolist()]
            sums = [np.concatenate([[0], np.cumsum(x)])[until] for x in (is_best, counts)]
            n_best, count_sum = (np.add(known, np.diff(x)).tolist() for known, x in zip((n_best, count_sum), sums))
            if not last:
                return zip(ids, firsts, seconds, n_best, count_sum)
            n_groups = np.concatenate([[0], np.cumsum(aligned.marks == 3)])[until]
            sizes = (np.diff(x, prepend=0).tolist() for x in (aligned.first_until, aligned.second_until, n_groups[1:], aligned.links_until))
            return zip(ids, *sizes, n_best, count_sum, aligner.groups(aligned))

        return apply

    for table in tables[:-1]:
        rows = cut_lineage(map_records(rows, rows.columns, lambda table=table: make(table, False),
                                       f"id {id_type}, first binary, second binary, n_best long, count_sum long", max_chars=1_000_000), "aligned")
    return map_records(rows, rows.columns, lambda: make(tables[-1], True),
                       f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
                       max_chars=1_000_000)

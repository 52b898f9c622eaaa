"""Packing token streams into fixed training windows with a bounded number of open windows.

Each task keeps ``open_windows`` unfinished windows. Full windows are cut off long documents
first; the rest of a document goes into the open window that it fills best. When none has room
and no more may be opened, the fullest window is topped up with the head of the document and
emitted. At the end of a task its open windows are merged into full ones, and the one partial
window that is left joins those of neighbouring tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records
from quarry.llm.tokens import TreeEncoder
from quarry.session import cut_lineage

#: How many tasks' partial windows are merged together.
MERGED_TASKS = 256
#: Sequence numbers that one task, or one merge of partial windows, can give.
SEQUENCES = 1 << 36


class Piece:
    """Part of a document's tokens: ``ids`` begin ``start`` tokens into the document."""

    __slots__ = ("doc", "start", "ids", "doc_tokens")

    def __init__(self, doc, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc, self.start, self.ids, self.doc_tokens = doc, start, ids, doc_tokens

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (Piece(self.doc, self.start, self.ids[:length], self.doc_tokens),
                Piece(self.doc, self.start + length, self.ids[length:], self.doc_tokens))


class Packer:
    """Online best-fit packing into windows of ``size`` tokens; emits lists of pieces.

    A gap shorter than ``least_cut`` tokens is left as padding rather than filled with a
    fragment of a document.
    """

    def __init__(self, size: int, open_windows: int, least_cut: int):
        self.size, self.most, self.least_cut = size, open_windows, least_cut
        self.room: list[tuple[int, int]] = []  # (free tokens, window number), fullest first
        self.windows: dict[int, list[Piece]] = {}
        self.opened = 0

    def add(self, piece: Piece):
        """Place a piece; yields the windows that this completes."""
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        while len(piece.ids):
            at = bisect_left(self.room, (len(piece.ids), -1))
            if at < len(self.room):
                free, number = self.room.pop(at)
                self.windows[number].append(piece)
                if free == len(piece.ids):
                    yield self.windows.pop(number)
                else:
                    insort(self.room, (free - len(piece.ids), number))
                return
            if len(self.room) < self.most:
                self.opened += 1
                self.windows[self.opened] = [piece]
                insort(self.room, (self.size - len(piece.ids), self.opened))
                return
            free, number = self.room.pop(0)
            window = self.windows.pop(number)
            if free >= self.least_cut:
                head, piece = piece.cut(free)
                window.append(head)
            yield window

    def finish(self):
        """Merge the open windows into full ones; the last may be partial."""
        left = [piece for _, number in self.room for piece in self.windows[number]]
        self.room, self.windows = [], {}
        yield from filled(left, self.size)


def filled(pieces: list[Piece], size: int):
    """Windows that hold the pieces one after the other, each full but the last."""
    window, free = [], size
    for piece in pieces:
        while len(piece.ids) >= free:
            head, piece = piece.cut(free)
            yield [*window, head]
            window, free = [], size
        if len(piece.ids):
            window.append(piece)
            free -= len(piece.ids)
    if window:
        yield window


def _rows(window: list[Piece], sequence: int, with_ids: bool):
    offset = 0
    for p in window:
        data = p.ids.astype("<u4").tobytes()
        yield (p.doc, p.start, len(p.ids), zlib.crc32(data), p.doc_tokens, sequence, offset, data if with_ids else None)
        offset += len(p.ids)


def pack_texts(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
               open_windows: int = 64, least_cut: int = 8, separator: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack the tokens of every text, each text followed by ``separator``, into windows.

    One row per piece: the id, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence; with
    ``keep_ids`` also ``ids``, the tokens as little-endian 32-bit numbers. Null and empty texts
    are one separator. The pieces are written to the session's shared folder first, because
    the partial windows of all tasks are merged in a second step.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")

    def make():
        encoder, packer = TreeEncoder(folder), Packer(size, open_windows, least_cut)
        task = TaskContext.get().partitionId()
        sequence = task * SEQUENCES

        def emitted(windows):
            nonlocal sequence
            for window in windows:
                yield from _rows(window, sequence, keep_ids)
                sequence += 1

        def apply(keys, texts):
            for key, text in zip(keys, texts):
                ids = encoder.encode(text)
                ids.append(separator)
                yield from emitted(packer.add(Piece(key, 0, np.array(ids, np.uint32), len(ids))))

        def finish():
            for window in packer.finish():
                if sum(len(p.ids) for p in window) == size:
                    yield from emitted([window])
                else:  # a negative number marks the partial window; its tokens go along
                    yield from _rows(window, -1 - task, True)

        apply.finish = finish
        return apply

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"], ascending=[False, True])
        pieces = [Piece(r[0], r[1], np.frombuffer(r[7], "<u4"), r[4]) for r in rows.itertuples(index=False, name=None)]
        first = (1 << 62) + (-1 - int(rows.sequence_id.max())) // MERGED_TASKS * SEQUENCES
        return pd.DataFrame([row for n, window in enumerate(filled(pieces, size)) for row in _rows(window, first + n, keep_ids)],
                            columns=rows.columns)

    pieces = cut_lineage(map_records(df, [id_col, text_col], make, schema), "packed")
    task = F.floor((-1 - F.col("sequence_id")) / MERGED_TASKS)
    merged = pieces.where("sequence_id < 0").groupBy(task).applyInPandas(merge, schema)
    packed = pieces.where("sequence_id >= 0").unionByName(merged)
    return packed if keep_ids else packed.drop("ids")

"""Exact byte-pair encoding of whole texts, however long their unsplit parts are.

Ordinary text is encoded directly. A long part that the split pattern leaves in one piece (a
base64 block, text without spaces) would make merging slow, so it is encoded as a tree: its
halves are encoded in parallel and joined, re-encoding a growing window around each join until
the window's first and last tokens agree with both sides. A byte-pair encoding is right exactly
when each pair of neighbouring tokens is, so agreement at both ends makes the join exact.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import cached_property

import regex
import tiktoken
from pyspark.sql import DataFrame

from quarry.llm.batches import map_records

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


class TreeEncoder:
    """Encodes and decodes text with the byte-level vocabulary in ``folder``.

    ``unsplit`` is the length in characters from which one piece is encoded as a tree, ``leaf``
    the length of the tree's leaves, and ``threads`` how many leaves are encoded at once.
    """

    def __init__(self, folder: str, unsplit: int = 4096, leaf: int = 1024, threads: int = 2,
                 ranks_file: str = "byte_bpe_50k.tiktoken"):
        with open(os.path.join(folder, ranks_file), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.end_id = len(self.ranks)
        self.unsplit, self.leaf, self.threads = unsplit, leaf, threads
        self.direct = tiktoken.Encoding("direct", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        self.pieces = regex.compile(SPLIT)
        self.long_run = re.compile(rf"\s*\S{{{unsplit},}}|\s{{{unsplit},}}\S*")

    @cached_property
    def token_bytes(self) -> list[bytes]:
        table = [b""] * (self.end_id + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        table[self.end_id] = END_OF_TEXT.encode()
        return table

    @cached_property
    def token_numbers(self) -> list[str]:
        return [str(i) for i in range(self.end_id + 1)]

    def encode(self, text: str | None) -> list[int]:
        """Token ids of the text; the end-of-text marker inside a text is its own token."""
        if not text:
            return []
        if END_OF_TEXT not in text:
            return self._encode_part(text)
        ids: list[int] = []
        for part in text.split(END_OF_TEXT):
            ids += self._encode_part(part)
            ids.append(self.end_id)
        return ids[:-1]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")

    def _encode_part(self, text: str) -> list[int]:
        if not self._has_long_run(text):
            return self.direct.encode_ordinary(text)
        ids: list[int] = []
        at = 0
        # A change from a visible character to white space always ends a piece, so the text can
        # be cut there without changing the split.
        for run in self.long_run.finditer(text):
            start = run.start()
            while start > at and not text[start].isspace() and not text[start - 1].isspace():
                start -= 1
            ids += self.direct.encode_ordinary(text[at:start])
            for piece in self.pieces.findall(text[start:run.end()]):
                ids += self._encode_piece(piece)
            at = run.end()
        return ids + self.direct.encode_ordinary(text[at:])

    def _has_long_run(self, text: str) -> bool:
        """Whether some run without a change between visible and blank may reach ``unsplit``.

        Such a run covers a whole aligned block of half that length.
        """
        half = self.unsplit // 2
        for start in range(0, len(text) - half + 1, half):
            block = text[start:start + half]
            if block.isspace() or len(block.split(None, 1)[0]) == half:
                return True
        return False

    def _encode_piece(self, piece: str) -> list[int]:
        if len(piece) < self.unsplit:
            return self.whole.encode_ordinary(piece)
        leaves = [piece[i:i + self.leaf] for i in range(0, len(piece), self.leaf)]
        parts = self.whole.encode_ordinary_batch(leaves, num_threads=self.threads)
        while len(parts) > 1:
            joined = [self._join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of both sides' text, from the encodings of each side."""
        size = 4
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            data = b"".join(map(self.token_bytes.__getitem__, left[a:] + right[:b]))
            try:
                window = self.whole.encode_ordinary(data.decode("utf-8"))
            except UnicodeDecodeError:  # the window cuts a character: take one more token
                size += 1
                continue
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            size *= 2


def encode_texts(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text: the id column and ``ids``, an array.

    Null and empty texts give an empty array; repeated rows each keep a row.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def make():
        encoder = TreeEncoder(folder)
        return lambda keys, texts: ((k, encoder.encode(t)) for k, t in zip(keys, texts))

    return map_records(df, [id_col, text_col], make, f"`{id_col}` {id_type}, ids array<int>", max_chars=1_000_000)


def decode_ids(df: DataFrame, folder: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every array of token ids: the id column and ``text``; null gives ''."""
    id_type = df.schema[id_col].dataType.simpleString()

    def make():
        encoder = TreeEncoder(folder)
        return lambda keys, ids: ((k, encoder.decode(i or [])) for k, i in zip(keys, ids))

    return map_records(df, [id_col, ids_col], make, f"`{id_col}` {id_type}, text string", max_chars=1_000_000)


def token_digests(df: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, keeping a digest of each result instead of the result.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (over decimal ids joined by commas) and
    ``decoded_sha256`` (over the decoded text in UTF-8). Null texts count as empty.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def make():
        encoder = TreeEncoder(folder)
        number = encoder.token_numbers.__getitem__

        def apply(keys, texts):
            for key, text in zip(keys, texts):
                ids = encoder.encode(text)
                listed = ",".join(map(number, ids)).encode()
                yield (key, len(ids), hashlib.sha256(listed).hexdigest(),
                       hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return apply

    return map_records(df, [id_col, text_col], make,
                       f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""The texts below are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.alignment import align_tokens, encode_both
from quarry.llm.perfect_hash import PerfectHash, build_block

FOLDER = os.environ["TOKENIZER_DIR"]


def ranges(ids, parts):
    """Id, start and end of each token."""
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip(ids, [0, *ends], ends))


def aligned_one_by_one(texts):
    """Token ids, byte ranges and links of each text, by comparing ranges."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in visible} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in visible)}
    out = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ranges_a, ranges_b = ranges(ids_a, bytes_a), ranges(ids_b, bytes_b)
        links = [(i, j) for i, start_a, end_a in ranges_a for j, start_b, end_b in ranges_b if start_a < end_b and start_b < end_a]
        groups, start = [], 0
        for end in sorted({e for *_, e in ranges_a} & {e for *_, e in ranges_b}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (ranges_a, ranges_b)))
            start = end
        out.append((ids_a, ids_b, links, groups))
    return out


def test_equals_comparing_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 16)
    rng = random.Random(1)
    words = ["where", "unbelievable", "straße", "日本語", "naïve", "x9", "<s>", "<|endoftext|>", "a\tb", "  ", "\n\n", "😀", "<0x41>", "tokenizers"]
    texts = ["".join(rng.choices([*words, " ", " "], k=rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "the same text", "the same text", "q" * 5000]
    rows = [(n // 2, t, "x", 1) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a int").repartition(7)
    want = aligned_one_by_one(texts)
    counts = Counter(link for _, _, links, _ in want for link in links)
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    expected = sorted(
        (r[0], len(a), len(b), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), ";".join(groups))
        for r, (a, b, links, groups) in zip(rows, want))
    assert sorted(map(tuple, align_tokens(df, FOLDER).collect())) == expected
    monkeypatch.setattr(alignment, "TABLE_PAIRS", 64)  # the counts take several tables
    assert sorted(map(tuple, align_tokens(df, FOLDER).collect())) == expected


def test_encodings_are_stored_for_later_passes(spark):
    texts = ["the same text", None, "a▁b", "straße <s>"]
    stored = encode_both(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), FOLDER)
    got = [tuple(np.frombuffer(ids, np.uint16).tolist() for ids in (r["first"], r["second"])) for r in stored.orderBy("id").collect()]
    assert got == [(a, b) for a, b, *_ in aligned_one_by_one(texts)]


def test_no_texts(spark):
    df = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in align_tokens(df, FOLDER).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokens(df.limit(0), FOLDER).count() == 0


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 32, 50_000))
    sizes, bits, placed = build_block(keys)
    hashed = PerfectHash([(sizes, bits)], 0, 1)
    assert (hashed.numbers(placed) == np.arange(len(keys))).all() and hashed.size == len(keys)
    assert len(bits) < len(keys)
    others = hashed.numbers(np.setdiff1d(np.arange(1000), keys))
    assert (others < len(keys)).all()

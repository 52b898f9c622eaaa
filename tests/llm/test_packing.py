import os
import random
import zlib

import numpy as np

from quarry.llm.packing import Packer, Piece, pack_texts
from quarry.llm.tokens import TreeEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


def test_packer_keeps_every_token_and_few_gaps():
    rng = random.Random(3)
    packer = Packer(64, 8, 2)
    docs = {i: np.arange(rng.choice([1, 5, 20, 64, 130])) for i in range(3000)}
    windows = [w for i, ids in docs.items() for w in packer.add(Piece(i, 0, ids, len(ids)))]
    assert len(packer.windows) <= 8
    windows += packer.finish()
    seen = {i: [] for i in docs}
    for window in windows:
        assert sum(len(p.ids) for p in window) <= 64
        for p in window:
            seen[p.doc].append((p.start, p.ids))
    for i, parts in seen.items():
        assert np.array_equal(np.concatenate([ids for _, ids in sorted(parts, key=lambda x: x[0])]), docs[i])
    assert len(windows) * 64 <= 1.02 * sum(map(len, docs.values())) + 64


def test_table_with_odd_rows(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "7"], k=rng.randint(0, 900))), i) for i in range(300)]
    rows += [(300, None, None), (301, "", 0), (302, "x" * 50_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    encoder = TreeEncoder(FOLDER)
    want = {i: encoder.encode(t) + [0] for i, t, _ in rows}
    got, sequences = {}, {}
    for r in pack_texts(df, FOLDER, keep_ids=True).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32 and r.doc_tokens == len(want[r.doc_id])
        got.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: [t for _, ids in sorted(parts) for t in ids] for i, parts in got.items()} == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(map(len, want.values()))
    assert len(sequences) <= -(-total // 1024) + total // 1024 // 50 + 1
    assert pack_texts(df.limit(0), FOLDER).count() == 0

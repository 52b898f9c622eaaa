import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from quarry.llm import repeats
from quarry.llm.jobs import remove_repeated_passages
from quarry.llm.repeats import remove_repeats
from quarry.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for case in range(300):
        data = np.append(rng.integers(1, (3, 5, 255)[case % 3], rng.integers(0, 60)), 0).astype(np.uint8)
        data[:-1][rng.random(len(data) - 1) < 0.1] = 255
        text = bytes(data)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for a, b, n in zip(order, order[1:], common_prefixes(data, order)[1:]):
            assert text[a:a + n] == text[b:b + n] and (text[a + n] != text[b + n] or text[a + n] in (0, 255))


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        covered = [False] * len(d)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                covered[i:i + length] = [True] * length
        spans = sum(c and not before for c, before in zip(covered, [False, *covered]))
        yield len(d), sum(covered), spans, bytes(b for b, c in zip(d, covered) if not c)


@pytest.mark.parametrize("most", [16_384, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5_000)
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdeéñ ☃") for _ in range(n))

    passages = [prose(n) for n in (70, 99, 100, 101, 150, 400)]
    texts = ["".join(rng.choice([prose(rng.randrange(80)), rng.choice(passages), rng.choice(passages)[20:]]) for _ in range(rng.randrange(6)))
             for _ in range(150)]
    texts += [None, "", "a" * 99, "b" * 100, "c" * 101, "ab" * 300, texts[3], texts[3], passages[5]]
    ids = [*range(len(texts) - 2), 3, None]
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, key string")
    got = sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in remove_repeats(df, 100).collect())
    assert got == sorted((str(i), *r) for i, r in zip(ids, brute_force(texts, 100)))
    assert remove_repeats(df.limit(0)).count() == 0


def test_documents_come_with_their_remaining_text(spark, tmp_path):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(450))
    # é and è share their first byte, so the repeated bytes end inside a character.
    texts = ["one:" + passage + "é first", "two;" + passage + "è second", "short " + passage[:399], None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(4)] == ["one:\ufffd first", "two;\ufffd second", texts[2], ""]
    assert [got[i].n_removed for i in range(4)] == [451, 451, 0, 0]
    assert got[0].kept_sha256 == sha256(b"one:\xa9 first").hexdigest()

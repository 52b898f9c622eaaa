import os
import random

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.tokens import TreeEncoder, decode_ids, encode_texts, token_digests

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def small_tree():
    return TreeEncoder(FOLDER, unsplit=16, leaf=4)


def test_long_unsplit_texts_encode_as_the_library_does(library, small_tree):
    rng = random.Random(5)
    letters = "aeiouthnsré日!?.,-019   \n\t'"
    texts = ["a" * 5000, "é" * 333, " " * 100 + "x", "x" + " \n" * 60 + "y  ", "!" * 77, "the" * 900, "日本語" * 50, "'re" * 40]
    texts += ["".join(rng.choice(letters[:rng.randint(3, len(letters))]) for _ in range(rng.randint(1, 400))) for _ in range(400)]
    texts += ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> \n" + "ab" * 40]
    for text in texts:
        ids = small_tree.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert small_tree.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=200))
def test_round_trip(text):
    encoder = test_round_trip.__dict__.setdefault("encoder", None) or TreeEncoder(FOLDER, unsplit=16, leaf=4)
    test_round_trip.encoder = encoder
    assert encoder.decode(encoder.encode(text)) == text


def test_tables_with_odd_rows(spark):
    rows = [(1, "Hello world", 5), (2, None, None), (2, None, None), (3, "", 1), (4, "ab" * 50_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_texts(df, FOLDER)
    assert {(r.doc_id, r.text) for r in decode_ids(encoded, FOLDER).collect()} == {(i, t or "") for i, t, _ in rows}
    digests = token_digests(df, FOLDER)
    assert digests.count() == 5 and digests.limit(0).count() == 0
    assert {r.doc_id: r.n_tokens for r in digests.collect()}[1] == 2

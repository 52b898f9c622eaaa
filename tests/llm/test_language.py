import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.jobs import identify_languages
from quarry.llm.language import Words, fit_language_model, predict_language, viterbi

SAMPLES = {"en": "the quick brown fox jumps over the lazy dog and then it was gone with the wind",
           "de": "der schnelle braune fuchs springt über den faulen hund und dann war er nicht mehr da",
           "ru": "быстрая лиса прыгает через ленивую собаку и потом её уже не было видно"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, lang, " ".join(rng.choices(text.split(), k=40))) for i, (lang, text) in enumerate(list(SAMPLES.items()) * 30)]
    return fit_language_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"))


def test_viterbi_equals_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(40):
        scores = rng.normal(0, 3, (3, 6))
        value = lambda p: sum(scores[k, i] for i, k in enumerate(p)) - 4 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(viterbi(scores, 4.0)) == pytest.approx(max(map(value, itertools.product(range(3), repeat=6))))


def test_texts_left_out_of_the_viterbi_pass_have_one_language(model):
    rng = random.Random(4)
    words = {k: v.split() for k, v in SAMPLES.items()}
    texts = [" ".join(w for _ in range(rng.randint(1, 4)) for w in rng.choices(words[rng.choice(["en", "de", "ru"])], k=rng.randint(1, 9)))
             for _ in range(300)]
    for text, (_, _, spans) in zip(texts, model.predict(texts)):
        own = model.word_scores(Words([text]))
        path = viterbi(own, model.switch)
        want = own[path, np.arange(len(path))].sum() - model.switch * (np.diff(path) != 0).sum()
        got = np.concatenate([[model.languages.index(lang)] * (b - a) for lang, a, b in spans])
        assert own[got, np.arange(len(got))].sum() - model.switch * (np.diff(got) != 0).sum() == pytest.approx(want)


def test_mixed_text_gives_spans(model):
    text = SAMPLES["en"] + " " + SAMPLES["de"] + " " + SAMPLES["ru"]
    (_, score, spans), = model.predict([text])
    assert [s[0] for s in spans] == ["en", "de", "ru"] and 0 < score < 1


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", None), (3, "12 !? €", None), (3, "12 !? €", None), (4, SAMPLES["ru"] * 3000, ""), (5, "ñ", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = predict_language(df, model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got if r.doc_id < 5) == [(1, "und"), (2, "und"), (3, "und"), (3, "und"), (4, "ru")]
    assert all(0 <= r.score <= 1 for r in got) and {r.lang_pred for r in got if r.doc_id == 5} <= set(SAMPLES)
    assert predict_language(df.limit(0), model).count() == 0
    nothing = fit_language_model(df.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert nothing is None and {(r.lang_pred, r.score) for r in predict_language(df, nothing).collect()} == {("und", 0.0)}


def test_held_out_accuracy(spark, sf_mid):
    known = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    got = identify_languages(spark, sf_mid).where("held_out").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("a")).first().a
    assert got >= 0.97

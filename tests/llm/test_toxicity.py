"""The words and grades below are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.toxicity import BUCKETS, features, fit_cumulative_link, fit_severity_model, predict_severity


def test_equal_words_share_features_whatever_the_case_or_place():
    a, b = features(["Grün ist schön", "x schön GRÜN"])
    first, second = set(b[a == 0]), set(b[a == 1])
    assert len(first & second) >= 4 and b.max() < BUCKETS
    assert features([None, "", "12 !"])[0].size == 0


def test_ordered_thresholds_share_weights():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, (4000, 3))
    grades = np.digitize(x @ [2.0, 4.0, 0.0] + rng.logistic(size=4000), [2.0, 5.0])
    weights, thresholds = fit_cumulative_link(*np.nonzero(x), grades, 3, ridge=0)
    assert np.allclose([*weights, *thresholds], [2, 4, 0, 2, 5], atol=0.35)


def test_severity_of_a_small_table(spark):
    rng = random.Random(2)
    words = ["table", "window", "river", "cloud", "garden", "music", "paper", "stone"]
    rows = []
    for i in range(600):
        grade = i % 3 if i % 2 else 0
        rows.append((i, " ".join(rng.choices(words, k=12) + ["zonkish"] * (grade > 0) + ["vrakking"] * (grade > 1)), grade, "x"))
    df = spark.createDataFrame(rows + [(600, None, None, None), (601, "", 0, None), (601, "", 0, None)],
                               "doc_id long, text string, grade int, severity string")
    model = fit_severity_model(df.where("doc_id % 4 != 0"))
    got = {r.doc_id: r for r in predict_severity(df, model).collect()}
    assert all(got[i].grade == g and got[i].toxic == (g > 0) for i, _, g, _ in rows)
    assert got[600].severity == got[601].severity == 0
    assert predict_severity(df, model).count() == 603 and predict_severity(df.limit(0), model).count() == 0
    assert fit_severity_model(df.withColumn("grade", F.lit(0))) is None
    assert {(r.severity, r.grade, r.toxic) for r in predict_severity(df, None).collect()} == {(0.0, 0, False)}


def test_rare_words_of_a_large_vocabulary_count(spark):
    rng = random.Random(3)
    plain, harsh = ([("".join(rng.choices("abcdefghijklmnop", k=9))) + end for _ in range(n)] for n, end in ((300, "a"), (400, "z")))
    rows = [(i, " ".join(rng.choices(plain, k=12) + [harsh[i // 2 % 400]] * (i % 2)), i % 2) for i in range(4000)]
    model = fit_severity_model(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    assert (model.exceeds(harsh)[:, 0] > 0.5).all() and (model.exceeds([" ".join(plain[i:i + 12]) for i in range(280)])[:, 0] < 0.5).all()


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    graded = spark.read.parquet(f"{folder}/documents.parquet").join(
        spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("grade")), "doc_id")
    model = fit_severity_model(graded.where("doc_id % 3 != 0"))
    held = graded.where("doc_id % 3 = 0")
    counts = predict_severity(held, model).drop("grade").join(held, "doc_id").groupBy("grade", "toxic").count().collect()
    n = {(r.grade, r.toxic): r["count"] for r in counts}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) >= 0.8
    assert n.get((0, True), 0) <= 0.002 * n[0, False]

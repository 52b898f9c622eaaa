import os

import corpus_pipeline


def test_stages_clean_a_small_corpus(spark):
    """The documents are made up for the test."""
    def prose(seed, n):
        return " ".join(f"word{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n))

    shared = " ".join(f"passage{i}" for i in range(60))
    texts = {1: prose(1, 200), 2: prose(1, 200), 3: prose(1, 199) + " end", 4: prose(2, 80) + " " + shared, 5: shared + " " + prose(3, 90),
             6: "write to jo@example.org today", 7: None, 8: "", 9: "123 456", 10: prose(4, 40)}
    rows = [(i, t, None if i == 10 else "en", None, len(t or ""), "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, corpus_pipeline.cut_lineage(stage(spark, docs, ""))
        assert docs.columns == before
    left = {r.doc_id: r for r in docs.collect()}
    assert sorted(left) == [1, 4, 5, 6, 10]
    assert left[1].text == texts[1] and left[10].text == texts[10] and left[10].lang == "en"
    assert left[6].text == "write to [EMAIL] today" and left[6].n_chars == len(left[6].text)
    assert "passage30" not in left[4].text and prose(2, 80) in left[4].text and prose(3, 89)[10:] in left[5].text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(left) and all(len(r.ids) == 4 * r.length for r in packed)
    assert os.environ["TOKENIZER_DIR"]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_a_copy_takes_no_other_text_of_its_id_along(spark):
    text = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"other{i}" for i in range(40))
    rows = [(1, text), (2, text + " end"), (2, other), (2, other), (3, None), (None, text), (None, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(1, text), (2, other), (3, None), (None, text), (None, text + " end")], docs.schema).collect()))

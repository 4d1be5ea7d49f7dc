"""Stages of the corpus pipeline on documents without unique ids."""

from corpus_pipeline import drop_near_duplicates, drop_repeated_passages


def test_one_copy_of_every_text_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    near = texts[3] + " more"
    rows = [(1, texts[0], "x"), (1, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "y"), (1, texts[2], "x"),
            (5, texts[3], "x"), (4, near, "x"), (None, near, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = drop_near_duplicates(spark, docs, "")
    assert once.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in once.collect()]
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (None, texts[1]), (1, texts[2]), (4, near)], key=str)
    left = drop_repeated_passages(spark, spark.createDataFrame(once.collect(), docs.schema), "")
    assert sorted(r.text for r in left.collect()) == sorted(t for _, t in kept)

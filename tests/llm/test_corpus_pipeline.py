"""Stages that remove documents tell rows apart even if ids are missing or shared."""

import corpus_pipeline


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_are_removed_one_by_one(spark, documents, tmp_path):
    # Texts made up for this test.
    passage = "one two three four five six seven eight nine ten"
    other = "a quite different text about boats on the wide river in spring"
    third = "nobody expected so many green apples under that old garden wall"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents([(None, f"so {passage}"), (None, other), (5, passage), (5, third)])
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and rows_of(clean) == sorted([(None, other), (5, third)], key=str)

    docs = documents([(7, other), (3, other), (None, other), (7, third), (None, passage), (None, passage), (3, other)])
    once = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert once.columns == docs.columns and rows_of(once) == sorted([(3, other), (7, third), (None, passage)], key=str)

import corpus_pipeline
from quayside.llm.common import stored
from tests.llm.cases import SCHEMA, documents, empty


def tables(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(0, 1), (5, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    tables(spark, documents(spark), scratch)
    docs = documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch))
        assert docs.schema.simpleString() == documents(spark).schema.simpleString(), name
    # Documents 1, 3 and 4 repeat 0 and 2.
    assert {r["doc_id"] for r in docs.collect()} == {0, 2, 5, 6, 7, 8, 9, None}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == {0, 2, 5, 6, 7, 8, 9, None}


def test_one_row_of_each_near_duplicate_group_stays(spark, scratch):
    # Made-up texts; ids repeat, are shared by unlike texts, or are missing.
    one, two, three = (" ".join(f"{w}{k}" for k in range(40)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([(1, one), (2, two), (None, three)], docs.schema).collect())
    )


def test_empty_tables(spark, scratch):
    tables(spark, spark.createDataFrame([], SCHEMA), scratch)
    assert corpus_pipeline.run(spark, scratch).count() == 0

import random

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import quality
from tests.llm.cases import SCHEMA, documents, empty

VOCABULARY = "the river ran past old mills where people worked all day making cloth for distant towns".split()


def corpus(spark, n):
    """Made-up prose, and made-up junk that shouts or repeats itself."""
    random.seed(n)
    rows, labels = [], []
    for i in range(n):
        words = random.choices(VOCABULARY, k=random.randint(20, 90))
        good = i % 4 > 0
        text = " ".join(words) + "." if good else "!! ".join(words).upper() if i % 8 else " ".join(w for w in words for _ in "ab")
        rows.append((i, text, "en", f"s{i % 5}", len(text), None, None, None))
        labels.append((i, int(good) if i % 3 else None))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_accuracy_on_documents_without_labels(spark):
    docs, labels = corpus(spark, 600)
    model = quality.train(docs, labels, rows=200)
    rows = quality.with_quality(docs, model).where("doc_id % 3 = 0").collect()
    assert np.mean([(r["quality_score"] >= quality.LEAST_QUALITY) == (r["doc_id"] % 4 > 0) for r in rows]) > 0.97


def test_views_teach_each_other():
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 600)
    signal = (2 * truth - 1)[:, None]
    one = np.hstack([signal * 3 + rng.normal(size=(600, 1)), np.ones((600, 1))])
    two = np.hstack([rng.normal(size=(600, 30)) + 0.3 * signal, np.ones((600, 1))])
    views = one, two
    known, rest = [v[:40] for v in views], [v[40:] for v in views]
    models = [
        quality.cotrain(known, truth[:40], lambda *weights: quality.taught_sums(rest, *weights), rounds) for rounds in (0, 3)
    ]
    right = [np.mean((two[40:] @ m.page > 0) == truth[40:]) for m in models]
    assert right[1] > right[0]


def test_sums_over_all_rows_equal_those_of_one_table(spark):
    docs, labels = corpus(spark, 90)
    table = quality.stored(quality.features(quality.with_labels(docs.repartition(7), labels.limit(0), 10)))
    rng = np.random.default_rng(2)
    weights = [[rng.normal(size=n) * 3 for n in (quality.TEXT_FEATURES, quality.PAGE_FEATURES)] for _ in range(2)]
    rows = table.collect()
    views = quality.unpacked([bytes(r["text_row"]) for r in rows], [bytes(r["page_row"]) for r in rows])
    wanted = quality.taught_sums(views, *weights)
    for pair, values in zip(quality.pooled_sums(table, *weights), wanted):
        for found, value in zip(pair, values):
            assert found[0] == value[0]
            assert np.allclose(found[1], value[1]) and np.allclose(found[2], value[2])
    assert wanted[0][0][0] + wanted[0][1][0] > 0


def test_a_source_without_labels_is_learnt_from_the_exchange(spark):
    # Made-up pages: only source s0 has labels; those of "rare" are all junk.
    docs, labels = corpus(spark, 800)
    rare = F.when(F.col("doc_id") % 4 == 0, "rare").otherwise("common")
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 400, "s0").otherwise(rare))
    labels = labels.where("doc_id < 400")
    rare_place = quality.bucket("rare", quality.SOURCES)
    alone, taught = (quality.train(docs, labels, rounds=n).page[rare_place] for n in (0, 3))
    assert alone == 0 and taught < -0.1


def test_repeated_ids_and_clashing_columns(spark):
    docs, labels = corpus(spark, 60)
    same = docs.withColumn("doc_id", F.lit(1).cast("long")).withColumn("label", F.lit("clash")).withColumn("quality", F.lit(3))
    both = same.unionByName(docs.withColumn("label", F.lit("clash")).withColumn("quality", F.lit(3)))
    table = quality.features(quality.with_labels(both, labels, 100))
    assert table.count() == 120
    assert quality.with_quality(both, quality.train(both, labels)).count() == 120


def test_odd_rows(spark):
    docs, labels = corpus(spark, 60)
    model = quality.train(docs, labels)
    assert quality.with_quality(documents(spark), model).where("quality_score between 0 and 1").count() == 11
    assert quality.with_quality(empty(spark), model).count() == 0
    for some in (labels.limit(0), labels.where("quality = 1")):
        scores = quality.with_quality(docs, quality.train(docs, some)).select("quality_score").distinct().collect()
        assert len(scores) == 1 and scores[0][0] > 0.99
    assert quality.train(empty(spark), labels.limit(0)) is not None

import random

from pyspark.sql import functions as F

from quayside.llm import minhash
from tests.llm.cases import documents, empty


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_likeness_follows_the_shared_shingles(spark):
    random.seed(3)
    pairs = []
    for k in range(60):
        words = [str(random.randrange(10**6)) for _ in range(random.choice([40, 150, 900]))]
        other = words[: len(words) * (k % 7) // 6] + [str(random.randrange(10**6)) for _ in range(50)]
        pairs.append((k, " ".join(words), " ".join(other)))
    df = spark.createDataFrame(pairs, "k int, a string, b string")
    rows = df.select(
        "k", minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))).alias("near")
    ).collect()
    errors = []
    for r in rows:
        a, b = (shingles(t) for t in pairs[r["k"]][1:])
        errors.append(r["near"] - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    rows = minhash.fingerprints(documents(spark)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert len(rows) == 11 and all(len(p) == minhash.BINS // minhash.PER_INTEGER for p in prints.values())
    assert prints[0] == prints[1] != prints[5]
    assert prints[2] == prints[3] == prints[4]
    assert minhash.fingerprints(empty(spark)).count() == 0


def test_no_python_runs(spark):
    plan = minhash.fingerprints(documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

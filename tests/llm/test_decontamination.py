import random
import re

from quayside.llm import decontamination
from tests.llm.cases import documents, empty

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(CAPITALS))


def expected(texts, items):
    """(words, words hit, items) of each text, by trying every window."""
    windows = {}
    for item, text in items:
        tokens = split(text)
        width = min(10, len(tokens))
        for i in range(len(tokens) - width + 1) if tokens else ():
            windows.setdefault(tuple(tokens[i : i + width]), set()).add(str(item))
    out = []
    for text in texts:
        tokens, hit, found = split(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(tokens) - width + 1):
                if held := windows.get(tuple(tokens[i : i + width])):
                    found |= held
                    hit |= set(range(i, i + width))
        out.append((len(tokens), len(hit), sorted(found)))
    return out


def found(spark, docs, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    spans = decontamination.shared_spans(docs, table)
    rows = spans.withColumn("n_hit", decontamination.covered_words(spans["spans"])).collect()
    return [(r["doc_id"], (r["n_words"], r["n_hit"], r["items"])) for r in rows]


def test_every_shared_window_is_found(spark):
    # Few different words, so that windows overlap, repeat and nearly match.
    random.seed(5)
    letters = ["a", "B", "é", "É", "7", "ΑΣ"]

    def text(n, words=letters):
        return "".join(random.choice(words) + random.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    same = text(30)
    items = [(i, text(random.choice([10, 11, 14, 25]), letters[:4])) for i in range(12)] + [(3, same), (40, same)]
    texts = [text(random.choice([0, 5, 10, 80, 300]), letters[:4]) for _ in range(40)]
    texts += [f"{text(20)} {t[k:]} {text(9)}".upper() for _, t in items for k in (0, 6, 30)] + [None, "", "...", same]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert [row for _, row in sorted(found(spark, docs, items))] == expected(texts, items)


def test_items_of_few_words(spark):
    items = [(1, "one"), (2, "Two, three"), (3, "a b c d e f g h i"), (4, ""), (5, None), (6, "a b c d"), (7, "a b c d e f g h i j k")]
    texts = ["one two one", "two  THREE four", "x a b c d e f g h i y", "a b c e", "a b c d", "", "b c d e f g h i j k"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row for _, row in sorted(found(spark, docs, items))] == expected(texts, items)


def test_odd_rows_and_plan(spark):
    items = [(1, "jumps over the lazy dog and runs into the dark green")]
    rows = found(spark, documents(spark), items)
    texts = {r["doc_id"]: r["text"] for r in documents(spark).collect()}
    assert dict(rows) == dict(zip(texts, expected(texts.values(), items))) and len(rows) == len(texts)
    twice = documents(spark).unionByName(documents(spark))
    assert sorted(map(str, found(spark, twice, items))) == sorted(map(str, rows * 2))
    assert found(spark, empty(spark), items) == []
    assert {row[1:] for _, row in found(spark, documents(spark), []) if row[1] or row[2]} == set()
    table = spark.createDataFrame(items, "item_id long, text string")
    plan = decontamination.shared_spans(documents(spark), table)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    rows = decontamination.contaminated_documents(spark, folder).collect()
    wanted = dict(zip(texts, expected(texts.values(), items)))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in rows} == {
        k: (n, hit, len(held)) for k, (n, hit, held) in wanted.items()
    }
    assert any(r["contaminated"] for r in rows)

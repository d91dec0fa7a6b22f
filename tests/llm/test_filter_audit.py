import random
from itertools import permutations

from quayside.llm import filter_audit
from tests.llm.cases import documents, empty

SPACE = " \t\n\v\f\r"
LABELS = "doc_id long, quality int, toxic int"


def split(text):
    for sign in SPACE[1:]:
        text = text.replace(sign, " ")
    return [w for w in text.split(" ") if w]


def expected(docs, labels):
    """Every order walked through step by step. ``docs``: (id, text, part)."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    rows = []
    for key, text, part in docs:
        text = text or ""
        words, fails = split(text), set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
            fails.add("C")
        if set(text) & set("#$%&*|"):
            fails.add("D")
        same = [other for other, copy, _ in docs if (copy or "") == text and other is not None]
        if (key is None and same) or any(key is not None and other < key for other in same):
            fails.add("E")
        rows.append((key, part or "", fails))
    out = []
    for part in {p for _, p, _ in rows}:
        own = [(key, fails) for key, p, fails in rows if p == part]
        removed_at = {name: 0 for name in "ABCDE"}
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(key, fails) for key, fails in left if name in fails]
                left = [(key, fails) for key, fails in left if name not in fails]
                removed_at[name] += len(gone)
                failing = sum(name in fails for _, fails in own)
                alone = sum(fails == {name} for _, fails in own)
                lost = [sum(key in some for key, _ in gone) for some in (good, toxic)]
                steps.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, *lost))
        out += [(*row, removed_at[row[1][row[2] - 1]]) for row in steps]
    return sorted(out)


def audited(spark, docs, labels):
    return sorted(map(tuple, filter_audit.filter_interactions(docs, spark.createDataFrame(labels, LABELS)).collect()))


def test_every_order_equals_a_walk_through_it(spark):
    random.seed(3)
    rows = []
    for i in range(90):
        n = random.choice([3, 199, 200, 260])
        words = [f"w{k if random.random() < 0.8 else 1}" for k in range(n)] if i % 3 else ["same", "word\tThe"] * (n // 2)
        text = random.choice([" ", "\n "]).join(words) + random.choice(["", "$", " SHOUTED" * 9])
        rows.append((i * 7 % 90, text, random.choice(["en", "de", None])))
    rows += [(100 + k, rows[k % 7][1], "en") for k in range(30)] + [(200, None, "fr"), (201, "", "fr"), (None, "", "fr")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 130, 2)] + [(0, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    assert audited(spark, docs, labels) == expected(rows, labels)


def test_odd_rows(spark):
    twice = documents(spark).unionByName(documents(spark))
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in twice.collect()]
    assert audited(spark, twice, [(0, 1, 0), (None, 1, 1)]) == expected(rows, [(0, 1, 0)])
    assert audited(spark, empty(spark), []) == []
    assert len(audited(spark, documents(spark), [])) == 2 * 600

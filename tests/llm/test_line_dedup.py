from quayside.llm import line_dedup
from tests.llm.cases import SCHEMA, documents, empty


def made(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, "clash", 7, "r") for i, (s, t) in enumerate(rows)], SCHEMA)


def test_lines_frequent_within_a_host_go(spark):
    # Made-up pages: a menu on all pages of host a, the same line rare on host b.
    rows = [("a", f"Menu\nStory {k}\n\n Menu \nEnd") for k in range(20)]
    rows += [("b", f"Page {k}") for k in range(30)] + [("b", "Menu\nOther")]
    rows += [("a", "Menu"), (None, "Menu\nx"), ("a", None)]
    cleaned = line_dedup.drop_boilerplate(made(spark, rows), ratio=0.5)
    assert cleaned.columns == made(spark, rows[:1]).columns
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert [texts[k] for k in range(20)] == [f"Story {k}\n" for k in range(20)]
    assert {k: texts[k] for k in range(20, 54)} == {k: rows[k][1] for k in range(20, 54)}


def test_copies_of_a_page_count_once(spark):
    rows = [("a", "Same\nText")] * 50 + [("a", f"Page {k}") for k in range(10)]
    cleaned = line_dedup.drop_boilerplate(made(spark, rows), ratio=0.3)
    assert {r["text"] for r in cleaned.collect()} == {t for _, t in rows}


def test_near_copies_of_a_page_count_once(spark):
    # Made-up reprints of one article, each with a line and a word of its own.
    article = [" ".join(f"w{line}x{k}" for k in range(30)) for line in range(12)]
    rows = [("a", "\n".join([*article, f"Reprint {k}", f"{article[k % 12]} edited{k}"])) for k in range(60)]
    rows += [("a", f"Menu of the site\nStory {k} tells of {k * k} things and {k + 7} more") for k in range(140)]
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(made(spark, rows), ratio=0.1).collect()}
    assert [texts[k] for k in range(60)] == [t for _, t in rows[:60]]
    assert [texts[k] for k in range(60, 200)] == [t.split("\n")[1] for _, t in rows[60:]]


def test_hosts_of_every_size_lose_boilerplate(spark):
    # Made-up pages: a menu everywhere, and a saying on two pages of each host.
    rows = [(f"h{n}", f"Menu\nStory {k}" + "\nSaying" * (k < 2)) for n in (4, 9, 60) for k in range(n)]
    rows += [("h2", "Menu\nStory 1"), ("h2", "Menu\nStory 2")]
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(made(spark, rows)).collect()}
    assert texts == {k: t if h == "h2" else t.removeprefix("Menu\n") for k, (h, t) in enumerate(rows)}


def test_odd_rows_and_plan(spark):
    cleaned = line_dedup.drop_boilerplate(documents(spark))
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, documents(spark).collect()))
    assert line_dedup.drop_boilerplate(empty(spark)).count() == 0
    plan = cleaned._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_template_heavy_hosts_lose_their_template(spark):
    # Made-up pages: 200 words of template, and a line of their own of 200 to 4 words.
    template = [" ".join(f"t{line}x{k}" for k in range(20)) for line in range(10)]
    own = {f"h{n}": n for n in (200, 50, 20, 4)}
    rows = [(h, "\n".join([*template, " ".join(f"own{i}y{k}" for k in range(n))])) for h, n in own.items() for i in range(90)]
    texts = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(made(spark, rows)).collect()}
    assert texts == {k: t.split("\n")[-1] for k, (_, t) in enumerate(rows)}

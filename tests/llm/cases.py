"""Small made-up documents with odd rows, shared by the operator tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, rank int, row string"

# Columns ids, rank and row clash with names that operators use inside.
TEXTS = [
    "The quick brown fox jumps over the lazy dog and runs into the dark green wood.",
    "The quick brown fox jumps over the lazy dog and runs into the dark green wood.",
    "",
    None,
    "   \n\t ",
    "one",
    "it's <|endoftext|> Été İstanbul 日本語\U0001f600 \x1c x y 12,5",
    "word " * 3000,
    "x" * 20000,
    "Line a\nLine b\n\nLine a",
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "clash", 7, "r") for i, t in enumerate(texts)]
    rows.append((None, "no id", None, None, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)

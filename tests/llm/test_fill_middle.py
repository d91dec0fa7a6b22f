import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import fill_middle
from tests.llm.cases import documents, empty

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(key, text, cut_percent=50):
    """(units, form, characters of prefix and middle, output), piece by piece."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or three % 100 >= cut_percent:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, cut_percent=50):
    made = fill_middle.restore_texts(fill_middle.fill_in_middle(docs, cut_percent).withColumn("copy", F.col("output")))
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "copy", "restored")
    rows = sorted(str(tuple(r[c] for c in columns)) for r in made.collect())
    wanted = [(r["doc_id"], *expected(r["doc_id"], r["text"], cut_percent), r["text"] or "") for r in docs.collect()]
    assert rows == sorted(map(str, wanted))


def made_texts():
    random.seed(7)
    parts = ["a", "bc", "é", "日本", "\U0001f600", " ", "\n\n", "\t", "\xa0", "<", ">", "<S", "P>", "M"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(300)]
    return texts + ["<P>", "a <M> b", "x<S>", "<", "<P", "S>", " ", " x", "x ", "long é " * 5000]


def test_texts_are_cut_and_restored(spark):
    docs = spark.createDataFrame(list(enumerate(made_texts())), "doc_id long, text string").coalesce(2)
    check(docs)
    check(docs, 100)


@pytest.mark.parametrize("slice_bytes", [1, 40])
def test_slices_of_any_size(slice_bytes, monkeypatch):
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", slice_bytes)
    texts, restored = made_texts(), []
    for row, end, flat, bounds in fill_middle.text_slices(pa.array(texts)):
        draws = np.random.default_rng(row).integers(0, 1 << 32, (end - row, 4))
        made = fill_middle.cut(flat, bounds, draws, 90, 50)
        forms = np.array(made["form"].to_pylist(), object)
        for a, b, output, ends in fill_middle.text_slices(made["output"]):
            restored += fill_middle.joined(output, ends, forms[a:b]).to_pylist()
    assert restored == texts


def test_odd_rows(spark):
    check(documents(spark))
    check(documents(spark), 100)
    check(documents(spark).unionByName(documents(spark)))
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(empty(spark))).count() == 0


def test_an_output_without_its_marks_is_refused(spark):
    broken = spark.createDataFrame([("no marks", "psm")], "output string, form string")
    with pytest.raises(Exception, match="three marks"):
        fill_middle.restore_texts(broken).collect()

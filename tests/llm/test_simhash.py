import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from quayside.llm import simhash
from quayside.llm.common import stored
from tests.llm.cases import documents, empty


def plain(text):
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [
        xxhash.xxh64(" ".join(words[k : k + 4]).encode(), seed=42).intdigest() for k in range(max(1, len(words) - 3))
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_way(spark):
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark).collect()}
    rows = simhash.fingerprints(documents(spark)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == {i: plain(t) for i, t in texts.items()}
    assert len(rows) == len(texts)


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_some_mask_avoids_any_positions(radius):
    masks = simhash.covering_masks(radius)
    random.seed(radius)
    chosen = list(combinations(range(64), radius)) if radius < 3 else [random.sample(range(64), 4) for _ in range(20000)]
    assert all(any(not any(m >> p & 1 for p in at) for m in masks) for at in chosen)


def reachable(prints, radius):
    found = {}
    for i in sorted(prints):
        if i in found:
            continue
        found[i], todo = i, [i]
        while todo:
            a = todo.pop()
            for j in prints:
                if j not in found and (prints[a] ^ prints[j]).bit_count() <= radius:
                    found[j] = i
                    todo.append(j)
    return found


@pytest.mark.parametrize("entry_limit,radius", [(4096, 4), (8, 4), (8, 3)])
def test_components_equal_a_search_of_all_pairs(spark, entry_limit, radius):
    random.seed(entry_limit)
    prints = {}
    for centre in range(12):
        value = random.getrandbits(64)
        for _ in range(random.choice([1, 4, 30])):
            flips = sum(1 << b for b in random.sample(range(64), random.randint(0, 4)))
            prints[len(prints)] = value ^ flips
            value ^= flips if random.random() < 0.2 else 0
    df = stored(
        spark.createDataFrame([(i, simhash.signed(v)) for i, v in prints.items()], "doc_id long, fingerprint long")
    )
    rows = simhash.components(df, radius, entry_limit=entry_limit).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == reachable(prints, radius)
    assert len(Counter(r["component_id"] for r in rows)) > 5


def test_odd_rows(spark):
    rows = simhash.components(stored(simhash.fingerprints(documents(spark)))).collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 11 and found[1] == 0 and found[3] == found[4] == 2
    assert simhash.components(stored(simhash.fingerprints(empty(spark)))).count() == 0

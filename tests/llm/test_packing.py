import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import packing
from quayside.llm.bpe import vocabulary
from quayside.llm.common import stored
from tests.llm.cases import documents, empty


def fewest(lengths, capacity):
    """Least number of sequences, by trying all fillings."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i in sorted({r: i for i, r in enumerate(rooms) if r >= lengths[k]}.values()):
            place(k + 1, [*rooms[:i], rooms[i] - lengths[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def filled(histogram, capacity):
    """Checks a plan and gives the contents of its sequences."""
    sequences, ranks = defaultdict(list), defaultdict(list)
    for length, rank, count, first, each, offset in packing.plan(histogram, capacity):
        ranks[length].extend(range(rank, rank + count))
        for k in range(count):
            sequences[first + k // each].append((offset + k % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_whole_and_near_the_optimum(seed):
    random.seed(seed)
    capacity = random.choice([10, 17, 30])
    lengths = [random.randint(1, capacity) for _ in range(random.randint(1, 9))]
    used = len(filled(Counter(lengths), capacity))
    assert used <= fewest(lengths, capacity) + 1


@pytest.mark.parametrize("seed", range(40))
def test_fixed_sets_do_not_cost_a_sequence(seed):
    random.seed(seed)
    capacity = 20
    lengths = [random.randint(3, capacity) for _ in range(8)]
    counts = Counter(lengths)
    companion = packing.dominating(sorted(counts), counts, capacity)
    if companion is None:
        return
    rest = sorted(lengths)
    rest.pop()
    if companion:
        rest.remove(companion)
    assert fewest(rest, capacity) + 1 == fewest(lengths, capacity)


def test_plan_size_follows_lengths_not_pieces():
    random.seed(1)
    small = {n: random.randint(1, 9) for n in range(1, 200)}
    large = {n: c * 10**6 for n, c in small.items()}
    assert len(packing.plan(large, 256)) < 20 * len(large)


def test_documents_are_packed_whole(spark):
    library, capacity = Tokenizer.from_str(vocabulary()), 64
    rows = packing.pack(stored(packing.pieces(documents(spark), vocabulary(), capacity)), capacity).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark).collect()}
    made, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(made[r["doc_id"]]) and r["length"] == len(ids)
        made[r["doc_id"]] += ids
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert made == {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity


def test_empty_table(spark):
    assert packing.pack(stored(packing.pieces(empty(spark), vocabulary()))).count() == 0

import numpy as np
from tokenizers import Tokenizer

from quayside.llm import bpe
from tests.llm.cases import documents, empty


def test_ids_and_decoded_text_equal_the_librarys(spark):
    spec = bpe.vocabulary()
    library = Tokenizer.from_str(spec)
    rows = bpe.encode_texts(documents(spark), spec, decode=True).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert r["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_a_full_word_cache_changes_nothing(monkeypatch):
    library = Tokenizer.from_str(bpe.vocabulary())
    monkeypatch.setattr(bpe, "CACHE_BYTES", 60 * bpe.WORD_BYTES)
    coder = bpe.Encoder(bpe.vocabulary())
    texts = [" ".join(f"common{k % 7} Word{k * n}" for k in range(40)) for n in range(60)]
    for n in range(0, 60, 5):
        found = [ids.tolist() for ids in coder.encode(texts[n : n + 5])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts[n : n + 5]]
        assert len(coder.numbers) < 60 + 250
    coder.trim()
    assert {f"common{k}" for k in range(7)} <= set(coder.numbers)


def test_empty_table(spark):
    assert bpe.encode_texts(empty(spark), bpe.vocabulary()).count() == 0


def one_by_one(word, merges):
    """The plain way: merge the first pair of lowest rank until none is left."""
    parts = [*word[:-1], word[-1] + "$"]
    while True:
        found = [(merges.index([a, b]), k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if [a, b] in merges]
        if not found:
            return parts
        _, k = min(found)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def test_merges_whose_result_serves_an_earlier_merge():
    # "ab" arises at rank 3 but already merges with "c" at rank 1.
    merges = [["bc", "a"], ["ab", "c"], ["a", "a"], ["a", "b"], ["b", "c"], ["abc", "ab"], ["aa", "a$"]]
    vocab = {}
    for letter in bpe.byte_letters():
        vocab.setdefault(letter, len(vocab))
        vocab.setdefault(letter + "$", len(vocab))
    for a, b in merges:
        for part in (a, b, a + b):
            vocab.setdefault(part, len(vocab))
    names = {i: n for n, i in vocab.items()}
    index = bpe.PairIndex(vocab, merges, "$")
    words = ["abcabca", "aaaaaa", "aaa", "abcabcabc", "bca", "a", "abcaabca"]
    ids, counts = index.encode([w.encode() for w in words])
    made = np.split([names[i] for i in ids.tolist()], np.cumsum(counts)[:-1])
    assert [m.tolist() for m in made] == [one_by_one(w, merges) for w in words]

from tokenizers import Tokenizer, models, pre_tokenizers

from quayside.llm import token_counts
from quayside.llm.bpe import split_words
from tests.llm.cases import documents, empty


def test_counts_equal_a_viterbi_search_by_the_tokenizers_library(spark):
    scores = token_counts.unigram_scores()
    octets = [(f"<0x{b:02X}>", -1000.0) for b in range(256)]
    vocab = [("<unk>", 0.0), *octets, *scores.items()]
    library = Tokenizer(models.Unigram(vocab, 0, True))
    rows = token_counts.count_tokens(documents(spark), scores).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        words = split_words(texts[r["doc_id"]])
        assert r["n_words"] == len(words)
        expected = {w: len(library.encode(token_counts.WORD_START + w).ids) for w in set(words)}
        assert r["n_tokens"] == sum(expected[w] for w in words)


def test_prefixes_are_scored_once():
    trie = token_counts.PrefixTrie({"▁a": -1.0, "b": -1.0, "c": -1.0, "bc": -1.5, "▁": -3.0})
    assert [trie.insert(w) for w in ("abc", "abcb", "ab")] == [2, 3, 2]
    assert len(trie.score) == 1 + len("▁abcb")


def test_empty_table(spark):
    assert token_counts.count_tokens(empty(spark), {"a": -1.0}).count() == 0

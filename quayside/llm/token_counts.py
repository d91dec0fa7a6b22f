"""Token counts of whole texts under a unigram vocabulary.

A text's pre-tokens are its runs between white space, each written with the
word-start sign in front. The distinct pre-tokens of a batch go into a trie.
Each node holds the best unigram score of the prefix it spells and the number
of tokens that score takes, worked out once from the nodes above it however
many words share the prefix. The node where a word ends thus holds its count,
and a text's count is the sum over its words.

Scores follow Zipf's law on the vocabulary's own order (the k-th piece has
probability 1/k over the sum of these), as the file ranks pieces instead of
giving probabilities. A character that no piece spells counts one token per
UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.bpe import split_words
from quayside.llm.common import Rows, emit, read, slices, texts

PIECES = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_NODES = 1_500_000


def unigram_scores(folder: str | None = None, name: str = PIECES) -> dict[str, float]:
    """Log probability of each ordinary piece of a vocabulary file; the folder
    defaults to TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {p: -math.log(k) - total for k, p in enumerate(pieces, 1)}


class PrefixTrie:
    """Forward scores and token counts by prefix.

    Words are numbered as they first appear. The trie and the numbers live as
    long as the Python worker; past a fixed number of nodes they start anew,
    which costs time, never results.
    """

    def __init__(self, scores: dict[str, float]):
        self.pieces = scores
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.score = [0.0]
        self.tokens = [0]
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.counts = np.empty(0, np.int64)

    def insert(self, word: str) -> int:
        """Adds a word and gives the token count stored where it ends."""
        word = WORD_START + word
        children, score, tokens, pieces = self.children, self.score, self.tokens, self.pieces
        path = [0]
        for end, letter in enumerate(word, 1):
            node = children.get((path[-1], letter))
            if node is None:
                best, count = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is not None and score[path[start]] + piece > best:
                        best, count = score[path[start]] + piece, tokens[path[start]] + 1
                if letter not in pieces and score[path[-1]] + self.unknown > best:
                    best = score[path[-1]] + self.unknown
                    count = tokens[path[-1]] + len(letter.encode())
                node = len(score)
                children[path[-1], letter] = node
                score.append(best)
                tokens.append(count)
            path.append(node)
        return tokens[path[-1]]

    def count(self, batch: list[str]) -> Iterator[tuple[int, int]]:
        """(words, tokens) of each text."""
        for part in slices(batch):
            if len(self.score) > CACHED_NODES:
                self.clear()
            number = self.numbers.__getitem__
            numbered = [np.fromiter(map(number, split_words(text)), np.int32) for text in part]
            fresh = [self.insert(w) for w in islice(self.numbers, len(self.counts), None)]
            self.counts = np.concatenate((self.counts, np.array(fresh, np.int64)))
            for words in numbered:
                yield len(words), int(self.counts[words].sum())


_tries: dict[int, PrefixTrie] = {}


def count_tokens(
    df: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_words, n_tokens) of every text.

    One row per input row, repeated rows included; null and empty texts have
    no tokens. The vocabulary goes to the executors; its size is that of its
    file, whatever the corpus.
    """
    source = texts(df, id_col, text_col)
    sent = df.sparkSession.sparkContext.broadcast(scores)
    key_of = hash(frozenset(scores.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key_of not in _tries:
            _tries[key_of] = PrefixTrie(sent.value)
        trie = _tries[key_of]
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("n_words", pa.int64()), ("n_tokens", pa.int64())])
            counted = zip(batch.column(0).to_pylist(), trie.count(batch.column(1).to_pylist()))
            yield from emit(Rows(schema), (((key, *counts), 0) for key, counts in counted))

    id_type = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {id_type}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return count_tokens(read(spark, tables_dir, "documents"), unigram_scores())

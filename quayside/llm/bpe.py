"""Byte-pair encoding and decoding of whole texts with a vocabulary file.

The distinct words of a batch of texts are encoded together. All of them lie
in one symbol array; an index maps every mergeable pair to its positions.
Merge ranks that occur are applied in ascending order, each to all its
positions at once, and only the lists of the neighbouring pairs change. A
text's ids are then the ids of its words in order.

Memory is bounded by a slice of texts and a word cache, which the Python worker
keeps between tasks. When the cache is over its size in bytes, only the words
stay that came up most; that costs time, never results.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import Rows, emit, read, slices, texts

WORD_VOCABULARY = "word_bpe_49k.json"
#: Memory for encoded words that a Python worker keeps, and what one takes
#: besides its letters.
CACHE_BYTES = 48 << 20
WORD_BYTES = 300
#: Characters of texts whose new words are encoded together. Every merge costs
#: about the same for one word as for thousands, so few large steps are cheap.
STEP_CHARS = 4 << 20
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS_ONLY_PYTHON_SPLITS = re.compile("[\x1c-\x1f]")
# Letters and signs below this range have had fixed properties and no
# compositions for all Unicode versions in use.
STABLE = re.compile("[\x00-\u024f]*")


def split_words(text: str) -> list[str]:
    """The runs between Unicode white space."""
    if SEPARATORS_ONLY_PYTHON_SPLITS.search(text):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, extra = [], 256
    for b in range(256):
        if b in shown:
            letters.append(chr(b))
        else:
            letters.append(chr(extra))
            extra += 1
    return letters


class PairIndex:
    """Encodes many words at once with one merge table."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = max(vocab.values()) + 1
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        ranks = np.arange(len(pairs))
        first_use = np.full(self.size, len(pairs))
        np.minimum.at(first_use, self.left, ranks)
        np.minimum.at(first_use, self.right, ranks)
        # A merge whose result already takes part in a merge of lower rank:
        # that one then comes first, before further merges in the same word.
        self.early = first_use[self.result] < ranks
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where there is none."""
        wanted = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-empty words in a row, and their number per word."""
        if not words:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        ends = np.cumsum([len(w) for w in words])
        starts = np.concatenate(([0], ends[:-1]))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[flat]
        symbols[ends - 1] = self.final[flat[ends - 1]]
        after = np.arange(1, len(flat) + 1, dtype=np.int32)
        after[ends - 1] = -1
        before = np.arange(-1, len(flat) - 1, dtype=np.int32)
        before[starts] = -1

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[after[at]])
            known = ranks >= 0
            at, ranks = at[known], ranks[known]
            if not len(at):
                return
            if len(at) > 1:
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for k, rank in enumerate(ranks[cuts[:-1]].tolist()):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(at[cuts[k] : cuts[k + 1]])

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            a, b = self.left[rank], self.right[rank]
            at = at[(symbols[at] == a) & (after[at] >= 0) & (symbols[after[at]] == b)]
            if not len(at):
                continue
            if self.early[rank]:
                word = np.searchsorted(ends, at, side="right")
                first = np.concatenate(([True], word[1:] != word[:-1]))
                if not first.all():
                    positions[rank] = [at[~first]]
                    heapq.heappush(active, rank)
                at = at[first]
            elif a == b and len(at) > 1:
                # In a run such as aaa the pairs overlap: take every second.
                begins = np.concatenate(([True], at[1:] != after[at[:-1]]))
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            eaten = after[at]
            beyond = after[eaten]
            symbols[at] = self.result[rank]
            symbols[eaten] = -1
            after[at] = beyond
            inside = beyond >= 0
            before[beyond[inside]] = at[inside]
            previous = before[at]
            index(np.concatenate((previous[previous >= 0], at[inside])))

        alive = symbols >= 0
        return symbols[alive].astype(np.uint32), np.add.reduceat(alive, starts, dtype=np.int64)


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` that begin at ``starts``, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + counts, counts) + np.arange(total)]


class Encoder:
    """Texts to ids and back, as the vocabulary file's own library gives them
    without special tokens around a text."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        loaded = json.loads(spec)
        model = loaded["model"]
        self.library = Tokenizer.from_str(spec)
        self.pairs = PairIndex(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.pattern = regex.compile(loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {**model["vocab"], **self.special}
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        self.forget()

    def forget(self) -> None:
        """Empties the word cache: words are numbered as they first appear."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)
        self.bytes = 0

    def trim(self) -> None:
        """Keeps the words used most often, up to half of the cache; words that
        came up only once go. Older uses count half."""
        words, uses = list(self.numbers), self.uses
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + WORD_BYTES
        order = np.argsort(-uses, kind="stable")
        order = order[uses[order] > 1]
        kept = order[np.cumsum(sizes[order]) <= CACHE_BYTES // 2]
        ids, starts, counts = self.ids, self.starts[kept], self.counts[kept]
        self.forget()
        for k in kept.tolist():
            self.numbers[words[k]]
        self.ids, self.counts, self.starts = gather(ids, starts, counts), counts, np.cumsum(counts) - counts
        self.uses, self.bytes = uses[kept] // 2, int(sizes[kept].sum())

    def pieces(self, word: str) -> list[str]:
        """The parts of a word that are encoded by themselves, in order."""
        if "<|" in word:
            parts = [p for p in self.marks.split(word) if p]
            if len(parts) > 1:
                return [x for p in parts for x in ([p] if p in self.special else self.pieces(p))]
            if word in self.special:
                return [word]
        if word.isascii() or STABLE.fullmatch(word):
            lower = word.lower()
            return [lower] if lower.isalpha() else self.pattern.findall(lower)
        normal = self.library.normalizer.normalize_str(word)
        # The library writes bytes as letters; offsets give back the text.
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def learn(self) -> None:
        """Encodes the numbered words that have no ids yet."""
        fresh = islice(self.numbers, len(self.starts), None)
        seen: defaultdict[str, int] = defaultdict()
        seen.default_factory = seen.__len__
        number, parts, held = seen.__getitem__, [], []
        for word in fresh:
            pieces = self.pieces(word)
            parts.extend(map(number, pieces))
            held.append(len(pieces))
            self.bytes += len(word) + WORD_BYTES
        if not held:
            return
        ids, counts = self.pairs.encode([p.encode() for p in seen])
        starts = np.cumsum(counts) - counts
        for content, i in self.special.items():
            if content in seen:
                ids[starts[seen[content]]] = i
                counts[seen[content]] = 1
        parts, held = np.array(parts, np.int64), np.array(held, np.int64)
        ends = np.concatenate(([0], np.cumsum(counts[parts])))
        lasts = np.cumsum(held)
        begins = ends[lasts - held]
        self.starts = np.concatenate((self.starts, begins + len(self.ids)))
        self.counts = np.concatenate((self.counts, ends[lasts] - begins))
        self.ids = np.concatenate((self.ids, gather(ids, starts[parts], counts[parts])))

    def encode(self, batch: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for part in slices(batch, STEP_CHARS):
            if self.bytes > CACHE_BYTES:
                self.trim()
            number = self.numbers.__getitem__
            numbered = [np.fromiter(map(number, split_words(text)), np.int32) for text in part]
            self.learn()
            uses = np.bincount(np.concatenate(numbered), minlength=len(self.numbers))
            uses[: len(self.uses)] += self.uses
            self.uses = uses
            for words in numbered:
                yield gather(self.ids, self.starts[words], self.counts[words])

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_encoders: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """One encoder per vocabulary and Python worker, kept between tasks."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = Encoder(spec)
    return _encoders[key]


def vocabulary(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Text of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(
    df: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """(id, ids[, decoded]): every text's token ids, packed as little-endian
    unsigned 32-bit integers, and on request the text decoded from them.

    One row per input row, repeated rows included; null texts count as empty
    and give no ids. ``spec`` is the text of the vocabulary file (a few MB at
    any corpus size), which the driver sends to the executors.
    """
    source = texts(df, id_col, text_col)
    sent = df.sparkSession.sparkContext.broadcast(spec)
    id_type = source.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(sent.value)
        for batch in batches:
            fields = [batch.schema.field(0), pa.field("ids", pa.binary())]
            if decode:
                fields.append(pa.field("decoded", pa.string()))
            keys, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()

            def produced() -> Iterator[tuple[tuple, int]]:
                for key, ids in zip(keys, coder.encode(values)):
                    text = (coder.decode(ids),) if decode else ()
                    yield (key, ids.astype("<u4").tobytes(), *text), 12 * len(ids)

            yield from emit(Rows(pa.schema(fields)), produced())

    columns = f"`{id_col}` {id_type}, ids binary" + (", decoded string" if decode else "")
    return source.mapInArrow(run, columns)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    coded = encode_texts(read(spark, tables_dir, "documents"), vocabulary(), decode=True)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Quality scores by co-training two views of a document.

The text view sees what is written: the shapes of its words, their hashes and
how often a word repeats the one before. The page view sees only what is known
about the page: source, language, length and layout. Each view has its own
classifier. In every round each classifier labels the unlabelled documents it
is sure of, and the other learns from them. At the end both are calibrated on
labelled documents that took no part in training, and the calibrated views are
combined, so that a view that knows nothing gets no say.

Labels come from a bounded sample of labelled documents; its size is a
parameter. Pseudo-labels go to all other documents: the executors label them and
sum up gradient and curvature, whose size depends on the number of features
only. The driver takes the step.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import split_words
from quayside.llm.common import read, slices, stored

#: Most labelled documents used for fitting.
SAMPLE_ROWS = 4000
ROUNDS = 3
#: Newton steps towards the pseudo-labels of a round.
STEPS = 2
#: How much all pseudo-labels of a class count together, against its labels.
TAUGHT_WEIGHT = 4
#: Tasks that add up the sums of all others.
SUMMING_TASKS = 16
#: Probability from which a pseudo-label counts as sure.
SURE = 0.95
#: Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.4
HELD_OUT = 0.25
SHAPES = 256
WORDS = 128
TEXT_FEATURES = SHAPES + WORDS + 2
SOURCES = 32
PAGE_FEATURES = 2 * SOURCES + 5
CACHED_WORDS = 200_000
#: Documents that are worked on together.
ROWS_AT_ONCE = 1000
#: Shares are taken as if a text had so many more words that say nothing, so
#: that a few odd words do not condemn a short text.
FEW_WORDS = 10

LETTERS = regex.compile(r"\p{L}+|\p{N}+|([^\p{L}\p{N}])\1+")


def sign(run: regex.Match) -> str:
    text = run[0]
    if run[1]:
        return run[1] * 2
    return "0" if not text[0].isalpha() else "A" if text.isupper() and len(text) > 1 else "a"


def shape(word: str) -> str:
    """A word with each run of capitals, other letters or digits as one sign,
    and any longer repeat of another sign as two."""
    if word.isalpha():
        return "A" if word.isupper() and len(word) > 1 else "a"
    if word[:-1].isalpha() and not word[:-1].isupper():
        return "a" + word[-1]
    return LETTERS.sub(sign, word)


def bucket(text: str, size: int) -> int:
    return zlib.crc32(text.encode()) % size


class TextView:
    """Feature rows of texts; each distinct word is looked at once."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.features = np.empty((0, 2), np.int16)

    def rows(self, texts: list[str]) -> np.ndarray:
        """One feature row per text."""
        return np.concatenate([np.empty((0, TEXT_FEATURES), np.float32), *map(self.some_rows, slices(texts))])

    def some_rows(self, texts: list[str]) -> np.ndarray:
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        number = self.numbers.__getitem__
        numbered = [np.fromiter(map(number, split_words(text)), np.int32) for text in texts]
        fresh = [
            (bucket(shape(w), SHAPES), SHAPES + bucket(w.lower(), WORDS))
            for w in islice(self.numbers, len(self.features), None)
        ]
        self.features = np.concatenate((self.features, np.array(fresh, np.int16).reshape(-1, 2)))
        out = np.zeros((len(texts), TEXT_FEATURES), np.float32)
        for row, words in zip(out, numbered):
            row[: SHAPES + WORDS] = np.bincount(self.features[words].ravel(), minlength=SHAPES + WORDS)
            row[-2] = np.count_nonzero(words[1:] == words[:-1])
            row /= len(words) + FEW_WORDS
        out[:, -1] = 1
        return out


def page_row(source: str | None, lang: str | None, text: str) -> np.ndarray:
    """Feature row of what is known about a page besides its words."""
    out = np.zeros(PAGE_FEATURES, np.float32)
    out[bucket(source or "", SOURCES)] = 1
    out[SOURCES + bucket(lang or "", SOURCES)] = 1
    lines = text.count("\n") + 1
    out[-5:] = (
        np.log1p(len(text)) / 10,
        np.log1p(lines) / 5,
        np.log1p(len(text) / lines) / 10,
        (text.count(" ") + lines) / (len(text) + 1),
        1,
    )
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


#: Rows that count, gradient and curvature of one view.
Sums = tuple[float, np.ndarray, np.ndarray]
Views = tuple[np.ndarray, np.ndarray]


def sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Sums:
    x = x.astype(np.float64)
    p = sigmoid(x @ weights)
    return float(len(y)), x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x


def step(parts: list[Sums], weights: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A Newton step of a penalised logistic regression over all parts."""
    rows, gradient, curve = (sum(values) for values in zip(*parts))
    gradient = gradient / rows + penalty * weights
    return weights - np.linalg.solve(curve / rows + penalty * np.eye(len(weights)), gradient)


def fit(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        before, weights = weights, step([sums(x, y, weights)], weights)
        if np.abs(weights - before).max() < 1e-4:
            break
    return weights


def taught_sums(
    views: Views, teachers: list[np.ndarray], weights: list[np.ndarray], sure: float = SURE
) -> list[tuple[Sums, Sums]]:
    """For each view the sums over the rows that the other view's teacher is
    sure are bad, and over those that it is sure are good."""
    out = []
    for x, w, other, teacher in zip(views, weights, reversed(views), reversed(teachers)):
        p = sigmoid(other @ teacher)
        bad, good = x[p <= 1 - sure], x[p >= sure]
        out.append((sums(bad, np.zeros(len(bad)), w), sums(good, np.ones(len(good)), w)))
    return out


def weighed(taught: tuple[Sums, Sums], labels: np.ndarray) -> list[Sums]:
    """Both sums scaled by the number of labels of their class, so that neither
    the size of the corpus nor the class that is easier to tell carries the
    day. A teacher that is sure of one class only has nothing to teach."""
    if not (taught[0][0] and taught[1][0]):
        return []
    scales = [TAUGHT_WEIGHT * np.sum(labels == value) / taught[value][0] for value in (0, 1)]
    return [tuple(scale * part for part in parts) for scale, parts in zip(scales, taught)]


@dataclass
class Model:
    """Weights of both views, and of their calibrated combination."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def scores(self, text_rows: np.ndarray, page_rows: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        views = np.stack([text_rows @ self.text, page_rows @ self.page, np.ones(len(text_rows))], axis=1)
        return sigmoid(np.clip(views, -30, 30) @ self.combined)


def cotrain(
    views: Views,
    labels: np.ndarray,
    pool: Callable[[list[np.ndarray], list[np.ndarray]], list[tuple[Sums, Sums]]],
    rounds: int = ROUNDS,
) -> Model:
    """Fits both views to labelled rows (0 or 1) and to those of a ``pool``
    without labels, which gives the :func:`taught_sums` over its rows.

    Without labels of both kinds there is nothing to tell apart: every
    document then scores the share of good labels, or 1 without labels.
    """
    if len(np.unique(labels)) < 2:
        good = labels.mean() if len(labels) else 1.0
        level = np.array([0.0, 0.0, 30.0 if good > 0.5 else -30.0])
        return Model(np.zeros(views[0].shape[1]), np.zeros(views[1].shape[1]), level)
    # Every n-th row of each class is held out, so both parts have both classes
    # unless one has a single row, which then serves twice.
    apart = np.zeros(len(labels), bool)
    for value in (0, 1):
        rows = np.flatnonzero(labels == value)
        apart[rows[:: round(1 / HELD_OUT)]] = len(rows) > 1
    held = apart if len(np.unique(labels[apart])) == 2 else np.ones(len(labels), bool)
    train, known = [view[~apart] for view in views], labels[~apart]
    weights = [fit(x, known) for x in train]
    for _ in range(rounds):
        teachers = weights
        for _ in range(STEPS):
            taught = pool(teachers, weights)
            weights = [step([sums(x, known, w), *weighed(t, known)], w) for x, w, t in zip(train, weights, taught)]
    logits = np.stack([view[held] @ w for view, w in zip(views, weights)] + [np.ones(held.sum())], axis=1)
    return Model(*weights, fit(np.clip(logits, -30, 30), labels[held]))


def with_labels(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(doc_id, text, source, lang, label) of all documents. At most ``rows``
    ids, chosen by their hash, keep a label; it is -1 for all others."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    present = documents.select("doc_id").distinct()
    chosen = known.join(present, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` ids, so this side may always be sent to all executors.
    found = documents.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id", "left")
    return found.withColumn("label", F.coalesce("label", F.lit(-1)))


def features(df: DataFrame) -> DataFrame:
    """(doc_id, label, text_row, page_row), rows as packed 32-bit floats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        view = TextView()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                texts, sources, langs = (rows.column(k).to_pylist() for k in (2, 3, 4))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(1),
                        pa.array([row.tobytes() for row in view.rows(texts)], pa.binary()),
                        pa.array([page_row(*page).tobytes() for page in zip(sources, langs, texts)], pa.binary()),
                    ],
                    names=["doc_id", "label", "text_row", "page_row"],
                )

    chosen = df.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int"), F.coalesce("text", F.lit("")), "source", "lang"
    )
    return chosen.mapInArrow(run, "doc_id long, label int, text_row binary, page_row binary")


def unpacked(text_rows: list[bytes], page_rows: list[bytes]) -> Views:
    """Both feature matrices from packed rows."""
    widths = (text_rows, TEXT_FEATURES), (page_rows, PAGE_FEATURES)
    return tuple(np.frombuffer(b"".join(rows), np.float32).reshape(-1, width) for rows, width in widths)


def pooled_sums(table: DataFrame, teachers: list[np.ndarray], weights: list[np.ndarray]) -> list[tuple[Sums, Sums]]:
    """:func:`taught_sums` over all rows of a stored feature table."""
    sent = table.sparkSession.sparkContext.broadcast((teachers, weights))
    shapes = [1 + len(w) + len(w) ** 2 for w in weights for _ in (0, 1)]

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(shapes))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = taught_sums(unpacked(rows.column(0).to_pylist(), rows.column(1).to_pylist()), *sent.value)
                total += np.concatenate([x for pair in found for n, g, h in pair for x in ([n], g, h.ravel())])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(shapes))
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = table.select("text_row", "page_row").mapInArrow(part_sums, "sums binary")
    rows = parts.repartition(SUMMING_TASKS).mapInArrow(added, "sums binary").collect()
    total = np.sum([np.zeros(sum(shapes)), *(np.frombuffer(bytes(r["sums"])) for r in rows)], axis=0)
    flat = np.split(total, np.cumsum(shapes)[:-1])
    sizes = [len(w) for w in weights for _ in (0, 1)]
    parts = [(float(v[0]), v[1 : 1 + n], v[1 + n :].reshape(n, n)) for v, n in zip(flat, sizes)]
    return [(parts[0], parts[1]), (parts[2], parts[3])]


def train_on(table: DataFrame, rounds: int = ROUNDS) -> Model:
    """Fits a model on a stored feature table. Of rows with the same id and a
    label one is used."""
    # At most as many rows as were labelled.
    sample = table.where("label >= 0").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    views = unpacked([bytes(r["text_row"]) for r in sample], [bytes(r["page_row"]) for r in sample])
    unlabelled = table.where("label < 0")
    return cotrain(
        views,
        np.array([r["label"] for r in sample], np.int64),
        lambda teachers, weights: pooled_sums(unlabelled, teachers, weights),
        rounds,
    )


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> Model:
    """Fits a model on documents (doc_id, text, source, lang) and labels
    (doc_id, quality 0 or 1; null: unlabelled), of which at most ``rows`` are
    used. A document labelled both ways counts as bad. Ids may repeat or be
    null; further columns don't matter."""
    return train_on(stored(features(with_labels(documents, labels, rows))), rounds)


def with_quality(df: DataFrame, model: Model, column: str = "quality_score") -> DataFrame:
    """All rows and columns of ``df`` with the probability of good quality.
    Null texts count as empty; a column of the same name is replaced."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        view = TextView()
        for text, source, lang in columns:
            scores = [np.empty(0)]
            for start in range(0, len(text), ROWS_AT_ONCE):
                some = slice(start, start + ROWS_AT_ONCE)
                pages = [page_row(*page) for page in zip(source[some], lang[some], text[some])]
                scores.append(sent.value.scores(view.rows(text[some].tolist()), np.array(pages)))
            yield pd.Series(np.concatenate(scores))

    return df.withColumn(column, score(F.coalesce("text", F.lit("")), F.col("source"), F.col("lang")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    table = stored(features(with_labels(documents, labels, SAMPLE_ROWS)))
    sent = spark.sparkContext.broadcast(train_on(table))

    @F.pandas_udf("double")
    def score(text_rows: pd.Series, page_rows: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(*unpacked(text_rows.tolist(), page_rows.tolist())))

    scored = table.select("doc_id", score("text_row", "page_row").alias("quality_score"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= LEAST_QUALITY).alias("keep"))

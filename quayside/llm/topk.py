"""Exact top-k search by inner product, for a stated set of query rows.

Vectors are whole numbers, seen as sparse rows over their components. Queries
and candidates are dealt into blocks of bounded size, and every pair of blocks
meets in one task: for each component in turn, the queries that have it
scatter their weight times the candidates' values (the component's postings)
into dense rows of scores. Each pair of blocks gives its k best per query;
these are merged. All candidates are scored, so no answer is approximate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import read

K = 5
QUERY_EVERY = 50
SCALE = 256
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
QUERIES_AT_ONCE = 64


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, with x as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def finite(vector: Column) -> Column:
    """Whether the vector and all its components are present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def sparse_columns(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and value of all entries that are not zero."""
    lengths = vectors.map(len).to_numpy()
    values = np.concatenate([np.asarray(v, np.int64) for v in vectors]) if lengths.sum() else np.empty(0, np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = values != 0
    return rows[held], terms[held], values[held]


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query: (query_id, vec_id, score)."""
    candidates = candidates.sort_values("id", ignore_index=True)
    ids = candidates["id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rows, terms, values = sparse_columns(candidates["vector"])
    order = np.argsort(terms, kind="stable")
    rows, terms, values = rows[order], terms[order], values[order]
    bounds = np.searchsorted(terms, np.arange(int(terms[-1]) + 2 if len(terms) else 1))
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries.iloc[first : first + QUERIES_AT_ONCE]
        own = some["id"].to_numpy()
        scores = np.zeros((len(some), len(ids)), np.int64)
        asked, components, weights = sparse_columns(some["vector"])
        for term in np.unique(components[components < len(bounds) - 1]):
            posting = slice(bounds[term], bounds[term + 1])
            at, weight = asked[components == term], weights[components == term]
            if bounds[term + 1] - bounds[term] == len(ids):
                for row, w in zip(at, weight):
                    scores[row] += w * values[posting]
            else:
                for row, w in zip(at, weight):
                    scores[row, rows[posting]] += w * values[posting]
        for row, query in enumerate(own):
            others = np.flatnonzero(ids != query)
            line = scores[row, others]
            if len(line) > k:
                least = np.partition(line, len(line) - k)[len(line) - k]
                above = np.flatnonzero(line > least)
                # Ties go to the smaller ids, which come first.
                best = np.concatenate((above, np.flatnonzero(line == least)[: k - len(above)]))
            else:
                best = np.arange(len(line))
            found.append((np.full(len(best), query), ids[others[best]], line[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates but its
    own row, ties to the smaller id.

    Both inputs are (id long, vector array<long>); missing components count as
    zero. A query without any candidate has no row. Repeated candidate rows
    count each. Blocks are dealt by a hash of the id, so equal vectors spread.
    """
    candidate_blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            "id",
            "vector",
        )

    asked = dealt(queries, "q", query_blocks, "c", candidate_blocks).groupBy("q", "c")
    given = dealt(candidates, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c")
    partial = asked.cogroup(given).applyInPandas(
        lambda left, right: best_of_block(left, right, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every 50th id."""
    table = read(spark, tables_dir, "embeddings")
    vectors = table.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)

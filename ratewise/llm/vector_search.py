"""Exact top-k search by inner product, by selection on distributed score histograms.

Every query is scored against every vector. Tasks count their scores in bins,
Spark adds the counts up, and the bin that holds a query's k-th best score is
cut into finer bins until it is one score wide. A last pass returns only what
reaches that score. Queries are broadcast in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.sources.sinks import scratch_dir, stage

SCALE = 1024
TOP = 10
BINS = 1024
#: Queries scored together; their vectors are broadcast.
GROUP = 2048
#: Scores that a task holds at once.
CHUNK_SCORES = 2_000_000


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, parts``: each component ``x`` of ``embedding`` as ``floor(1024 * x)``.

    Rows without an id, null vectors and vectors with a null or non-finite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))


def vector_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; a shorter vector ends in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    held = place < width
    matrix[row[held], place[held]] = values[held]
    return matrix


class _Scorer:
    """Scores of one group of queries; every task gets a copy."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: int):
        self.ids, self.vectors = ids, vectors
        # Products below 2**53 are exact in floating point, which is much faster.
        self.kind = np.float64 if bound < 2**53 else np.int64

    def scores(self, batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Chunks of candidates: their ids, all scores (query x candidate), and which pairs count."""
        queries, step = self.vectors.astype(self.kind), max(1, CHUNK_SCORES // len(self.ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids = part.column("vec_id").to_numpy()
                found = queries @ vector_matrix(part.column("parts"), self.vectors.shape[1]).astype(self.kind).T
                yield ids, found.astype(np.int64), self.ids[:, None] != ids[None, :]


def _count(shared, low: np.ndarray, width: np.ndarray, top: int):
    """Per query and bin, how many scores a task has, down to its own ``top`` best."""

    def count(batches):
        scorer = shared.value
        totals = np.zeros((len(scorer.ids), BINS + 1), np.int64)
        for _, scores, counted in scorer.scores(batches):
            bins = np.minimum((scores - low[:, None]) // width[:, None], BINS)
            counted &= bins >= 0
            cells = (np.arange(len(scorer.ids))[:, None] * (BINS + 1) + bins)[counted]
            totals += np.bincount(cells, minlength=totals.size).reshape(totals.shape)
        above = np.cumsum(totals[:, ::-1], axis=1)[:, ::-1] - totals
        query, bins = np.nonzero((totals > 0) & (above < top))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(bins), pa.array(totals[query, bins])], names=["query", "bin", "n"]
        )

    return count


def _select(shared, least: np.ndarray, top: int):
    """A task's scores that reach ``least``, the ``top`` best per query; ties go to the smaller id."""

    def select(batches):
        scorer = shared.value
        held = [np.zeros(0, np.int64)] * 3
        for ids, scores, counted in scorer.scores(batches):
            query, place = np.nonzero(counted & (scores >= least[:, None]))
            new = (query, ids[place], scores[query, place])
            query, ids, scores = (np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((ids, -scores, query))
            query = query[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            order = order[rank < top]
            held = [query[rank < top], ids[order], scores[order]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(scorer.ids[held[0]]), pa.array(held[1]), pa.array(held[2])], names=["query_id", "vec_id", "score"]
        )

    return select


def _kth_scores(vectors: DataFrame, shared, bound: int, top: int) -> np.ndarray:
    """Each query's ``top``-th best score; the lowest possible one if there are fewer."""
    size = len(shared.value.ids)
    low, width = np.full(size, -bound), np.full(size, max(1, -(-(2 * bound + 1) // BINS)))
    best_first = Window.partitionBy("query").orderBy(F.col("bin").desc())
    while True:
        counts = vectors.mapInArrow(_count(shared, low, width, top), "query long, bin long, n long")
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        reached = counts.withColumn("n", F.sum("n").over(best_first)).where(F.col("n") >= top)
        bins = np.full(size, 0)
        for query, place in reached.groupBy("query").agg(F.max("bin")).collect():  # one row per query of the group
            bins[query] = place
        low = low + bins * width
        if width.max() == 1:
            return low
        width = np.maximum(1, -(-width // BINS))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, exactly.

    Both inputs have ``vec_id`` and ``parts`` (integers, no nulls), as from
    :func:`integer_vectors`. Returns ``query_id, rank`` (from 1) ``, vec_id, score``. Ties go
    to the smaller ``vec_id``; a query has fewer rows if there are fewer vectors.
    Vectors with the query's own id are no candidates. Rows that share a
    ``vec_id`` are candidates each, but one query: the smallest of their vectors.
    Vectors of different lengths compare as if the shorter ended in zeros.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = vectors.agg(F.max(length)).first()[0] or 0.0
    path = scratch_dir(spark, "nearest")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)

    def search(rows: list) -> None:
        width = max(1, max(len(r["parts"]) for r in rows))
        matrix = np.zeros((len(rows), width), np.int64)
        for i, r in enumerate(rows):
            matrix[i, : len(r["parts"])] = r["parts"]
        norm = float(np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1).max()))
        bound = min(int(norm * longest * (1 + 1e-9)) + 1, 2**62)
        shared = spark.sparkContext.broadcast(_Scorer(np.array([r["vec_id"] for r in rows]), matrix, bound))
        least = _kth_scores(vectors, shared, bound, top)
        vectors.mapInArrow(_select(shared, least, top), schema).write.mode("append").parquet(path)

    group: list = []
    for row in queries.groupBy("vec_id").agg(F.min("parts").alias("parts")).toLocalIterator():
        group.append(row)
        if len(group) == GROUP:
            search(group)
            group = []
    if group:
        search(group)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth vector."""
    vectors = stage(integer_vectors(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding")), "vectors")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))

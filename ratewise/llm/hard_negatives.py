"""Hard negatives: for an anchor and something like it, the closest vectors of other kinds.

Anchors are linked into spanning trees of short edges. A vector's score with an anchor can differ
from its score with the parent by at most the edge's length times the vector's norm. So the tree is
walked from its root, each anchor's scores are first bounded by those of its parent, and only
vectors whose bounds reach into the window of wanted scores are scored exactly.

Two passes over all vectors serve each group of anchors: the first finds the positives, whose
scores set the windows in which the second finds the negatives. Trees are built by tasks and
broadcast in groups of bounded size; the vectors themselves are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.vector_search import vector_matrix
from ratewise.sources.sinks import scratch_dir, stage

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores at least and at most these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors in one tree, on average.
TREE_ANCHORS = 256
#: Anchor vectors that are broadcast together.
GROUP_BYTES = 16_000_000
#: Vectors that a task bounds at once.
CHUNK = 4096

TREE = "ids binary, labels binary, parents binary, edges binary, vectors binary, width int"
NONE = np.zeros(0, np.int64)


def labelled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, parts``: each component ``x`` of ``embedding`` as ``floor(256 * x)``.

    Left out are rows without an id or a label, null vectors and those with a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~bad)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), parts.alias("parts"))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of least total length: the order in which to walk it, each place's parent place, and the edges."""
    count = len(vectors)
    order, parents, edges = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count)
    nearest, distance, joined = np.zeros(count, np.int64), np.full(count, np.inf), np.zeros(count, bool)
    following = 0
    for place in range(count):
        order[place], joined[following] = following, True
        if place:
            parents[place], edges[place] = nearest[following], distance[following]
        new = np.sqrt(((vectors - vectors[following]) ** 2).sum(axis=1))
        closer = new < distance
        nearest[closer], distance[closer] = place, new[closer]
        following = int(np.argmin(np.where(joined, np.inf, distance)))
    return order, parents, edges


def _trees(anchors: DataFrame) -> DataFrame:
    """One packed row per tree, over anchors with distinct ids."""
    trees = max(1, -(-anchors.count() // TREE_ANCHORS))

    def build(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        width = max(1, int(max(rows.column("parts").combine_chunks().value_lengths().to_numpy(), default=1)))
        vectors = vector_matrix(rows.column("parts").combine_chunks(), width)
        order, parents, edges = spanning_tree(vectors.astype(np.float64))
        packed = [rows.column(c).to_numpy()[order] for c in ("vec_id", "label")] + [parents, edges, vectors[order]]
        return pa.table({n: [x] for n, x in zip(TREE.replace(",", "").split()[::2], [*(x.tobytes() for x in packed), width])}, schema)

    schema = pa.schema([(n, pa.binary()) for n in ("ids", "labels", "parents", "edges", "vectors")] + [("width", pa.int32())])
    return anchors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees))).groupBy("tree").applyInArrow(build, TREE)


@dataclass
class Tree:
    """Anchors in walking order, and for each the score windows that are searched.

    ``least`` and ``most`` have a row per anchor and a column per window; an empty window has ``least > most``.
    """

    ids: np.ndarray
    labels: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    vectors: np.ndarray
    least: np.ndarray = field(default=None)
    most: np.ndarray = field(default=None)

    @staticmethod
    def unpack(row) -> Tree:
        ids, labels, parents = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "parents"))
        vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["width"])
        return Tree(ids, labels, parents, np.frombuffer(row["edges"], np.float64), vectors)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _search(shared, same_label: bool, count: int):
    """A task's ``count`` best vectors in each window of each anchor, of its own label or of others."""

    def walk(tree: Tree, found: dict, number: int, ids, labels, matrix, norms, exact_kind):
        low, high = np.empty((len(tree.ids), len(ids))), np.empty((len(tree.ids), len(ids)))
        anchors, width = tree.vectors, min(matrix.shape[1], tree.vectors.shape[1])
        vectors = matrix[:, :width].astype(exact_kind)
        for i, (anchor, label, parent) in enumerate(zip(tree.ids.tolist(), tree.labels.tolist(), tree.parents.tolist())):
            if parent < 0:
                reach = np.sqrt(float((anchors[i].astype(np.float64) ** 2).sum())) * norms
                low[i], high[i] = -reach, reach
            else:
                # The margin covers rounding in the distance and the norms.
                reach = tree.edges[i] * norms * (1 + 1e-9) + 1e-3
                low[i], high[i] = low[parent] - reach, high[parent] + reach
            windows = [w for w in range(tree.least.shape[1]) if tree.least[i, w] <= tree.most[i, w]]
            if not windows:
                continue
            least = {}
            for w in windows:  # a full list needs nothing below its last score
                held = found.get((number, i, w), (NONE, NONE))[1]
                least[w] = max(tree.least[i, w], held[-1]) if len(held) == count else tree.least[i, w]
            wanted = ((labels == label) == same_label) & (ids != anchor)
            wanted &= (high[i] >= min(least.values())) & (low[i] <= max(tree.most[i, w] for w in windows))
            place = np.flatnonzero(wanted)
            if not len(place):
                continue
            mine = anchors[i, :width].astype(exact_kind)
            scores = (vectors @ mine)[place] if 2 * len(place) > len(ids) else vectors[place] @ mine
            low[i, place] = high[i, place] = scores
            scores = scores.astype(np.int64)
            for w in windows:
                inside = (scores >= least[w]) & (scores <= tree.most[i, w])
                if inside.any():
                    held = found.get((number, i, w), (NONE, NONE))
                    new = np.concatenate((held[0], ids[place[inside]])), np.concatenate((held[1], scores[inside]))
                    found[number, i, w] = _best(*new, count)

    def search(batches):
        trees, found = shared.value, {}
        longest = max((float((t.vectors.astype(np.float64) ** 2).sum(axis=1).max()) for t in trees), default=0.0) ** 0.5
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                column = part.column("parts")
                matrix = vector_matrix(column, max(1, int(column.value_lengths().to_numpy().max())))
                norms = np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))
                # Products below 2**53 are exact in floating point, which is much faster.
                kind = np.float64 if longest * norms.max(initial=0) < 2**53 else np.int64
                for number, tree in enumerate(trees):
                    walk(tree, found, number, part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix, norms, kind)
        keys = [(trees[t].ids[i], w, len(ids)) for (t, i, w), (ids, _) in found.items()]
        anchor, window, size = (np.array(c, np.int64) for c in (zip(*keys) if keys else ((), (), ())))
        ids, scores = (np.concatenate([NONE, *(f[c] for f in found.values())]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(anchor, size)), pa.array(np.repeat(window, size)), pa.array(ids), pa.array(scores)],
            names=["anchor_id", "window", "vec_id", "score"],
        )

    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels, exactly.

    Both inputs have ``vec_id, label, parts`` without nulls, as from :func:`labelled_vectors`; other
    columns are ignored. A score is the inner product with the anchor; ties go to the smaller
    ``vec_id``. The positives are the anchor's ``positives`` best vectors of its own label. Negatives
    score 30 to 90 % of the positive's score, so a positive below 0 has none. Returns ``anchor_id,
    positive_id, rank`` (from 1) ``, negative_id, positive_score, negative_score``; there are fewer
    rows where fewer vectors fit. Vectors with the anchor's own id take no part. Rows that share a ``vec_id`` count
    each, but as one anchor: the one with the smallest label and vector. A shorter vector is treated as if it ended in zeros.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "label", "parts")
    distinct = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*")
    trees = stage(_trees(stage(distinct, "anchors")), "trees")
    path, found = scratch_dir(spark, "negatives"), "anchor_id long, window long, vec_id long, score long"
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")

    def mine(group: list[Tree]) -> None:
        for tree in group:
            tree.least, tree.most = np.full((len(tree.ids), 1), -(2**62)), np.full((len(tree.ids), 1), 2**62)
        shared = spark.sparkContext.broadcast(group)
        near = vectors.mapInArrow(_search(shared, True, positives), found).withColumn("rank", F.row_number().over(best))
        near = stage(near.where(F.col("rank") <= positives).select("anchor_id", "vec_id", "score", "rank"), "positives")
        place = {anchor: (tree, i) for tree in group for i, anchor in enumerate(tree.ids.tolist())}
        for tree in group:
            tree.least, tree.most = np.ones((len(tree.ids), positives), np.int64), np.zeros((len(tree.ids), positives), np.int64)
        for row in near.toLocalIterator():  # a few rows per anchor of the group
            tree, i = place[row["anchor_id"]]
            tree.least[i, row["rank"] - 1] = -(-LEAST_PERCENT * row["score"] // 100)
            tree.most[i, row["rank"] - 1] = MOST_PERCENT * row["score"] // 100
        shared = spark.sparkContext.broadcast(group)
        far = vectors.mapInArrow(_search(shared, False, negatives), found).withColumn("rank", F.row_number().over(best))
        far = far.where(F.col("rank") <= negatives).select(
            "anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
        )
        near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
        pairs = far.join(near, ["anchor_id", "place"])
        pairs.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)

    group: list[Tree] = []
    for row in trees.toLocalIterator():
        group.append(Tree.unpack(row))
        if sum(tree.vectors.nbytes for tree in group) >= GROUP_BYTES:
            mine(group)
            group = []
    if group:
        mine(group)
    return spark.read.schema(schema).parquet(path)

"""Near duplicates by an exact Jaccard join of word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient
exact set-similarity joins", 2006). Sets of similar size may differ in at most
``k`` shingles if they are to be linked. The shingle domain is cut into more
than ``k`` parts, so two linked sets agree on at least one whole part; where
``k`` is small, on one of the enumerated unions of parts. The hash of such a part
is a signature, and sets that share none cannot be linked.

Only one row per distinct set takes part, so exact copies cost nothing. Sets
that share a signature are first compared with one of their group, which joins
most copies. What is still apart is compared by bit sketches inside the tasks,
large groups in tiles of bounded size. The shortest pairs that would connect all
look-alikes of a tile are checked first; only where one of them fails is every other
pair checked that the sketches do not rule out. Every link is decided on the full sets.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import own_columns, read_corpus, set_aside
from ratewise.llm.text_arrays import SPACED_WORDS, mix64, row_blocks, window_hashes, words_of
from ratewise.operators.components import connected_components
from ratewise.sources.sinks import stage

#: Sizes within a band differ by at most this factor.
BAND_RATIO = 1.2
#: Up to this many differing shingles, unions of parts are enumerated.
ENUMERATED = 3
SKETCH_WORDS = 64
FOLDED_WORDS = 16
#: Members of a group that are compared with one another at a time.
TILE_SETS = 1500
#: Members of a tile that are compared with all others at once; bounds a task's memory.
COMPARED_SETS = 16
#: Row keys (8 bytes each) that are broadcast at most; more go through a shuffle.
BROADCAST_KEYS = 1_000_000


@lru_cache(maxsize=100_000)
def _band(number: int) -> tuple[int, int]:
    """Smallest and largest set size of a size band."""
    low = 1 if number == 0 else _band(number - 1)[1] + 1
    return low, max(low, int(low * BAND_RATIO))


@lru_cache(maxsize=100_000)
def _bands_of(size: int, percent: int) -> tuple[int, ...]:
    """The band of ``size`` and those above it where a linked larger set can be."""
    number = 0
    while _band(number)[1] < size:
        number += 1
    found = [number]
    while _band(found[-1] + 1)[0] * percent <= size * 100:
        found.append(found[-1] + 1)
    return tuple(found)


@lru_cache(maxsize=100_000)
def _parts(band: int, percent: int) -> tuple[int, int, int]:
    """Differences allowed in a band, parts of the domain, and how many of them a set may leave out."""
    low, high = _band(band)
    allowed = 2 * high * (100 - percent) // (100 + percent)
    if allowed <= ENUMERATED:
        return allowed, allowed + 3, 0
    mean = low / (allowed + 1)
    small = (allowed + 1) * exp(-mean) * (1 + mean)
    spare = ceil(small + 3 * sqrt(small))
    return allowed, allowed + 1 + spare, spare


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set of distinct 64-bit shingle hashes.

    Two different sets with ``100 * |common| >= percent * |union|`` share at
    least one. A set that can only be linked with its own copies has none.
    """
    found = []
    for band in _bands_of(len(shingles), percent):
        allowed, parts, spare = _parts(band, percent)
        if allowed == 0:
            continue
        part = (mix64(shingles + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        ordered = mix64(shingles)[np.argsort(part, kind="stable")]
        sums = np.zeros(parts + 1, np.uint64)
        sums[1:] = np.add.accumulate(ordered)[np.maximum(np.cumsum(counts) - 1, 0)]
        sums[1:][np.cumsum(counts) == 0] = 0
        hashes = np.diff(sums)
        if allowed <= ENUMERATED:
            unions = list(combinations(range(parts), parts - allowed))
            hashes = hashes[np.array(unions)].sum(axis=1, dtype=np.uint64)
            telling = np.ones(len(unions), bool)
        else:
            # Linked sets agree on more than ``spare`` parts, so on one that is among the fuller parts of both.
            # Small parts, which unrelated sets share by chance, are left out.
            telling = counts >= np.partition(counts, spare)[spare]
        slot = np.arange(len(hashes), dtype=np.uint64) + np.uint64(band << 32)
        found.append(mix64(hashes + mix64(slot))[telling])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = words_of(column, SPACED_WORDS)
    hashes = window_hashes(words.hashes, length)
    sets = []
    for first, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - first >= length:
            sets.append(np.unique(hashes[first : end - length + 1]))
        else:
            sets.append(window_hashes(words.hashes[first:end], end - first) if end > first else hashes[:0])
    return sets


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix64(np.array([np.add.reduce(mix64(shingles ^ np.uint64(0x5BD1E995)))], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity bits of the set: two sets differ in at least as many shingles as in bits."""
    bit = (mix64(shingles ^ np.uint64(0x27D4EB2F)) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = (np.bincount(bit, minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).tobytes()


def _documents_scan(length: int):
    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                sets = _shingle_sets(block.column("text"), length)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        block.column("row_key"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "set_id", "sketch"],
                )

    return scan


def _signature_scan(length: int, percent: int, buckets: int):
    """Signatures of many documents at a time, sorted into buckets as packed arrays.

    Packed arrays shuffle at a fraction of the size of one row per signature.
    """

    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                found = {_set_id(s): signatures(s, percent) for s in _shingle_sets(block.column("text"), length) if len(s)}
                if not found:
                    continue
                owners = np.repeat(np.fromiter(found, np.int64, len(found)), [len(s) for s in found.values()])
                keys = np.concatenate(list(found.values()))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.cumsum(np.bincount(bucket, minlength=buckets)).tolist()
                keys, owners, start, rows = keys[order], owners[order], 0, []
                for number, end in enumerate(ends):
                    if end > start:
                        rows.append((number, keys[start:end].tobytes(), owners[start:end].tobytes()))
                    start = end
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                        names=["bucket", "keys", "owners"],
                    )

    return scan


def _shared_signatures(batches):
    """Members of every signature that several sets have; input is sorted by bucket."""

    def members(keys: list[bytes], owners: list[bytes]) -> pa.RecordBatch:
        key = np.frombuffer(b"".join(keys), np.uint64)
        owner = np.frombuffer(b"".join(owners), np.int64)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new_key = np.append(True, key[1:] != key[:-1])
        kept = new_key | np.append(True, owner[1:] != owner[:-1])
        key, owner, new_key = key[kept], owner[kept], new_key[kept]
        starts = np.flatnonzero(new_key)
        sizes = np.diff(np.append(starts, len(key)))
        shared = np.repeat(sizes > 1, sizes)
        first = np.repeat(owner[starts], sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(x[shared]) for x in (key.view(np.int64), owner, first)], names=["signature", "set_id", "first"]
        )

    current, keys, owners = None, [], []
    for batch in batches:
        for bucket, key, owner in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if bucket != current and keys:
                yield members(keys, owners)
                keys, owners = [], []
            current = bucket
            keys.append(key)
            owners.append(owner)
    if keys:
        yield members(keys, owners)


def _set_scan(length: int):
    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                sets = [s for s in _shingle_sets(block.column("text"), length) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "shingles"],
                )

    return scan


def _linked(percent: int):
    def verify(batches):
        for batch in batches:
            a, b = (batch.column(i).to_pylist() for i in range(2))
            kept = []
            for i, sets in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in sets)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int(np.count_nonzero(y[place] == x))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in kept], pa.int64()), pa.array([b[i] for i in kept], pa.int64())], names=["a", "b"]
            )

    return verify


def _among(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to the distinct ``row_key`` values in ``keys``; up to ``BROADCAST_KEYS`` of them are broadcast."""
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return docs.join(F.broadcast(keys) if few else keys, "row_key", how)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough; only their texts are read again."""
    pairs = stage(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    keys = stage(sets.join(ends, "set_id").select("row_key"), "keys")
    full = _among(docs, keys, "left_semi").select("text").mapInArrow(_set_scan(length), "set_id long, shingles binary")
    full = stage(full.dropDuplicates(["set_id"]), "shingles")
    left = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return rows.mapInArrow(_linked(percent), "a long, b long")


def _spanning(x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Positions of the shortest edges ``x, y`` that connect all nodes that the edges connect."""
    order, kept = np.lexsort((y, x, distance)), []
    x, y = x[order], y[order]
    while len(x):
        both, others = np.concatenate([x, y]), np.concatenate([y, x])
        rank = np.tile(np.arange(len(x)), 2)
        first = np.lexsort((rank, both))
        first = first[np.append(True, np.diff(both[first]) != 0)]
        kept.append(order[np.unique(rank[first])])
        parent = np.arange(both.max() + 1)
        parent[both[first]] = others[first]
        nodes = np.arange(len(parent))
        parent = np.where((parent[parent] == nodes) & (nodes < parent), nodes, parent)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        x, y = parent[x], parent[y]
        apart = x != y
        x, y, order = x[apart], y[apart], order[apart]
    return np.concatenate(kept) if kept else order


def _near_pairs(percent: int, shortest: bool):
    """Pairs of different roots that the sketches let pass; input is sorted by block and tile.

    With ``shortest``, only as many as connect the same roots.
    """

    def compare(block, ids, roots, sizes, sketches, halves):
        whole = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), SKETCH_WORDS)
        # Folding a sketch gives a shorter one, which rules out most pairs at a fraction of the work.
        short = np.bitwise_xor.reduce(whole.reshape(len(ids), -1, FOLDED_WORDS), axis=1).T.copy()
        most = (sizes * (100 - percent) / (100 + percent)).astype(np.float32)
        left, right = np.flatnonzero(halves == halves.min()), np.flatnonzero(halves == halves.max())
        short_right, found = short[:, right].copy(), []
        for start in range(0, len(left), COMPARED_SETS):
            part = left[start : start + COMPARED_SETS]
            bits = np.zeros((len(part), len(right)), np.uint16)
            for mine, others in zip(short[:, part], short_right):
                bits += np.bitwise_count(mine[:, None] ^ others[None, :])
            apart = roots[part][:, None] != roots[right]
            x, y = np.nonzero(apart & (bits <= most[part][:, None] + most[right] + 0.01))
            x, y = part[x], right[y]
            bits = np.bitwise_count(whole[x] ^ whole[y]).sum(axis=1, dtype=np.int64)
            near = bits * (100 + percent) <= (sizes[x] + sizes[y]) * (100 - percent)
            x, y = x[near], y[near]
            found.append((x, y, bits[near] / (sizes[x] + sizes[y])))
        x, y, distance = (np.concatenate(c) for c in zip(*found))
        if shortest:
            edges = _spanning(*np.unique(roots, return_inverse=True)[1][np.stack([x, y])], distance)
            x, y = x[edges], y[edges]
        pairs = np.unique(np.sort(np.stack([ids[x], ids[y]], axis=1), axis=1), axis=0)
        block = np.full(len(pairs), block)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (block, *pairs.T)], names=["block", "a", "b"])

    def scan(batches):
        current, held = None, []
        for batch in batches:
            tile = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tile)]):
                if end > start:
                    if held and (tile[start] != current).any():
                        yield compare(current[0], *_columns(held))
                        held = []
                    current = tile[start]
                    held.append(batch.slice(start, end - start))
        if held:
            yield compare(current[0], *_columns(held))

    def _columns(held):
        rows = pa.Table.from_batches(held)
        ids, roots, sizes, halves = (rows.column(c).to_numpy() for c in ("set_id", "root", "size", "half"))
        return ids, roots, sizes, rows.column("sketch").to_pylist(), halves

    return scan


def _passing(percent: int):
    """Pairs that their sketches do not rule out."""

    def scan(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64) for c in ("left", "right"))
            bits = np.bitwise_count(x ^ y).reshape(-1, SKETCH_WORDS).sum(axis=1, dtype=np.int64)
            near = bits * (100 + percent) <= batch.column("total").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return scan


def _near_first(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a set and the smallest one it shares a signature with, if they may be linked."""
    pairs = shared.where("set_id <> first").groupBy(F.col("set_id").alias("a")).agg(F.min("first").alias("b"))
    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("_size"), F.col("sketch").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), "size", F.col("sketch").alias("right"))
    pairs = pairs.join(left, "a").join(right, "b").withColumn("total", F.col("_size") + F.col("size"))
    return pairs.select("a", "b", "left", "right", "total").mapInArrow(_passing(percent), "a long, b long")


def _with_roots(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``set_id`` in ``groups``; a set without a group is its own."""
    rows = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rows.withColumn("root", F.coalesce("root", "set_id"))


def _apart(members: DataFrame, sets: DataFrame, percent: int, shortest: bool) -> DataFrame:
    """Pairs ``block, a, b`` of ``members`` (block, set_id, root) that may be linked and have different roots."""
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = members.groupBy("block").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.ceil(F.count("*") / TILE_SETS).alias("tiles")
    )
    tiled = members.join(split.where("least < most").select("block", "tiles"), "block")
    tiled = tiled.join(sets.select("set_id", "size", "sketch"), "set_id")
    tiled = tiled.withColumn("half", F.pmod(F.xxhash64("set_id"), "tiles"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    low, high = F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high")
    tiled = tiled.select("block", low, high, "half", "set_id", "root", "size", "sketch")
    tiled = tiled.repartition(parts, "block", "low", "high").sortWithinPartitions("block", "low", "high")
    return tiled.mapInArrow(_near_pairs(percent, shortest), "block long, a long, b long")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, root) after ``links`` between nodes have joined some of them."""
    between = links
    for end in ("a", "b"):
        roots = groups.select(F.col("node").alias(end), F.col("root").alias("_root"))
        between = between.join(roots, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    joined = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("_root"))
    known = groups.join(joined, "root", "left").select("node", F.coalesce("_root", "root").alias("root"))
    # Roots that had no group of their own until now.
    new = joined.select(F.col("root").alias("node"), F.col("_root").alias("root")).join(groups, "node", "left_anti")
    return stage(known.union(new), "groups")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, the same for rows with equal ``doc_id`` and ``text`` only."""
    return docs.withColumn("row_key", F.xxhash64(F.col("doc_id").cast("long"), "text", F.col("text").isNull()))


def _labelled_rows(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, row_key, n_shingles, root``; linked rows share a ``root``.

    ``root`` is null for texts without words.
    """
    spark = docs.sparkSession
    docs = _with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = docs.mapInArrow(
        _documents_scan(length), "doc_id long, row_key long, n_shingles long, set_id long, sketch binary"
    )
    rows = stage(rows, "sets")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select("text").mapInArrow(
        _signature_scan(length, percent, 2 * parts), "bucket int, keys binary, owners binary"
    )
    shared = packed.repartition(parts, "bucket").sortWithinPartitions("bucket")
    shared = stage(shared.mapInArrow(_shared_signatures, "signature long, set_id long, first long"), "signatures")

    sets = rows.join(shared.select("set_id").distinct(), "set_id").groupBy("set_id")
    sets = sets.agg(F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch"), F.min("row_key").alias("row_key"))
    sets = stage(sets, "sketches")

    links = stage(_verified(_near_first(shared, sets, percent), sets, docs, length, percent), "links")
    groups = stage(connected_components(links), "groups")

    # What is left: sets that share a signature but are not connected yet.
    # Sets that share a signature share its first member too, and a pair has fewer of those in common.
    members = stage(_with_roots(shared.select(F.col("first").alias("block"), "set_id").distinct(), groups), "members")
    pairs = stage(_apart(members, sets, percent, shortest=True), "pairs")
    links = stage(_verified(pairs.select("a", "b").distinct(), sets, docs, length, percent), "links")
    # Without a failed pair, all look-alikes of a block are connected by now.
    failed = stage(pairs.join(links, ["a", "b"], "left_anti").select("block").distinct(), "failed")
    if not failed.isEmpty():
        # In the other blocks only look-alikes are compared again: sets that are in a pair, and those of the same group.
        ends = F.explode(F.array("a", "b")).alias("set_id")
        alike = _with_roots(pairs.join(failed, "block", "left_semi").select("block", ends), groups)
        members = members.join(alike.select("block", "root").distinct(), ["block", "root"]).select("block", "set_id")
        groups = _joined(groups, links)
        pairs = _apart(_with_roots(members, groups), sets, percent, shortest=False)
        links = _verified(pairs.select("a", "b").distinct(), sets, docs, length, percent)
    groups = _joined(groups, links)
    labelled = rows.drop("sketch").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    return labelled.select("doc_id", "row_key", "n_shingles", F.coalesce("root", "set_id").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % shingle similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set of distinct
    ``shingle_words``-word shingles) and ``component_id`` (the smallest
    ``doc_id`` in its group). Words are separated by ASCII white space and A-Z
    are lower-cased; a text with fewer words is one shingle. A null or wordless
    text has no shingles and is its own group. Repeated rows and rows that share
    a ``doc_id`` are judged by their texts. No link between different sets is
    missed. Shingles and whole sets are compared by 64-bit hashes.
    """
    rows = _labelled_rows(docs, shingle_words, percent)
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    Columns are those of ``docs``. Rows are judged one by one: where different
    texts share a ``doc_id``, each goes only if it is a copy itself, and a row
    without a ``doc_id`` stays if its group has no other. Documents without words
    are not copies of one another and all stay. Rows with equal ``doc_id`` and
    ``text`` count as one.
    """
    rows = stage(_labelled_rows(docs, shingle_words, percent), "labelled")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))
    first = rows.where("root is not null").groupBy("root").agg(F.min_by("row_key", order).alias("first"))
    dropped = stage(rows.join(first, "root").where("row_key <> first").select("row_key").distinct(), "dropped")
    again = stage(rows.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated")
    kept = _among(_with_row_key(set_aside(docs, "row_key")), dropped, "left_anti")
    repeated = _among(kept, again, "left_semi").dropDuplicates(["row_key"])
    return own_columns(_among(kept, again, "left_anti").unionByName(repeated), docs)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), 3, 90)

"""Removal of long byte strings that occur more than once in a corpus.

The method is a suffix sort that stops at a fixed depth: two suffixes that are
equal for ``length`` bytes are a repeated window. Digits are long, passes few,
and suffixes alone in their group drop out after each pass.

* Only suffixes at content-defined anchors are sorted. Every window of
  ``length`` bytes has a leftmost anchor near its start, at the same place in
  each copy, so a copy cannot be missed.
* The first pass groups anchors by the bytes that every window with this anchor
  must contain. Anchors alone in their group are settled: nothing there repeats.
* It also compares the longest string that those windows cover together. Where
  that repeats, all of them do, which settles the inside of copied passages.
* The last pass takes the few anchors left, at the ends of copied passages, and
  groups their windows by all ``length`` bytes. Equal groups are the repeats.

The last pass and the cutting both need the texts beside what was found in them.
They join the same columns of the texts, so Spark shuffles the texts only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.llm.text_arrays import mix64, row_blocks, utf8
from ratewise.sources.sinks import stage

LENGTH = 400
_GRAM = 16


def _spread(length: int) -> int:
    """Positions among which one anchor is chosen; about half of a window."""
    return max(1, (length - _GRAM) // 2)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of one text, with the first and last window start that each serves.

    The anchor of a window is, among its first ``_spread(length)`` positions,
    the one whose next bytes have the smallest hash; of equal hashes, the first.
    """
    windows = len(data) - length + 1
    if windows <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    spread = _spread(length)
    count = windows + spread - 1
    rolled = np.zeros(count, np.uint64)
    for i in range(min(_GRAM, length - spread + 1)):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + data[i : i + count]
    ranked = (mix64(rolled) & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    # Least value of every run of `spread` positions, from running minima within aligned blocks.
    blocks = -(-count // spread)
    padded = np.full(blocks * spread, np.uint64(2**64 - 1))
    padded[:count] = ranked
    grid = padded.reshape(blocks, spread)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:windows], before[spread - 1 : spread - 1 + windows])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], windows) - 1
    return (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), first, last


def _packed(columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket of the first column, with each column's values as packed 64-bit numbers."""
    bucket = (columns[0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    held = np.flatnonzero(np.diff(ends, prepend=0))
    starts = np.append(0, ends)[held]
    sorted_columns = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(held, pa.int32())]
        + [pa.array([c[s:e].tobytes() for s, e in zip(starts, ends[held])], pa.binary()) for c in sorted_columns],
        names=["bucket", *(f"c{i}" for i in range(len(columns)))],
    )


def _buckets(batches, columns: int):
    """The packed columns of one bucket at a time; input is sorted by bucket."""
    current, parts = None, []
    for batch in batches:
        for bucket, *values in zip(*(batch.column(i).to_pylist() for i in range(columns + 1))):
            if bucket != current and parts:
                yield [np.frombuffer(b"".join(c), np.int64) for c in zip(*parts)]
                parts = []
            current = bucket
            parts.append(values)
    if parts:
        yield [np.frombuffer(b"".join(c), np.int64) for c in zip(*parts)]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(np.ascontiguousarray(data))
    found = (xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(found, np.uint64, len(starts)).view(np.int64)


def _anchor_scan(length: int, buckets: int):
    core = length - _spread(length) + 1

    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = utf8(block.column("text"))
                found = []
                for row, start, end in zip(block.column("row_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = data[start:end]
                    place, first, last = anchors(own, length)
                    if len(place):
                        found.append(
                            [
                                _hashes(own, place, place + core),
                                _hashes(own, first, last + length),
                                np.full(len(place), row, np.int64),
                                first << 32 | last,
                            ]
                        )
                if found:
                    yield _packed([np.concatenate(c) for c in zip(*found)], buckets)

    return scan


def _compare_anchors(batches):
    """Keep anchors whose core repeats. ``settled``: all their windows repeat; ``asked``: look at each window."""
    for core, whole, row, span in _buckets(batches, 4):
        order = np.lexsort((whole, core))
        core, whole, row, span = core[order], whole[order], row[order], span[order]
        new_core = np.append(True, core[1:] != core[:-1])
        new_whole = new_core | np.append(True, whole[1:] != whole[:-1])
        whole_group, core_group = np.cumsum(new_whole) - 1, np.cumsum(new_core) - 1
        settled = np.bincount(whole_group)[whole_group] > 1
        repeated = np.bincount(core_group)[core_group] > 1
        # One copy of a settled string is enough to compare the unsettled ones with.
        unsettled = np.bincount(core_group, weights=~settled)[core_group] > 0
        asked = repeated & unsettled & new_whole
        kept = repeated & (settled | asked)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row[kept]),
                pa.array((span >> 32)[kept]),
                pa.array((span & 0xFFFFFFFF)[kept]),
                pa.array(settled[kept]),
                pa.array(asked[kept]),
            ],
            names=["row_id", "first", "last", "settled", "asked"],
        )


def _window_scan(length: int, buckets: int):
    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = utf8(block.column("text"))
                found = []
                for row, start, end, spans in zip(
                    block.column("row_id").to_pylist(), offsets[:-1], offsets[1:], block.column("spans").to_pylist()
                ):
                    starts = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
                    found.append([_hashes(data[start:end], starts, starts + length), np.full(len(starts), row, np.int64), starts])
                if found:
                    yield _packed([np.concatenate(c) for c in zip(*found)], buckets)

    return scan


def _compare_windows(batches):
    """Runs of window starts whose full text stands elsewhere too."""
    for window, row, start in _buckets(batches, 3):
        order = np.argsort(window, kind="stable")
        window, row, start = window[order], row[order], start[order]
        group = np.cumsum(np.append(True, window[1:] != window[:-1])) - 1
        repeated = np.bincount(group)[group] > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[repeated]), pa.array(start[repeated])], names=["row_id", "first"]
        )


def _by_bucket(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartition(parts, "bucket").sortWithinPartitions("bucket")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where each ``text`` of ``docs`` repeats: ``row_id, spans``; other columns are ignored.

    ``spans`` lists the first and last start (in bytes) of runs of windows of
    ``length`` bytes that also start anywhere else. Texts without any are left out.
    A caller that joins the result to all columns of ``docs`` shares the shuffle made here.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select("row_id", "text").mapInArrow(_anchor_scan(length, 2 * parts), "bucket int, c0 binary, c1 binary, c2 binary, c3 binary")
    marks = _by_bucket(packed, parts).mapInArrow(
        _compare_anchors, "row_id long, first long, last long, settled boolean, asked boolean"
    )
    marks = stage(marks, "anchors")
    span = F.struct("first", "last")
    asked = marks.where("asked").groupBy("row_id").agg(F.collect_set(span).alias("spans"))
    packed = docs.join(asked, "row_id").mapInArrow(
        _window_scan(length, 2 * parts), "bucket int, c0 binary, c1 binary, c2 binary"
    )
    windows = _by_bucket(packed, parts).mapInArrow(_compare_windows, "row_id long, first long")
    found = marks.where("settled").select("row_id", "first", "last").union(windows.select("row_id", "first", "first"))
    return found.groupBy("row_id").agg(F.collect_set(span).alias("spans"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Strings are
    judged on the input, in all copies alike and within one document too. Returns a row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, joined). A null text counts as empty, texts shorter
    than ``length`` stay whole, and repeated rows remove each other's long texts.
    A cut can fall inside a multi-byte character, so ``kept`` is binary.
    Strings are compared by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("row_id", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows, length)

    def cut(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = utf8(block.column("text"))
                removed, runs, kept = [], [], []
                for start, end, found in zip(offsets[:-1], offsets[1:], block.column("spans").to_pylist()):
                    own = data[start:end]
                    edges = np.zeros(len(own) + 1, np.int64)
                    for s in found or ():
                        edges[s["first"]] += 1
                        edges[s["last"] + length] -= 1
                    inside = np.cumsum(edges[:-1]) > 0
                    removed.append(int(np.count_nonzero(inside)))
                    runs.append(int(np.count_nonzero(np.diff(inside, prepend=False) & inside)))
                    kept.append(own[~inside].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(np.diff(offsets), pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(runs, pa.int64()),
                        pa.array(kept, pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = rows.join(spans, "row_id", "left").select("doc_id", "text", "spans")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated text, and a digest of what is left."""
    cut = remove_repeated_text(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Benchmark decontamination: find benchmark passages in training documents.

Every benchmark item is cut into windows of consecutive normalised words. The
set of window hashes is broadcast and each document's own windows are looked
up in it, so documents are scanned once and never shuffled. A hit counts only
after its words have been compared with the item's words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import own_columns, read_corpus, set_aside
from ratewise.llm.text_arrays import PLAIN_WORDS, row_blocks, utf8, window_hashes, words_of
from ratewise.sources.sinks import stage

WINDOW_WORDS = 10
#: Benchmark text that one broadcast may hold; a larger benchmark is scanned in slices.
SLICE_BYTES = 32_000_000
FOUND = ("n_words", "hit_words", "found_items")


def item_windows(items: list[tuple[str, str | None]], length: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """Window length -> window hash -> window text -> ids of the items that contain it."""
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        words = words_of(pa.array([text], pa.string()), PLAIN_WORDS)
        size = min(length, len(words.hashes))
        if size:
            for first, key in enumerate(window_hashes(words.hashes, size).tolist()):
                found[size][key][words.text(first, size)].add(item_id)
    return {size: {key: dict(texts) for key, texts in keys.items()} for size, keys in found.items()}


def _item_slices(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items in lists of at most ``limit`` text bytes (or one item), streamed to the driver."""
    held, size = [], 0
    for row in benchmark.toLocalIterator():
        length = len(row["text"] or "") * 4
        if held and size + length > limit:
            yield held
            held, size = [], 0
        held.append((row["item_id"], row["text"]))
        size += length
    yield held


def _scan(windows):
    def scan(batches):
        sets = {
            size: (np.sort(np.fromiter(keys, np.uint64, len(keys))), keys)
            for size, keys in windows.value.items()
        }
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words = words_of(block.column("text"), PLAIN_WORDS)
                hits: dict[int, set[int]] = defaultdict(set)
                items: dict[int, set[str]] = defaultdict(set)
                for size, (known, keys) in sets.items():
                    own = window_hashes(words.hashes, size)
                    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    for first in np.flatnonzero(known[place] == own).tolist():
                        row = int(np.searchsorted(words.rows, first, side="right")) - 1
                        if first + size > words.rows[row + 1]:
                            continue
                        ids = keys[int(own[first])].get(words.text(first, size))
                        if ids:
                            begin = first - int(words.rows[row])
                            hits[row].update(range(begin, begin + size))
                            items[row] |= ids
                counts = np.diff(words.rows)
                old_hits = block.column("hit_words").to_pylist()
                old_items = block.column("found_items").to_pylist()
                new = {
                    "n_words": pa.array(counts, pa.int64()),
                    "hit_words": pa.array(
                        [sorted({*(old or ()), *hits[i]}) if i in hits else old for i, old in enumerate(old_hits)],
                        pa.list_(pa.int32()),
                    ),
                    "found_items": pa.array(
                        [sorted({*(old or ()), *items[i]}) if i in items else old for i, old in enumerate(old_items)],
                        pa.list_(pa.string()),
                    ),
                }
                yield pa.RecordBatch.from_arrays(
                    [new.get(name, block.column(name)) for name in block.schema.names],
                    names=block.schema.names,
                )

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a benchmark window.

    ``docs`` needs a ``text`` column and keeps all its columns; ``benchmark``
    needs ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. A window is ``window_words``
    consecutive words of an item; a shorter item is one window. Added columns:
    ``n_words`` long, ``hit_words`` array<int> (ascending word positions from
    0) and ``found_items`` array<string> (ids of the items found, ascending).

    A null or wordless text has no words and no hits, and null or wordless
    items match nothing. Items without an id are skipped. Repeated rows are
    judged alike, and an empty benchmark leaves every document clean.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text")
    out = docs.drop(*FOUND).select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<int>)").alias("hit_words"),
        F.expr("cast(array() as array<string>)").alias("found_items"),
    )
    schema = out.schema
    for number, part in enumerate(_item_slices(items, slice_bytes)):
        if number:
            out = stage(out, "decontamination")
        shared = spark.sparkContext.broadcast(item_windows(part, window_words))
        out = out.mapInArrow(_scan(shared), schema)
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Only the documents without any benchmark window; columns as in ``docs``."""
    found = find_benchmark_passages(set_aside(docs, *FOUND), benchmark, window_words)
    return own_columns(found.where(F.size("hit_words") == 0), docs)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document, with the text from the first to the last word of each hit run cut out."""
    found = find_benchmark_passages(set_aside(docs, *FOUND), benchmark, window_words)

    def cut(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words = words_of(block.column("text"), PLAIN_WORDS)
                data, offsets = utf8(block.column("text"))
                texts = block.column("text").to_pylist()
                for i, hits in enumerate(block.column("hit_words").to_pylist()):
                    if not hits:
                        continue
                    kept, end, first = [], int(offsets[i]), int(words.rows[i])
                    for run in np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1):
                        kept.append(data[end : words.starts[first + run[0]]].tobytes())
                        end = int(words.ends[first + run[-1]])
                    texts[i] = b"".join([*kept, data[end : offsets[i + 1]].tobytes()]).decode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if n == "text" else block.column(n) for n in names],
                    names=names,
                )

    names = found.columns
    return own_columns(found.mapInArrow(cut, found.schema), docs)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``;
    the digest is of the found item ids, sorted as strings and comma-joined.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    benchmark = read_corpus(spark, tables_dir, "benchmark", "item_id", "text")
    found = find_benchmark_passages(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )

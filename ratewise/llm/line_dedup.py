"""Removal of passages of several lines that repeat across a corpus.

A text is read as pairs of neighbouring lines, with one hash for each step of a window of two
lines. The hashes are counted over all documents, and runs of repeated pairs are cut into chunks by
content alone: where a pair's hash says so, and where some copy goes on differently. So every copy of a passage is cut at the same lines,
wherever it stands and whatever surrounds it. Chunks are then compared byte by byte, and all copies but the first go.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.llm.text_arrays import row_blocks
from ratewise.sources.sinks import stage

#: One in so many pairs ends a chunk by its hash alone, which bounds the length of chunks.
CUT_EVERY = 32
#: Rows with the same pair of lines are joined in so many parts.
SALTS = 16
#: Words that a passage needs to be removed from the corpus: fewer are often just how code and lists end.
LEAST_WORDS = 20


def line_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """First and last line of each pair of neighbours; blank lines between two others belong to their pair."""
    filled = [i for i, line in enumerate(lines) if line.strip()]
    return list(zip(filled, filled[1:]))


def lines_without(lines: list[str], copies: list[int], least_words: int = 0) -> list[str]:
    """``lines`` without the pairs numbered in ``copies``, where these make passages of at least ``least_words`` words.

    In a run of equal lines each pair overlaps an equal one, of which it is no
    copy of its own: it only adds its last line.
    """
    pairs, gone, passage = line_pairs(lines), set(), set()
    copies = sorted(copies)
    for number, following in zip(copies, [*copies[1:], None]):
        start, end = pairs[number]
        if number:
            before, _ = pairs[number - 1]
            if lines[before : start + 1] == lines[start : end + 1]:
                start += 1
        passage.update(range(start, end + 1))
        if following != number + 1:
            if sum(len(lines[i].split()) for i in passage) >= least_words:
                gone |= passage
            passage = set()
    return [line for i, line in enumerate(lines) if i not in gone]


def chunks_of(repeated: list[dict]) -> list[tuple[int, int]]:
    """First and last pair of each chunk of a text, from its repeated pairs: ``number, cut, here, after``.

    ``here`` sums up all places of a pair and ``after`` the places that follow them. Two neighbours
    stay together if every copy of the one is followed by a copy of the other.
    """
    chunks: list[tuple[int, int]] = []
    last = None
    for pair in sorted(repeated, key=lambda pair: pair["number"]):
        joined = last and pair["number"] == last["number"] + 1 and not last["cut"]
        joined = joined and pair["here"] is not None and last["after"] == pair["here"]
        chunks.append((chunks.pop()[0] if joined else pair["number"], pair["number"]))
        last = pair
    return chunks


def _pair_keys(batches):
    """Hash, row and number of every pair."""
    for batch in batches:
        for block in row_blocks(batch, "text"):
            owner, numbers, keys = [], [], []
            for i, text in enumerate(block.column("text").to_pylist()):
                lines = (text or "").split("\n")
                for number, (start, end) in enumerate(line_pairs(lines)):
                    owner.append(i)
                    numbers.append(number)
                    keys.append(xxhash.xxh3_64_intdigest("\n".join(lines[start : end + 1]).encode()) - 2**63)
            rows = block.column("row_id").take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), rows, pa.array(numbers, pa.int32())], names=["key", "row_id", "number"]
            )


def _chunk_texts(batches):
    """The chunks made of the pairs listed in ``repeated``, with their text."""
    for batch in batches:
        for block in row_blocks(batch, "text"):
            owner, firsts, lasts, texts = [], [], [], []
            for i, (text, repeated) in enumerate(zip(block.column("text").to_pylist(), block.column("repeated").to_pylist())):
                lines = text.split("\n")
                pairs = line_pairs(lines)
                for first, last in chunks_of(repeated):
                    owner.append(i)
                    firsts.append(first)
                    lasts.append(last)
                    texts.append("\n".join(lines[pairs[first][0] : pairs[last][1] + 1]))
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(owner),
                    block.column("row_id").take(owner),
                    pa.array(firsts, pa.int32()),
                    pa.array(lasts, pa.int32()),
                    pa.array(texts, pa.string()),
                ],
                names=["doc_id", "row_id", "number", "last", "chunk"],
            )


def _cut(least_words: int):
    def cut(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                texts, counts, gone = [], [], []
                for text, copies in zip(block.column("text").to_pylist(), block.column("copies").to_pylist()):
                    lines = text.split("\n") if text else []
                    copies = [n for chunk in copies or () for n in range(chunk["number"], chunk["last"] + 1)]
                    kept = lines_without(lines, copies, least_words) if copies else lines
                    counts.append(len(lines))
                    gone.append(len(lines) - len(kept))
                    texts.append("\n".join(kept) if copies else text)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                    names=["doc_id", "n_lines", "n_removed", "text"],
                )

    return cut


def remove_repeated_lines(docs: DataFrame, least_words: int = 0) -> DataFrame:
    """Remove passages of two or more lines that an earlier document, or an earlier place, has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``n_lines``, ``n_removed`` (lines) and ``text``. A line goes if it
    stands together with a neighbour at an earlier place too: in a smaller ``doc_id`` (null last), or
    further up in its text. So the first copy of every line stays, and so do passages of
    fewer than ``least_words`` words. Rows equal in ``doc_id`` and text
    count as one document. Lines that repeat alone stay, as do blank lines outside of passages.
    A null text has no lines and stays null; a text that is removed whole is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumn("row_id", F.xxhash64("doc_id", "text"))
    keys = rows.select("row_id", "text").mapInArrow(_pair_keys, "key long, row_id long, number int")
    # Sums of place hashes tell whether two pairs always follow each other. The shift leaves room for many places; a
    # sum that still overflows is null, which ends a chunk in every copy alike.
    place_hash = lambda number: F.try_sum(F.shiftright(F.xxhash64("row_id", number), 16))
    repeated = keys.groupBy("key").agg(
        F.count("*").alias("n"), place_hash(F.col("number")).alias("here"), place_hash(F.col("number") + 1).alias("after")
    )
    repeated = repeated.where("n > 1").select("key", "here", "after", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    listed = keys.withColumn("salt", F.pmod("row_id", F.lit(SALTS)).cast("int")).join(repeated, ["key", "salt"])
    pair = F.struct("number", (F.pmod("key", F.lit(CUT_EVERY)) == 0).alias("cut"), "here", "after")
    listed = listed.groupBy("row_id").agg(F.collect_set(pair).alias("repeated"))
    schema = "doc_id long, row_id long, number int, last int, chunk string"
    chunks = stage(rows.join(listed, "row_id").mapInArrow(_chunk_texts, schema), "chunks")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id", "number")
    first = chunks.groupBy("chunk").agg(F.min(place).alias("first")).select("first.row_id", "first.number")
    copies = chunks.select("row_id", "number", "last").join(first, ["row_id", "number"], "left_anti")
    copies = copies.groupBy("row_id").agg(F.collect_set(F.struct("number", "last")).alias("copies"))
    joined = rows.join(copies, "row_id", "left").select("doc_id", "text", "copies")
    return joined.mapInArrow(_cut(least_words), "doc_id long, n_lines long, n_removed long, text string")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without passages of some length that earlier documents already hold."""
    return remove_repeated_lines(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), LEAST_WORDS)

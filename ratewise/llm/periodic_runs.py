"""Periodic runs: stretches of text that repeat the same words at least four times over.

Candidate periods come from internal pattern matching. Every run contains a dyadic block (``2**k``
words at a multiple of half that length) whose next occurrence lies exactly one period further on.
A suffix array, built by doubling, gives the places where each block occurs as one interval, and a
wavelet tree over the array finds the first of them behind the block (a range successor). The
doubling ranks also tell how far the progression reaches to both sides, which gives the whole run.

Everything is done per document and in numpy for many documents at once. Suffixes whose first four
words occur once in their document are settled early and cost next to nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_arrays import row_blocks

#: A run repeats its period at least this often and has at least so many words. The block
#: lengths below rely on both.
LEAST_REPEATS = 4
LEAST_WORDS = 6
SHORTEST_BLOCK = 4
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class WaveletTree:
    """Values in array order, sorted bit by bit, to answer range queries in one step per bit."""

    def __init__(self, values: np.ndarray):
        self.bits, self.ones, self.zeros = int(values.max(initial=1)).bit_length(), [], []
        for level in reversed(range(self.bits)):
            bit = (values >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def successor(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest entry above ``value`` within ``start:end``, for many ranges; -1 if there is none."""
        low, high, rank = start.copy(), end.copy(), np.zeros(len(start), np.int64)
        bound = value + 1
        for depth, level in enumerate(reversed(range(self.bits))):  # how many entries are below the bound
            ones, zeros = self.ones[depth], self.zeros[depth]
            one_low, one_high, up = ones[low], ones[high], (bound >> level) & 1 == 1
            rank += np.where(up, (high - low) - (one_high - one_low), 0)
            low, high = np.where(up, zeros + one_low, low - one_low), np.where(up, zeros + one_high, high - one_high)
        none = (rank >= end - start) | (bound >> self.bits > 0)
        low, high, rank, found = start.copy(), end.copy(), np.where(none, 0, rank), np.zeros(len(start), np.int64)
        for depth, level in enumerate(reversed(range(self.bits))):  # the entry with that rank
            ones, zeros = self.ones[depth], self.zeros[depth]
            one_low, one_high = ones[low], ones[high]
            below = (high - low) - (one_high - one_low)
            up = rank >= below
            rank = np.where(up, rank - below, rank)
            found |= up.astype(np.int64) << level
            low, high = np.where(up, zeros + one_low, low - one_low), np.where(up, zeros + one_high, high - one_high)
        return np.where(none, -1, found)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and size of the group of equal ``keys`` that each entry of sorted arrays is in."""
    new = np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(new)))
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of texts.

    ``words`` holds one number per word and ``rows`` the text that each word is in, ascending.
    Runs are sorted by start and period; starts count from the first word of the sequence.
    """
    none = np.zeros(0, np.int64)
    if len(words) < LEAST_WORDS:
        return none, none, none
    # One end mark behind each text keeps matches from crossing into the next.
    ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) + 1
    text = np.concatenate((rows, rows[ends - 1]))
    code = np.concatenate((words + 1, np.zeros(len(ends), np.int64)))
    order = np.lexsort((np.append(np.arange(len(rows)), ends - 0.5), text))
    text, code = text[order], code[order]

    suffixes = np.lexsort((code, text))
    first, size = _groups(text[suffixes], code[suffixes])
    rank = np.empty(len(code), np.int64)
    rank[suffixes] = first
    slots, ranks, length, queries = np.flatnonzero(size > 1), [rank.copy()], 1, []
    while len(slots):
        place = suffixes[slots]
        group, after = rank[place], rank[place + length]
        order = np.lexsort((after, group))
        place, group, after = place[order], group[order], after[order]
        suffixes[slots] = place
        first, size = _groups(group, after)
        rank[place] = slots[first]
        ranks.append(rank.copy())
        length *= 2
        again = size > 1
        if length >= SHORTEST_BLOCK:
            if length == SHORTEST_BLOCK:
                repeated = slots[again]
            asked = again & (place % (length // 2) == 0)
            queries.append((place[asked], slots[first[asked]], size[asked], np.full(asked.sum(), length)))
        slots = slots[again]
    if not queries or not len(repeated):
        return none, none, none

    place, start, size, length = (np.concatenate(column) for column in zip(*queries))
    start = np.searchsorted(repeated, start)  # the tree leaves out suffixes that are settled by then
    following = WaveletTree(suffixes[repeated]).successor(start, start + size, place)
    near = (following > place) & (following - place <= length)
    place, period = place[near], (following - place)[near]
    if not len(place):
        return none, none, none

    begin, end = place.copy(), place + period
    for level in reversed(range(len(ranks))):  # how far words one period apart stay equal
        step, known = 1 << level, ranks[level]
        inside = end + step <= len(known)
        same = inside & (known[np.where(inside, end - period, 0)] == known[np.where(inside, end, 0)])
        same &= inside
        end = np.where(same, end + step, end)
    for level in reversed(range(len(ranks))):
        step, known = 1 << level, ranks[level]
        inside = begin >= step
        same = inside & (known[np.where(inside, begin - step, 0)] == known[np.where(inside, begin - step + period, 0)])
        begin = np.where(same, begin - step, begin)
    long = end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.unique(np.stack((begin, period, end - begin), axis=1)[long], axis=0)
    # Places so far count the end marks before them.
    marks = np.cumsum(np.append(0, code == 0))
    return runs[:, 0] - marks[runs[:, 0]], runs[:, 2], runs[:, 1]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in one array, and the text that each is in; white space is ASCII only."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words, rows = split.flatten(), np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    filled = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``, judged by ``text`` alone.

    A run is a stretch of words in which words ``period`` apart are equal, with the smallest such
    period, at least four times as long as that and at least six words long, and which no
    neighbouring word would extend. ``runs`` lists ``start`` (from 0), ``length`` and ``period``
    by start and period. ``collapsed`` is the text with each run cut to its first period, its words
    joined by single spaces. Words are separated by ASCII white space; case matters. A null or
    wordless text has no runs and collapses to the empty text. All other columns and rows stay,
    repeated rows too; own columns named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    out = docs.select(*kept).withColumns(
        {"runs": F.expr("cast(array() as array<struct<start: long, length: long, period: long>>)"), "collapsed": F.lit("")}
    )
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches):
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words, rows = _split(block.column("text"))
                codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                start, length, period = find_runs(codes, rows)
                first = np.searchsorted(rows, np.arange(block.num_rows + 1))
                owner = rows[start] if len(start) else start
                edges = np.zeros(len(rows) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                stays = np.cumsum(edges[:-1]) == 0
                left = np.searchsorted(rows[stays], np.arange(block.num_rows + 1))
                texts = pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(stays)))
                structs = pa.StructArray.from_arrays(
                    [pa.array(start - first[owner]), pa.array(length), pa.array(period)], fields=list(run_type)
                )
                ends = np.searchsorted(owner, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(block.column(c) for c in kept),
                        pa.ListArray.from_arrays(ends, structs),
                        pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                    ],
                    names=[*kept, "runs", "collapsed"],
                )

    return out.select(*kept).mapInArrow(scan, out.schema)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document its strongest run and checksums of all runs and of the collapsed text.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``. The
    strongest run has the greatest length by period; ties go to the smaller start, then period.
    """
    found = periodic_runs(docs.select("doc_id", "text")).drop("text")
    stronger = lambda a, b: (
        F.when(a["length"] * b["period"] != b["length"] * a["period"], a["length"] * b["period"] > b["length"] * a["period"])
        .when(a["start"] != b["start"], a["start"] < b["start"])
        .otherwise(a["period"] < b["period"])
    )
    best = F.aggregate("runs", F.col("runs")[0], lambda a, b: F.when(stronger(b, a), b).otherwise(a))
    best = F.when(F.size("runs") > 0, best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

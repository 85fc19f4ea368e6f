"""Token-id output: documents as bit-packed token ids in document order.

A token table is a folder of Parquet files. Each row is a block of whole
documents: their ids and token counts, and their token ids packed by
:mod:`ratewise.llm.word_packing`. ``shard`` numbers the files in document
order and ``shard_start`` counts the shard's ids before the block, so a reader
can seek to any document. Files are written by Spark's own writer, so a job
that loses an executor repeats only that executor's shards.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.llm.text_arrays import Words, lower_ascii, row_blocks, utf8
from ratewise.llm.word_packing import Packed, pack, unpack
from ratewise.sources.sinks import scratch_dir

END_ID = 2
#: Distinct words whose ids a worker remembers; beyond that it forgets those it has met only once.
CACHED_WORDS = 900_000
TOKENIZED_BYTES = 8_000_000
#: A letter and a mark after it never share a token, so "end." can be looked up as "end" and ".".
LETTER_THEN_MARK = r"(\pL)([.,;:!?\"()#$%&*])"

BLOCKS = (
    "shard int, block int, shard_start long, doc_ids array<long>, n_tokens array<long>, "
    "words binary, offsets binary, escapes binary"
)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of each word.

    Equal to encoding the whole text for tokenizers that ignore case, drop white
    space before splitting and never join letters with punctuation marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)
        self._forget_hashes()

    def _forget_hashes(self) -> None:
        self.hashes = np.zeros(0, np.int64)  # in ascending order
        self.spans = np.zeros((0, 2), np.int64)  # where the ids of each hashed word start, and how many there are
        self.hashed_ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the words met more than once since the last time, or none if those are too many."""
        often = self.uses > 1
        often &= np.count_nonzero(often) < CACHED_WORDS // 2
        lengths = np.diff(self.ends)
        self.known = {word: slot for slot, word in enumerate(w for w, kept in zip(self.known, often.tolist()) if kept)}
        self.ids = self.ids[np.repeat(often, lengths)]
        self.ends = np.concatenate(([0], np.cumsum(lengths[often])))
        self.uses = np.zeros(len(self.known), np.int32)

    def _learn(self, words: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, flat))
        self.uses = np.concatenate((self.uses, np.zeros(len(words), np.int32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each text has."""
        data, offsets = utf8(texts)
        if pc.any(pc.match_substring(texts, "<|")).as_py():  # may spell a special token: leave as is
            texts = _strings(data, offsets)
        else:
            texts = pc.replace_substring_regex(_strings(lower_ascii(data), offsets), LETTER_THEN_MARK, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self._forget()
        new = list(set(distinct).difference(self.known))
        if new:
            self._learn(new)
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[slots] += 1
        slots = slots[words.indices.to_numpy()]
        lengths = self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate(([0], np.cumsum(lengths)))
        gather = np.repeat(self.ends[slots] - before[:-1], lengths) + np.arange(before[-1])
        rows = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        return self.ids[gather], np.diff(before[rows])

    def encode_words(self, texts: pa.Array, words: Words, distinct: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`encode` gives, for texts whose ``words`` between white space are known already.

        ``distinct`` has the words' hashes in ascending order, ``which`` the place of each word's hash there.
        Known words are found by their hashes, without making a string of each.
        """
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            return self.encode(texts)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(at == np.searchsorted(self.hashes, distinct, side="right"))
        if len(self.hashes) + len(new) > CACHED_WORDS:
            self._forget_hashes()
            new, at = np.arange(len(distinct)), np.zeros(len(distinct), np.int64)
        if len(new):
            place = np.zeros(len(distinct), np.int64)
            place[which] = np.arange(len(which))
            cuts = zip(words.starts[place[new]].tolist(), words.ends[place[new]].tolist())
            data = words.data.tobytes()
            ids, lengths = self.encode(pa.array([data[a:b] for a, b in cuts], pa.binary()).cast(pa.string()))
            starts = len(self.hashed_ids) + np.cumsum(lengths) - lengths
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.spans = np.insert(self.spans, at[new], np.stack((starts, lengths), axis=1), axis=0)
            self.hashed_ids = np.concatenate((self.hashed_ids, ids))
            at = np.searchsorted(self.hashes, distinct)
        starts, lengths = self.spans[at].T
        lengths = lengths[which]
        before = np.concatenate(([0], np.cumsum(lengths)))
        gather = np.repeat(starts[which] - before[:-1], lengths) + np.arange(before[-1])
        return self.hashed_ids[gather], np.diff(before[words.rows])


_tokenizers: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer; kept between tasks so that known words stay known."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode every ``text``: the rows of a token table, in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``; a null or empty text has
    only that. A null ``doc_id`` sorts first, and rows that share a ``doc_id``
    are all written, ordered by their text. Other columns are ignored. Written
    as Parquet, the rows are what :func:`read_token_table` reads.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches):
        tokenizer, shard, start, number = worker_tokenizer(definition.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for block in row_blocks(batch, "text", TOKENIZED_BYTES):
                ids, counts = tokenizer.encode(block.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                packed = pack(ids)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "block": number,
                            "shard_start": start,
                            "doc_ids": block.column("doc_id").to_pylist(),
                            "n_tokens": (counts + 1).tolist(),
                            "words": packed.words.astype("<u8").tobytes(),
                            "offsets": packed.offsets.astype("<i4").tobytes(),
                            "escapes": packed.escapes.astype("<u8").tobytes(),
                        }
                    ],
                    schema=arrow_blocks,
                )
                start, number = start + len(ids), number + 1

    arrow_blocks = pa.schema(
        [
            ("shard", pa.int32()),
            ("block", pa.int32()),
            ("shard_start", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())),
            ("words", pa.binary()),
            ("offsets", pa.binary()),
            ("escapes", pa.binary()),
        ]
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(parts, F.col("doc_id"), tie).sortWithinPartitions("doc_id", tie, "text")
    return ordered.mapInArrow(encode, BLOCKS)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id, start, n_tokens, ids_crc32, tokens``.

    ``start`` counts the ids of all documents before it; ``tokens`` are its ids
    with the end id, and ``ids_crc32`` is the unsigned CRC-32 of those ids as
    little-endian unsigned 32-bit integers. Columns not selected cost nothing
    beyond the decoding.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the running sum and the broadcast grow with the files, not the rows.
    offsets = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                packed = Packed(
                    np.frombuffer(row["words"], "<u8"),
                    np.frombuffer(row["offsets"], "<i4"),
                    np.frombuffer(row["escapes"], "<u8"),
                )
                ids = unpack(packed, int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(counts), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["shard_start"], pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                        pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), ids.astype(np.int64)),
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids_crc32", "tokens"],
                )

    documents = blocks.mapInArrow(
        decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long, tokens array<long>"
    )
    return documents.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "tokens"
    )


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as a token table in the shared scratch folder and read its index back."""
    path = scratch_dir(docs.sparkSession, "tokens")
    token_blocks(docs, tokenizer_file).write.parquet(path)
    return read_token_table(docs.sparkSession, path).drop("tokens")


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: start, token count and checksum, as read from the files."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return encode_documents(docs, default_tokenizer())

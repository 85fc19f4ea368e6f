"""Language identification as a mixture of languages, fitted per document by EM.

Each language is a distribution over byte trigrams, learned from labelled
texts. A document is read as a mixture of languages: expectation-maximisation
finds their proportions, and the set of languages is the one with the best
likelihood after a penalty for each further language. A background in which all
trigrams are equally likely takes part in every mixture; its share is what fits
no known language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import own_columns, read_corpus, set_aside
from ratewise.llm.text_arrays import lower_ascii, mix64, row_blocks, utf8

UNKNOWN = "und"
#: Trigrams are counted in this many cells.
CELLS = 1 << 15
#: Languages that one model may hold; more labels than this raise an error.
MAX_LANGUAGES = 500
EM_ROUNDS = 8
#: Share of a text that the known languages must hold together.
LEAST_KNOWN = 0.5
JUDGED = ("lang_pred", "score", "lang_mix")


def trigram_cells(column: pa.Array) -> list[np.ndarray]:
    """Trigram cells of each text, in order; case is folded for ASCII and Latin-1 letters."""
    data, offsets = utf8(column)
    data = lower_ascii(data)
    if len(data) > 1:
        capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
        data = data.copy()
        data[1:][capital] += np.uint8(0x20)
    # Digits, marks and white space all only separate words.
    separates = (data < 0x61) | ((data > 0x7A) & (data < 0x80))
    code = np.where(separates, np.uint8(0x20), data).astype(np.uint64)
    if len(code) < 3:
        return [np.zeros(0, np.int64)] * len(column)
    grams = (code[:-2] << np.uint64(16)) | (code[1:-1] << np.uint64(8)) | code[2:]
    cells = (mix64(grams) % np.uint64(CELLS)).astype(np.int64)
    cells[(separates[:-2] & separates[1:-1]) | (separates[1:-1] & separates[2:])] = -1
    rows = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = cells[start : max(start, end - 2)]
        rows.append(own[own >= 0])
    return rows


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probabilities of the trigram cells for each ``lang``, from all rows of ``labelled(text, lang)``.

    Rows without text or language are skipped. Counts are summed per task
    before they are shuffled, so their size depends on languages and cells only.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in row_blocks(batch, "text"):
                for lang, cells in zip(block.column("lang").to_pylist(), trigram_cells(block.column("text"))):
                    total = totals.setdefault(lang, np.zeros(CELLS, np.int64))
                    total += np.bincount(cells, minlength=CELLS)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(total[cells])],
                names=["lang", "cell", "n"],
            )

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    model: dict[str, np.ndarray] = {}
    for row in counts.groupBy("lang").agg(F.collect_list(F.struct("cell", "n")).alias("cells")).toLocalIterator():
        if len(model) == MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        total = np.full(CELLS, 0.5)
        for cell, n in row["cells"]:
            total[cell] += n
        model[row["lang"]] = np.log(total / total.sum()).astype(np.float32)
    return dict(sorted(model.items()))


def _fit(chances: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares after a few EM rounds, and their log-likelihood."""
    total = counts.sum()
    for _ in range(EM_ROUNDS):
        shares = shares * (chances.T @ (counts / (chances @ shares))) / total
    return shares, float(counts @ np.log(chances @ shares))


def language_mixture(cells: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Share of each language (a column of ``model``) in a text given by its trigram cells.

    What is missing from 1 is the share of the background.
    """
    shares = np.zeros(model.shape[1])
    grams, counts = np.unique(cells, return_counts=True)
    logs = np.column_stack([model[grams].astype(np.float64), np.full(len(grams), -np.log(CELLS))])
    chances = np.exp(logs - logs.max(axis=1, keepdims=True)) + 1e-12
    background = len(shares)
    everything, _ = _fit(chances, counts, np.full(background + 1, 1 / (background + 1)))
    order = np.argsort(-everything[:background], kind="stable")
    penalty = np.log(counts.sum()) / 2 + 3
    best = -np.inf
    for size in range(1, len(order) + 1):
        chosen = np.append(order[:size], background)
        start = np.maximum(everything[chosen], 1e-3)
        found, likelihood = _fit(chances[:, chosen], counts, start / start.sum())
        if likelihood - penalty * size <= best:
            break
        best = likelihood - penalty * size
        shares[:] = 0
        shares[chosen[:-1]] = found[:-1]
    return shares


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], least_known: float = LEAST_KNOWN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_mix`` to ``docs``, judged by ``text`` alone.

    ``lang_mix`` maps the languages of the chosen set to their shares of the
    text, ``lang_pred`` is the one with the largest share (ties: the first by
    name) and ``score`` is that share. A text that is null, empty or without any
    letter gets ``und`` with score 0, as does every text if ``model`` is empty, and
    every text of which all languages together hold less than ``least_known``.
    Other columns are kept; equal texts get equal results.
    """
    languages = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.stack(list(model.values()), axis=1) if model else np.zeros((CELLS, 0), np.float32)
    )
    kept = [c for c in docs.columns if c not in JUDGED]
    out = docs.select(
        *kept,
        F.lit("").alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.expr("cast(map() as map<string, double>)").alias("lang_mix"),
    )

    def identify(batches):
        table = shared.value
        for batch in batches:
            for block in row_blocks(batch, "text"):
                names, scores, mixes = [], [], []
                for text, cells in zip(block.column("text"), trigram_cells(block.column("text"))):
                    if not languages or not has_letter(text.as_py()):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        mixes.append([])
                        continue
                    shares = language_mixture(cells, table) if len(cells) else np.full(len(languages), 1 / len(languages))
                    top = int(np.argmax(shares))
                    known = shares.sum() >= least_known - 1e-9
                    names.append(languages[top] if known else UNKNOWN)
                    scores.append(min(1.0, float(shares[top])) if known else 0.0)
                    mixes.append([(languages[i], float(shares[i])) for i in np.flatnonzero(shares).tolist()])
                new = [
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(mixes, pa.map_(pa.string(), pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(
                    [block.column(c) for c in kept] + new, names=[*kept, *JUDGED]
                )

    return out.mapInArrow(identify, out.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that the model never learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def keep_identified(docs: DataFrame, least_known: float = LEAST_KNOWN) -> DataFrame:
    """Documents in known languages, learned from their own ``lang`` labels; columns as in ``docs``.

    Rejected are texts that are null or without a letter, and texts of which the known
    languages together hold less than ``least_known``. A text in several of them stays.
    """
    judged = identify_languages(set_aside(docs, *JUDGED), learn_languages(docs.where(~held_out())), least_known)
    return own_columns(judged.where(F.col("lang_pred") != UNKNOWN), docs)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned language nearest to every document; ``held_out`` marks those the model did not learn from.

    Only texts that are null or without a letter get ``und``.
    """
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    judged = identify_languages(docs.select("doc_id", "text"), model, least_known=0)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

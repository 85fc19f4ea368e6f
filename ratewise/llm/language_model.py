"""Score texts with a small causal self-attention model over subword ids.

The next subword is predicted in two steps. Attention over the subwords before it gives its class, one of
32; how often each subword follows another, counted in the whole training corpus, then gives the
subword within the class. The attention weights are learned from every window of the training
texts: each task trains a copy of the model on its own texts, and the copies are averaged. A text is scored in windows that overlap by half: each
subword once, with 16 to 31 subwords before it in view.

Next to the model's score stands a baseline: the words of the text drawn one by one by their
counts in the training corpus. The most frequent words are looked up in a broadcast table of fixed
size, the others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.llm.text_arrays import SPACED_WORDS, row_blocks, words_of
from ratewise.llm.token_shards import default_tokenizer, worker_tokenizer
from ratewise.sources.sinks import stage

#: Subwords with counts of their own for what follows them; the last stands for all rarer ones.
FREQUENT = 2048
CLASSES = 32
#: Subwords scored at once; as many before them are in view.
STEP = 16
HEADS, KEY, VALUE = 1, 8, 16
#: Numbers that describe a subword by its neighbours; attention weights are learned for these, not for each subword.
TRAITS = 32
#: The corpus is learned in this many rounds; what the tasks of a round have learned is averaged.
ROUNDS = 4
#: Windows a training step, steps that each copy of the model makes at least, and their size.
BATCH, STEPS, RATE = 128, 1000, 0.004
#: The most frequent words, whose counts are broadcast.
HEAD_WORDS = 500_000
#: Words that a task counts at once.
COUNTED_WORDS = 2_000_000
SCORED_WINDOWS = 512
#: Subword ids, two bytes each, that a task scores from one block.
SCORED_BYTES = 500_000


def positive(x: np.ndarray) -> np.ndarray:
    """An approximation of ``exp`` that is linear between powers of two, several times faster than ``exp``."""
    bits = x * UNIT
    bits += ONE
    return from_bits(bits)


#: In the bits of a 32-bit number, ``ONE`` stands for 1 and each further ``UNIT`` multiplies it by about ``e``.
UNIT, ONE = np.float32(2**23 / np.log(2)), np.float32(127 * 2**23)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Numbers whose bits are given, within the range of 32-bit numbers."""
    np.clip(bits, 1, 2e9, out=bits)
    return bits.astype(np.int32).view(np.float32)


@dataclass
class AttentionModel:
    """Weights of the model; subwords are numbered by frequency, and ``START`` opens and ends each text."""

    places: np.ndarray  # frequency rank of each subword id, FREQUENT - 1 for rare ones
    rare: np.ndarray  # log-share of each subword id among those with its rank
    classes: np.ndarray  # class of each rank
    follows: np.ndarray  # log-probability of a rank after another one, given its class
    direct: np.ndarray  # class scores after each rank
    traits: np.ndarray | None  # what usually stands beside each rank; ``None`` if the weights are given by rank
    weights: dict[str, np.ndarray]
    activation: Callable[[np.ndarray], np.ndarray] = positive
    seen: int = 0  # windows that the attention weights were trained on

    def in_bits(self) -> AttentionModel:
        """The same model with scores that :func:`from_bits` takes as they are; it is used to score, not to train."""
        weights = dict(self.weights)
        for head in range(HEADS):
            weights |= {f"{name}{head}": self.by_rank(f"{name}{head}") for name in ("query", "key", "value")}
            weights[f"query{head}"] = weights[f"query{head}"] * UNIT
            weights[f"lag{head}"] = weights[f"lag{head}"] * UNIT + ONE
        weights["out"] = weights["out"] * UNIT
        return replace(self, weights=weights, direct=self.direct * UNIT + ONE, traits=None, activation=from_bits)

    def by_rank(self, name: str) -> np.ndarray:
        """The query, key or value of each rank."""
        return self.weights[name] if self.traits is None else self.traits @ self.weights[name]

    def attend(self, keys: np.ndarray, first: np.ndarray) -> tuple:
        """Class scores behind the last ``STEP`` of ``2 * STEP`` ranks per row; ``first`` rows have no earlier half."""
        queries, kept, context = keys[:, STEP:], [], []
        for head in range(HEADS):
            q, k, v = (self.by_rank(f"{name}{head}").take(at, axis=0) for name, at in (("query", queries), ("key", keys), ("value", keys)))
            scores = q @ k.transpose(0, 2, 1)
            scores += self.weights[f"lag{head}"][LAGS]
            share = self.activation(scores)
            share *= SEEN
            share[first, :, :STEP] = 0
            total = (share.reshape(-1, 2 * STEP) @ np.ones(2 * STEP, np.float32)).reshape(*share.shape[:2], 1)
            context.append(share @ v / total)
            kept.append((q, k, v, share, total))
        context = np.concatenate(context, axis=2)
        scores = self.direct.take(queries, axis=0)  # one product of two matrices is much faster than one for each window
        scores += (context.reshape(-1, HEADS * VALUE) @ self.weights["out"]).reshape(scores.shape)
        return scores, context, kept

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each of several texts, given by their subword ids in a row.

        Each text is followed by the end mark, the number after the last subword id; ``lengths`` leave it out.
        """
        start = len(self.places) - 1
        ends = np.cumsum(lengths + 1)
        ranks = self.places.take(ids)
        before = np.concatenate(([self.places[start]], ranks[:-1]))
        targets = self.classes.take(ranks)
        fixed = self.follows.reshape(-1).take(before * FREQUENT + ranks) + self.rare.take(ids)
        windows = -(-(lengths + 1) // STEP)
        text = np.repeat(np.arange(len(lengths)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = (ends - lengths - 1)[text] + number * STEP
        padded = np.concatenate((before, np.zeros(STEP, np.int64)))
        targets = np.concatenate((targets, np.zeros(STEP, targets.dtype)))
        chances = np.empty(len(ids), np.float32)
        for at in range(0, len(begin), SCORED_WINDOWS):
            part = begin[at : at + SCORED_WINDOWS]
            keys = padded.take(np.maximum(part[:, None] + np.arange(-STEP, STEP), 0))
            scores = self.activation(self.attend(keys, number[at : at + SCORED_WINDOWS] == 0)[0]).reshape(-1, CLASSES)
            place = (part[:, None] + np.arange(STEP)).ravel()
            own = scores.reshape(-1).take(np.arange(len(place)) * CLASSES + targets.take(place))
            inside = place < np.repeat(ends[text[at : at + SCORED_WINDOWS]], STEP)
            chances[place[inside]] = (own / (scores @ np.ones(CLASSES, np.float32)))[inside]
        return np.add.reduceat((np.log(chances) + fixed).astype(np.float64), ends - lengths - 1)


#: Distance from each of the last ``STEP`` places of a window back to every place in it.
LAGS = np.maximum(np.arange(STEP)[:, None] + STEP - np.arange(2 * STEP), 0)
#: 1 for every place up to one's own, 0 for those behind it.
SEEN = (np.arange(STEP)[:, None] + STEP >= np.arange(2 * STEP)).astype(np.float32)


def _classes(pairs: np.ndarray) -> np.ndarray:
    """Ranks grouped by what stands before and after them, by k-means weighted with their counts."""
    size = pairs.sum(axis=0)
    profile = np.hstack([pairs[:, :256], pairs.T[:, :256]]) / np.maximum(size, 1)[:, None]
    profile, centres = np.sqrt(profile), np.sqrt(profile)[:CLASSES].copy()
    for _ in range(12):
        nearest = np.argmax(profile @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)
        for c in np.unique(nearest):
            chosen = nearest == c
            centres[c] = np.average(profile[chosen], axis=0, weights=size[chosen] + 1e-6)
    return nearest


def _traits(pairs: np.ndarray) -> np.ndarray:
    """The main directions in which ranks differ by what stands before and after them, each of unit variance, and a constant."""
    size = pairs.sum(axis=0) + 1e-6
    profile = np.sqrt(np.hstack([pairs[:, :256], pairs.T[:, :256]]) / np.maximum(size, 1)[:, None])
    profile -= np.average(profile, axis=0, weights=size)
    spread, axes = np.linalg.eigh((profile * (size / size.sum())[:, None]).T @ profile)
    found = profile @ axes[:, : -TRAITS : -1] / np.sqrt(np.maximum(spread[: -TRAITS : -1], 1e-6))
    return np.hstack([np.clip(found, -5, 5), np.ones((len(found), 1))]).astype(np.float32)


def untrained_model(counts: np.ndarray, pairs: np.ndarray) -> AttentionModel:
    """The model that knows only what follows what.

    ``counts`` has the number of each subword id and, last, of text ends; ``pairs`` how often each rank follows another.
    """
    places = subword_ranks(counts)
    smooth = counts + 0.1
    rare = np.log(smooth / np.bincount(places, smooth, minlength=FREQUENT)[places]).astype(np.float32)
    share = np.where(np.bincount(places, minlength=FREQUENT) > 0, pairs.sum(axis=0) + 0.1, 0)
    kinds = np.count_nonzero(pairs, axis=1)[:, None]
    chance = np.maximum(pairs - 0.7, 0) + (0.7 * kinds + 0.1) * share / share.sum()
    chance /= chance.sum(axis=1, keepdims=True)
    classes = _classes(pairs)
    by_class = np.stack([chance[:, classes == c].sum(axis=1) for c in range(CLASSES)], axis=1)
    follows = np.log(np.maximum(chance, 1e-30) / np.maximum(by_class[:, classes], 1e-30)).astype(np.float32)
    draw, weights = np.random.default_rng(7), {}
    for head in range(HEADS):
        for name, width in (("query", KEY), ("key", KEY), ("value", VALUE)):
            weights[f"{name}{head}"] = draw.normal(0, 0.3 / TRAITS**0.5, (TRAITS, width)).astype(np.float32)
        weights[f"lag{head}"] = np.linspace(0, -3 if head else 0, 2 * STEP).astype(np.float32)
    weights["out"] = np.zeros((HEADS * VALUE, CLASSES), np.float32)
    direct = np.log(np.maximum(by_class, 1e-30)).astype(np.float32)
    return AttentionModel(places, rare, classes, follows, direct, _traits(pairs), weights)


def subword_ranks(counts: np.ndarray) -> np.ndarray:
    """Frequency rank of each subword id; the text end has rank 0 and rare subwords share the last one."""
    order = np.argsort(-counts[:-1], kind="stable")[: FREQUENT - 2]
    places = np.full(len(counts), FREQUENT - 1)
    places[order] = np.arange(1, len(order) + 1)
    places[-1] = 0
    return places


def _gradients(model: AttentionModel, keys: np.ndarray, targets: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over windows, by backpropagation; ``targets`` are classes, -1 for none."""
    scores, context, kept = model.attend(keys, first)
    error, context, targets = positive(scores).reshape(-1, CLASSES), context.reshape(-1, HEADS * VALUE), targets.ravel()
    known = targets >= 0
    share_of_one = (known / np.float32(max(1, known.sum()))).astype(np.float32)
    error *= (share_of_one / (error @ np.ones(CLASSES, np.float32)))[:, None]
    error.reshape(-1)[np.arange(len(targets)) * CLASSES + targets * known] -= share_of_one
    found = {"out": context.T @ error}
    back = error @ model.weights["out"].T
    beside = model.traits.take(keys.ravel(), axis=0).T
    for head, (q, k, v, share, total) in enumerate(kept):
        part = slice(head * VALUE, (head + 1) * VALUE)
        own = back[:, part].reshape(-1, STEP, VALUE)
        share /= total
        through = own @ v.transpose(0, 2, 1)
        through -= ((back[:, part] * context[:, part]) @ np.ones(VALUE, np.float32)).reshape(-1, STEP, 1)
        through *= share
        lags = np.ones(len(keys), np.float32) @ through.reshape(len(keys), -1)
        found[f"lag{head}"] = np.bincount(LAGS.ravel(), lags, minlength=2 * STEP).astype(np.float32)
        change = np.zeros((len(keys), 2 * STEP, 2 * KEY + VALUE), np.float32)
        np.matmul(through, k, out=change[:, STEP:, :KEY])
        np.matmul(through.transpose(0, 2, 1), q, out=change[:, :, KEY : 2 * KEY])
        np.matmul(share.transpose(0, 2, 1), own, out=change[:, :, 2 * KEY :])
        change = beside @ change.reshape(-1, 2 * KEY + VALUE)
        found |= {f"query{head}": change[:, :KEY], f"key{head}": change[:, KEY : 2 * KEY], f"value{head}": change[:, 2 * KEY :]}
    return found


def train(model: AttentionModel, windows: np.ndarray, rate: float = RATE, least: int | None = None, state: dict | None = None) -> None:
    """Fit the attention weights by Adam on rows of ``2 * STEP + 1`` ranks; -1 stands before and behind a text.

    All rows are used equally often: once, or until ``least`` steps (``STEPS`` if not given) are made. ``state`` keeps
    the moments from one call to the next.
    """
    draw, state = np.random.default_rng(11), {} if state is None else state
    least = (STEPS if least is None else least) * bool(len(windows))
    for _ in range(max(1, -(-least // max(1, -(-len(windows) // BATCH))))):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows, done = windows[order[at : at + BATCH]], state.get("steps", 0) + 1
            after = rows[:, STEP + 1 :]
            targets = np.where(after >= 0, model.classes[after], -1)
            gradients = _gradients(model, np.maximum(rows[:, :-1], 0), targets, rows[:, 0] < 0)
            steep = max(1.0, sum(float((g**2).sum()) for g in gradients.values()) ** 0.5)
            scale = rate * min(1, len(rows) / BATCH) * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
            for name, change in gradients.items():
                change, (mean, square) = change / steep, state.get(name, (0, 0))
                state[name] = mean, square = mean + 0.1 * (change - mean), square + 0.01 * (change**2 - square)
                model.weights[name] = (model.weights[name] - scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
            state["steps"] = done


def _summed(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The whole numbers that ``work`` makes of the blocks of each task, added up over all tasks; not for long results."""

    def run(batches):
        total = work(block for batch in batches for block in row_blocks(batch, "ids"))
        cells = np.append(np.flatnonzero(total[:-1]), len(total) - 1)  # the last one tells the size
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    table = rows.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = table.column("cell").to_numpy()
    total = np.zeros(cells.max(initial=-1) + 1, np.int64)
    total[cells] = table.column("n").to_numpy()
    return total


def _counted(rows: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """How often ``keep`` gives each number below ``size`` over all blocks."""

    def count(blocks):
        total = np.zeros(size, np.int64)
        for block in blocks:
            np.add.at(total, keep(block), 1)
        return total

    total = _summed(rows, count)
    return total if len(total) else np.zeros(size, np.int64)


def _ids(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts in a row, each followed by ``end``, and the number of each text's own ids."""
    held = batch.column("ids")
    lengths = np.array([x.as_buffer().size // 2 for x in held], np.int64)
    ids = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_buffer(), np.uint16) for x in held)]).astype(np.int64)
    return np.insert(ids, np.cumsum(lengths), end), lengths


def learn_model(encoded: DataFrame, vocabulary: int) -> AttentionModel:
    """Count and train on all rows of ``encoded(row, ids)``; without any, all subwords are equally likely."""
    counts = _counted(encoded.select("ids"), lambda block: _ids(block, vocabulary)[0], vocabulary + 1)
    places = subword_ranks(counts)

    def following(block):
        ranks = places[_ids(block, vocabulary)[0]]
        return np.concatenate(([0], ranks[:-1])) * FREQUENT + ranks  # what follows an end is the next text's start

    pairs = _counted(encoded.select("ids"), following, FREQUENT**2).reshape(FREQUENT, FREQUENT)
    model = untrained_model(counts, pairs)
    copies = int(counts.sum()) // (STEP * BATCH * STEPS)
    for number in range(ROUNDS):
        # Each round takes other texts; a small corpus is gone over in every round.
        part = encoded.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == number) if copies else encoded
        _train_round(model, part.select("ids").coalesce(max(1, copies)), RATE * (1 - number / ROUNDS), 0 if copies else STEPS // ROUNDS)
    return model.in_bits()


def _train_round(model: AttentionModel, texts: DataFrame, rate: float, least: int) -> None:
    """Train a copy of the model in each task and take the mean of their weights, by the number of windows."""
    places, start = model.places, replace(model, places=None, rare=None, follows=None)
    precision = 2.0**20  # sums of whole numbers do not depend on the order of tasks

    def fit(blocks):
        own, state, seen = replace(start, weights=dict(start.weights)), {}, 0
        for block in blocks:
            ids, lengths = _ids(block, len(places) - 1)
            windows = training_windows(places[np.delete(ids, np.cumsum(lengths + 1) - 1)], lengths)
            train(own, windows, rate, least, state)
            seen += len(windows)
        weights = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64)
        return np.append(np.rint(weights * seen * precision), seen).astype(np.int64)

    total = _summed(texts, fit)
    if len(total) and total[-1]:
        seen = int(total[-1])
        cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
        parts = np.split((total[:-1] / (seen * precision)).astype(np.float32), cuts)
        model.weights = {name: part.reshape(w.shape) for (name, w), part in zip(model.weights.items(), parts)}
        model.seen += seen


def training_windows(ranks: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Windows that cover each of several texts, given by their ranks in a row, once; -1 stands before and behind a text."""
    lengths = np.atleast_1d(lengths)
    count = -(-(lengths + 1) // STEP)
    widths = (count + 1) * STEP + 1
    starts = np.cumsum(widths) - widths
    padded = np.full(widths.sum(), -1)
    padded[starts + STEP] = 0
    padded[starts + STEP + 1 + lengths] = 0
    padded[np.arange(len(ranks)) + np.repeat(starts + STEP + 1 - np.cumsum(lengths) + lengths, lengths)] = ranks
    begin = np.arange(count.sum()) * STEP + np.repeat(starts - STEP * (np.cumsum(count) - count), count)
    return padded[begin[:, None] + np.arange(2 * STEP + 1)]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n`` over all texts; A-Z count as a-z."""

    def counted(held):
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    def count(batches):
        held = []
        for batch in batches:
            for block in row_blocks(batch, "text"):
                held.append(words_of(block.column("text"), SPACED_WORDS).hashes)
                if sum(map(len, held)) >= COUNTED_WORDS:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The rows of ``words(word, n)`` with the largest ``n``: as many as fit in ``most`` with a common lower bound.

    The bound comes from a histogram of a few hundred steps, so no task has to sort the words of all others.
    """
    step, held, least = F.floor(F.log2("n") * 8), 0, None
    for row in words.groupBy(step.alias("step")).count().orderBy(F.col("step").desc()).collect():
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return words.where(F.lit(False) if least is None else step >= least)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ascending order and the place of each number there, without sorting all of them."""
    found = pa.array(hashes).dictionary_encode()
    distinct = found.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return distinct[order], places[found.indices.to_numpy()]


ENCODED = (
    "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
    "rest array<struct<word: long, k: long>>, ids binary"
)


def _encode(tokenizer_file, head):
    """Subword ids and word statistics of each text; words outside the broadcast ``head`` are listed in ``rest``."""
    rest_type = pa.struct([("word", pa.int64()), ("k", pa.int64())])

    def scan(batches):
        tokenizer, (known_words, known_counts) = worker_tokenizer(tokenizer_file.value), head.value
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words = words_of(block.column("text"), SPACED_WORDS)
                owner = np.repeat(np.arange(block.num_rows), np.diff(words.rows))
                distinct, which = _distinct(words.hashes.view(np.int64))
                ids, lengths = tokenizer.encode_words(block.column("text"), words, distinct, which)
                cuts = np.cumsum(lengths)
                ids = ids.astype(np.uint16)
                place = np.minimum(np.searchsorted(known_words, distinct), max(len(known_words) - 1, 0))
                found = known_words[place] == distinct if len(known_words) else np.zeros(len(distinct), bool)
                logs = np.where(found, np.log10((known_counts[place] if len(known_words) else 0) + 1.0), 0)
                inside = found[which]
                rest = np.unique(owner[~inside] * len(distinct) + which[~inside], return_counts=True)
                row, word = np.divmod(rest[0], max(len(distinct), 1))
                ends = np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(distinct[word]), pa.array(rest[1])], fields=list(rest_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(block.column(c) for c in ("row", "doc_id", "held_out")),
                        pa.array(np.diff(words.rows) + 1),
                        pa.array(np.bincount(owner, inside, minlength=block.num_rows).astype(np.int64)),
                        pa.array(np.bincount(owner, logs[which], minlength=block.num_rows)),
                        pa.ListArray.from_arrays(ends, structs),
                        pa.array([ids[a:b].tobytes() for a, b in zip(cuts - lengths, cuts)], pa.binary()),
                    ],
                    names=["row", "doc_id", "held_out", "n_tokens", "known", "logs", "rest", "ids"],
                )

    return scan


def score_texts(docs: DataFrame, held_out: Column, tokenizer_file: str) -> DataFrame:
    """Score every ``text`` by a model learned from the rows where ``held_out`` is false.

    Returns one row per row of ``docs``: ``doc_id, held_out``; ``n_tokens``, its words (separated by ASCII
    white space, A-Z lower-cased) and one end; ``n_known``, how many of those occur in the training texts;
    ``train_tokens``, the number of tokens there; ``base_score``, the log10 probability of the tokens drawn by
    their training counts, each raised by one; and ``score``, the model's log10 probability of the text's subword
    ids and end. A null text is empty, with only an end. Repeated rows count each. Other columns are ignored. The
    tokenizer may have up to 65,535 subwords.
    """
    spark = docs.sparkSession
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    if vocabulary >= 2**16:
        raise ValueError(f"the tokenizer has {vocabulary} subwords; at most 65,535 are supported")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")

    words = stage(count_words(docs.where(~F.col("held_out"))), "words")
    texts = docs.where(~F.col("held_out")).count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    head = most_frequent(words, HEAD_WORDS).toArrow()
    order = np.argsort(head.column("word").to_numpy())
    head = spark.sparkContext.broadcast(tuple(head.column(c).to_numpy()[order] for c in ("word", "n")))

    scan = _encode(spark.sparkContext.broadcast(definition), head)
    encoded = stage(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(scan, ENCODED), "encoded")
    model = spark.sparkContext.broadcast(learn_model(encoded.where(~F.col("held_out")).select("row", "ids"), vocabulary))

    def score(batches):
        for batch in batches:
            for block in row_blocks(batch, "ids", SCORED_BYTES):
                ids, lengths = _ids(block, vocabulary)
                found = model.value.log_probabilities(ids, lengths) / np.log(10)
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(found)], names=[*block.schema.names[:-1], "score"])

    kept = encoded.select("row", "doc_id", "held_out", "n_tokens", "known", "logs", "ids")
    scored = kept.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, score double")
    rest = encoded.select("row", F.inline("rest")).join(words, "word")
    rest = rest.groupBy("row").agg(F.sum("k").alias("more"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(texts + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, chosen by id, is held out from learning."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return score_texts(docs, F.coalesce(remainder == 2, F.lit(True)), default_tokenizer())

"""Mixing sources to target sizes by entropy balancing.

Each source gets a target number of words. Among all document rates between 0
and ``MOST_COPIES`` that meet the targets, the chosen ones are closest in
relative entropy to taking every document once. Convex duality gives these rates
as an exponential tilt, ``min(MOST_COPIES, exp(multiplier * size))``, with one
multiplier per source, found by Newton's method on distributed sums. Rates are
then rounded to whole copies so that each source stays near its target.

Everything runs on DataFrame functions. Newton's sums run over distinct
(source, size) pairs, so a large source costs no more than its distinct sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import read_corpus
from ratewise.operators.positions import dense_positions
from ratewise.sources.sinks import stage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Equal-sized documents of a source are numbered in so many groups.
GROUPS = 64
TOLERANCE = 1e-7
MOST_ROUNDS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes(source, size, n)``.

    Sources take the weights in turn, in code-point order with null last, and
    share ``share`` times all words. No target exceeds ``MOST_COPIES`` times its
    source's words; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    totals = totals.withColumn("_all", F.lit(0)).withColumn("_null", F.col("source").isNull())
    ranked = dense_positions(totals, "_all", [F.col("_null"), F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("pos") - 1) % len(weights) + 1).cast("double")
    ranked = stage(ranked.select("source", "source_size", weight.alias("weight")), "sources")

    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    most = MOST_COPIES * F.col("source_size")
    # Words per unit of weight, raised until no source below its limit is owed more.
    rate, full = 0.0, None
    while True:
        limited = F.col("weight") * F.lit(rate) >= most
        row = ranked.agg(
            F.sum(F.when(limited, most).otherwise(0)), F.sum(F.when(limited, 0).otherwise(F.col("weight"))), F.count_if(limited)
        ).first()
        if not row[1] or row[2] == full:
            break
        full = row[2]
        rate = max(rate, (share * total - row[0]) / row[1])
    target = F.least(most.cast("double"), F.col("weight") * F.lit(rate))
    return ranked.select("source", "source_size", target.alias("target"))


def _same(left: DataFrame, right: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, where nulls are equal too; they appear once."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(renamed, same, how).drop(*[f"_{c}" for c in columns])


def _rate(multiplier, size, mean):
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.lit(50.0), multiplier * size / mean)))


def tilt_multipliers(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual: one multiplier per source so that its rates meet its target.

    Each round sums the words taken and their slope per source, then steps by
    Newton on the logarithm, halving the known bracket where a step would leave it.
    A target at the limit needs no solution: every document is taken in full.
    """
    counts = sizes.where("size > 0").groupBy("source").agg(F.sum("n").alias("docs"))
    state = _same(targets, counts, "source").select(
        "source",
        "target",
        (F.col("source_size") / F.col("docs")).alias("mean"),
        F.lit(0.0).alias("multiplier"),
        (-60 * F.col("source_size") / F.col("docs")).alias("low"),
        (F.col("source_size") / F.col("docs")).alias("high"),
        (F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - TOLERANCE)).alias("full"),
    )
    state = stage(state, "multipliers")
    cells = sizes.where("size > 0")
    for _ in range(MOST_ROUNDS):
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("mean"))
        slope = F.when(rate < MOST_COPIES, rate * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = _same(cells, state, "source").groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("taken"), F.sum(F.col("n") * F.col("size") * slope).alias("slope")
        )
        over = F.col("taken") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("multiplier"))
        high = F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope")
        inside = step.isNotNull() & (step > low) & (step < high)
        done = F.col("full") | (F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target"))
        state = stage(
            _same(state, sums, "source").select(
                "source",
                "target",
                "mean",
                F.when(done, F.col("multiplier")).when(inside, step).otherwise((low + high) / 2).alias("multiplier"),
                F.when(done, F.col("low")).otherwise(low).alias("low"),
                F.when(done, F.col("high")).otherwise(high).alias("high"),
                "full",
                done.alias("done"),
            ),
            "multipliers",
        )
        if state.where("not done").isEmpty():
            break
    return state.select("source", "mean", "multiplier", "full")


def _cell_copies(sizes: DataFrame, targets: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Whole copies for all documents of a source and size together: ``source, size, n, cell_copies``.

    Rates are added up from the smallest size to the largest and a copy is given
    whenever the sum passes a half. What the source's total then lacks or has
    too much is settled in the largest sizes that fit into it.
    """
    rate = F.when(F.col("full"), F.lit(float(MOST_COPIES)))
    rate = rate.otherwise(_rate(F.col("multiplier"), F.col("size"), F.col("mean")))
    rated = _same(sizes.where("size > 0"), multipliers, "source").withColumn("rate", rate)
    until = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("n") * F.col("rate")).over(until)
    rated = rated.withColumn("total", total)
    copies = F.floor(F.col("total") + 0.5) - F.floor(F.col("total") - F.col("n") * F.col("rate") + 0.5)
    copies = F.greatest(F.lit(0), F.least(copies, MOST_COPIES * F.col("n")))
    rated = stage(rated.select("source", "size", "n", copies.alias("cell_copies")), "cells")

    # Each settled size leaves less than half of the difference, so few sizes change.
    listed = rated.groupBy("source").agg(
        F.sum(F.col("cell_copies") * F.col("size")).alias("taken"),
        F.sort_array(F.collect_list(F.struct("size", "n", "cell_copies")), asc=False).alias("cells"),
    )
    change = F.expr(
        f"""
        aggregate(
            cells,
            named_struct('rest', cast(round(target) as bigint) - taken,
                         'changes', cast(array() as array<struct<size: bigint, change: bigint>>)),
            (state, cell) -> if(
                abs(state.rest) < cell.size
                    or if(state.rest > 0, {MOST_COPIES} * cell.n - cell.cell_copies, cell.cell_copies) = 0,
                state,
                named_struct(
                    'rest', state.rest - sign(state.rest) * cell.size * least(abs(state.rest) div cell.size,
                        if(state.rest > 0, {MOST_COPIES} * cell.n - cell.cell_copies, cell.cell_copies)),
                    'changes', array_append(state.changes, named_struct('size', cell.size, 'change',
                        sign(state.rest) * least(abs(state.rest) div cell.size,
                        if(state.rest > 0, {MOST_COPIES} * cell.n - cell.cell_copies, cell.cell_copies)))))),
            state -> state.changes)
        """.replace("sign(state.rest)", "if(state.rest > 0, 1L, -1L)")
    )
    changes = _same(listed, targets, "source").select("source", F.inline(change))
    settled = _same(rated, changes, "source", "size", how="left")
    settled = settled.withColumn("cell_copies", F.col("cell_copies") + F.coalesce("change", F.lit(0))).drop("change")
    wordless = sizes.where("size = 0").select("source", "size", "n", F.col("n").alias("cell_copies"))
    return settled.unionByName(wordless)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row per document: ``doc_id``, ``source``, ``text_hash``, ``size``
    (its words, 0 for a null text), ``source_size``, ``target`` (of its source), ``copies``
    (0 to ``MOST_COPIES``) and ``taken`` (``copies * size``). Documents without words
    are taken once. A null source is a source of its own. Reruns agree; repeated
    rows each count, and which of several equal rows is taken more often does not matter.
    """
    text_hash = F.xxhash64("text")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        text_hash.alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(GROUPS)).alias("group"),
    )
    rows = stage(rows, "sizes")
    groups = stage(rows.groupBy("source", "size", "group").agg(F.count("*").alias("n")), "groups")
    sizes = groups.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = stage(source_targets(sizes, weights, share), "targets")
    multipliers = tilt_multipliers(sizes, targets)

    cells = stage(_cell_copies(sizes, targets, multipliers), "cells")

    # A document's place among those of its source and size decides whether it gets the extra copy.
    earlier = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    order = Window.partitionBy("source", "size", "group").orderBy("doc_id", "text_hash")
    numbered = rows.withColumn("number", F.row_number().over(order))
    placed = _same(numbered, groups, "source", "size", "group").withColumn("place", F.col("before") + F.col("number"))
    joined = _same(_same(placed, cells, "source", "size"), targets, "source")
    copies = F.expr("place * cell_copies div n - (place - 1) * cell_copies div n")
    return joined.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", copies.alias("copies")
    ).withColumn("taken", F.col("copies") * F.col("size"))


def repeat_by_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it; columns as in ``docs``."""
    taken = mix_sources(docs, weights, share).select("doc_id", "text_hash", "copies")
    taken = taken.groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    rows = docs.withColumn("_mixed_text", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d._mixed_text") == F.col("m.text_hash"))
    # Rows that repeat a document in full share its copies evenly, rounded up.
    each = F.ceil(F.col("m.copies") / F.col("m.rows")).cast("int")
    joined = rows.join(taken.alias("m"), same).where("m.copies > 0")
    return joined.select("d.*", F.explode(F.array_repeat(F.lit(0), each)).alias("_copy")).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document, with its source's size and target."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")

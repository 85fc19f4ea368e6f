"""Top-n recommendations: unrated items ranked by a predictor, ties to the smaller item id.

Ranking order everywhere: prediction rounded to 9 decimals, descending, then
``item_id`` ascending; ranks start at 1. Candidates are the items with at
least one training rating that the user has not rated.

Single user
    Score every candidate for the user (one row per item) and keep the top n
    with a distributed top-k (``TakeOrderedAndProject``).

Many users, without a users x items product
    For a fixed user the baseline is piecewise linear in the item deviation
    ``d``: slope ``5 - m`` for ``d > 0``, ``m - 1`` for ``d < 0``, flat at
    ``d = 0`` and the global mean when ``d`` is NULL. Items are therefore put
    in *lists* by region of ``d`` (positive, zero, negative, NULL), each sorted
    so that the score can only fall along the list for the users reading it:
    by ``d`` descending (slope > 0), ascending (slope < 0), or by penalty for a
    flat score. For the penalized method the sloped lists are also split into
    penalty bands, and a list's bound subtracts its smallest penalty.

    Every user reads from each of their lists the first ``n + h`` positions,
    ``h`` being the user's rated items near the head of that list, via an equi-join on
    ``explode(sequence(1, k))`` against the list positions. A verification step
    then compares the item just past each window (and a bound for the rest of
    its list) with the user's n-th score, rounding and item-id ties included.
    Users whose top n could still change get a wider window (at least doubled)
    and run again; everyone else is final. The result equals scoring every
    candidate, with per-user work proportional to ``n`` times the number of
    lists plus the user's history.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.scoring import baseline as baseline_expr
from ratewise.functions.scoring import rank_score
from ratewise.operators.model import RatingModel
from ratewise.operators.positions import dense_positions
from ratewise.sources.sinks import ensure_checkpoint_dir, stage

RANKED_METHODS = ("baseline", "penalized")
PENALTY_BANDS = 8
#: Lists are broadcast up to this position; what users read beyond it is joined by a shuffle.
HEAD_POSITIONS = 1000


def _check_method(method: str) -> None:
    if method not in RANKED_METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {RANKED_METHODS}")


def user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, item_id, n_ratings``: the items each listed user has rated, with row counts."""
    return (
        ratings.join(users.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


def candidate_items(items: DataFrame, ratings: DataFrame, user_id: int) -> DataFrame:
    """The rows of ``items`` whose ``item_id`` ``user_id`` has no rating row for (an anti-join).

    ``items`` holds one row per rated item, with any further columns kept;
    the user's history is a filter on ``ratings`` that reaches its scan.
    """
    rated = ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id")
    return items.join(rated, "item_id", "left_anti")


def _score(method: str, m: Column, d: Column, pen: Column, g: Column) -> Column:
    """The method's prediction for a known user: same expression as the predictors use."""
    if method == "baseline":
        return F.when(d.isNull(), g).otherwise(baseline_expr(m, d))
    return F.when(d.isNull(), g).otherwise(baseline_expr(m, d) - pen)


def recommend_for_user(model: RatingModel, ratings: DataFrame, user_id: int, n: int, method: str) -> DataFrame:
    """Top ``n`` unrated items for one user: ``user_id, rank, item_id, prediction``.

    A user without training rows gets no rows.
    """
    _check_method(method)
    user = model.users.where(F.col("user_id") == F.lit(user_id)).select("user_id", "user_mean")
    candidates = candidate_items(model.items, ratings, user_id)
    g = F.broadcast(model.global_row.select("global_mean"))
    scored = (
        candidates.crossJoin(F.broadcast(user))
        .crossJoin(g)
        .select(
            "user_id",
            "item_id",
            _score(
                method, F.col("user_mean"), F.col("deviation"), F.col("penalty"), F.col("global_mean")
            ).alias("prediction"),
        )
        .withColumn("_rs", rank_score(F.col("prediction")))
    )
    top = scored.orderBy(F.desc("_rs"), F.asc("item_id")).limit(n)
    return top.select(
        "user_id",
        F.row_number().over(Window.orderBy(F.desc("_rs"), F.asc("item_id"))).cast("int").alias("rank"),
        "item_id",
        "prediction",
    )


def recommend_with_predictor(
    predictor, ratings: DataFrame, user_id: int, n: int
) -> DataFrame:
    """Top ``n`` unrated items for one user under any ``(train, pairs) -> predictions`` callable.

    A custom predictor offers no ordering to prune by, so every candidate of
    the user (one row per rated item) is scored; rows the predictor drops are
    not ranked. Returns ``user_id, rank, item_id, prediction``.
    """
    known = ratings.where(F.col("user_id") == F.lit(user_id)).select("user_id").limit(1)
    candidates = candidate_items(ratings.select("item_id").distinct(), ratings, user_id).crossJoin(
        F.broadcast(known)
    )
    scored = predictor(ratings, candidates.select("user_id", "item_id")).withColumn(
        "_rs", rank_score(F.col("prediction"))
    )
    top = scored.orderBy(F.desc("_rs"), F.asc("item_id")).limit(n)
    return top.select(
        "user_id",
        F.row_number().over(Window.orderBy(F.desc("_rs"), F.asc("item_id"))).cast("int").alias("rank"),
        "item_id",
        "prediction",
    )


# --- many users -----------------------------------------------------------------------------


def _method_items(items: DataFrame, method: str, bands: int) -> DataFrame:
    """Items with the region of ``d``, the penalty the method subtracts, and its penalty band."""
    d = F.col("deviation")
    region = (
        F.when(d.isNull(), F.lit("null"))
        .when(d > 0, F.lit("pos"))
        .when(d < 0, F.lit("neg"))
        .otherwise(F.lit("zero"))
    )
    if method == "baseline":
        pen = F.lit(0.0)
    else:
        pen = F.when(d.isNull(), F.lit(0.0)).otherwise(F.col("penalty"))
    rows = items.select(
        F.lit(method).alias("method"), "item_id", d.alias("d"), pen.alias("pen"), region.alias("region")
    )
    if method == "penalized" and bands > 1:
        span = rows.agg(F.min("pen").alias("_lo"), F.max("pen").alias("_hi"))
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bands))
        band = F.coalesce(
            F.least(F.floor(F.try_divide(F.col("pen") - F.col("_lo"), width)), F.lit(bands - 1)),
            F.lit(0),
        ).cast("int")
        return rows.crossJoin(F.broadcast(span)).withColumn("band", band).drop("_lo", "_hi")
    return rows.withColumn("band", F.lit(0))


def _item_lists(model: RatingModel, methods: list[str], bands: int) -> DataFrame:
    """Items placed in ordered lists, with positions, run ends and what follows each run.

    Columns: ``list_id, method, region, variant, band, item_id, d, pen, pos,
    list_len, pen_min, run_end, next_d, next_pen``. ``pen`` is what the method
    subtracts (0 for the baseline). A *run* is a stretch of equal ``(d, pen)``,
    which scores equally for every user and is ordered by id.
    """
    items = None
    for method in methods:
        part = _method_items(model.items, method, bands)
        items = part if items is None else items.unionByName(part)

    sloped = items.where(F.col("region").isin("pos", "neg"))
    up = sloped.withColumn("variant", F.lit("up")).withColumn("_key", -F.col("d"))
    down = sloped.withColumn("variant", F.lit("down")).withColumn("_key", F.col("d"))
    flat = items.withColumn("variant", F.lit("flat")).withColumn("band", F.lit(-1)).withColumn(
        "_key", F.lit(0.0)
    )
    lists = up.unionByName(down).unionByName(flat).withColumn(
        "list_id", F.concat_ws(":", "method", "region", "variant", F.col("band").cast("string"))
    )
    # Sloped lists score ``f(d) - pen`` and flat lists ``constant - pen``: both
    # fall along (key, pen), and ties of a run go to the smaller id.
    order = [F.col("_key").asc(), F.col("pen").asc(), F.col("item_id").asc()]
    ranked = dense_positions(lists, "list_id", order)

    per_list = ranked.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("list_len"), F.min("pen").alias("pen_min")
    )
    runs = ranked.groupBy("list_id", "_key", "pen").agg(
        F.min("pos").alias("run_start"), F.max("pos").alias("run_end"), F.first("d").alias("_run_d")
    )
    following = runs.select(
        "list_id",
        (F.col("run_start") - 1).alias("run_end"),
        F.col("_run_d").alias("next_d"),
        F.col("pen").alias("next_pen"),
    )
    run_info = runs.join(following.hint("merge"), ["list_id", "run_end"], "left").select(
        "list_id", "_key", "pen", "run_end", "next_d", "next_pen"
    )
    return (
        ranked.join(run_info.hint("merge"), ["list_id", "_key", "pen"])
        .join(F.broadcast(per_list), "list_id")
        .select(
            "list_id", "method", "region", "variant", "band", "item_id", "d", "pen", "pos",
            "list_len", "pen_min", "run_end", "next_d", "next_pen",
        )
    )


def _user_lists(users: DataFrame, bands: int, methods: list[str]) -> DataFrame:
    """The lists each user reads per method: ``method, list_id, region, band`` beside the columns of ``users``."""
    m = F.col("user_mean")

    def entry(method: str, region: str, variant: Column, band: Column) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            F.concat_ws(":", F.lit(method), F.lit(region), variant, band.cast("string")).alias("list_id"),
            F.lit(region).alias("region"),
            band.alias("band"),
        )

    def sloped(method: str, region: str, slope: Column) -> Column:
        n_bands = bands if method == "penalized" else 1
        variant = F.when(slope > 0, F.lit("up")).when(slope < 0, F.lit("down"))
        banded = F.transform(
            F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda b: entry(method, region, variant, b)
        )
        flat = F.array(entry(method, region, F.lit("flat"), F.lit(-1)))
        return F.when(slope == 0, flat).otherwise(banded)

    chosen = F.concat(
        *[
            part
            for method in methods
            for part in (
                sloped(method, "pos", F.lit(5.0) - m),
                sloped(method, "neg", m - F.lit(1.0)),
                F.array(entry(method, "zero", F.lit("flat"), F.lit(-1))),
                F.array(entry(method, "null", F.lit("flat"), F.lit(-1))),
            )
        ]
    )
    return users.select("*", F.explode(chosen).alias("l")).select(*users.columns, "l.*")


def _rated_near_heads(rated: DataFrame, lists: DataFrame, n: int) -> DataFrame:
    """``user_id, item_id, list_id``: the rated items that stand among the first ``n`` + ``n_ratings`` of a list.

    No user has rated more than ``n_ratings`` items, so the first ``n`` unrated ones stand there as well.
    """
    places = lists.groupBy("item_id").agg(F.collect_list(F.struct("list_id", "pos")).alias("places"))
    near = F.filter("places", lambda place: place["pos"] <= F.col("n_ratings") + n)
    return rated.join(places.hint("merge"), "item_id").select("user_id", "item_id", F.inline(near)).drop("pos")


def _rated_per_list(near: DataFrame) -> DataFrame:
    """Number of each user's rated items near the head of each list: ``user_id, held``, a map by ``list_id``."""
    per_list = near.groupBy("user_id", "list_id").agg(F.count(F.lit(1)).alias("h"))
    return per_list.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("list_id", "h"))).alias("held"))


def _at_positions(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """``rows`` joined to ``lists`` by ``list_id, pos``; most users read only the broadcast heads."""
    head = F.col("pos") <= HEAD_POSITIONS
    near = rows.where(head).join(F.broadcast(lists.where(head)), ["list_id", "pos"])
    return near.unionByName(rows.where(~head).join(lists.where(~head).hint("merge"), ["list_id", "pos"]))


def recommend_for_users(
    model: RatingModel,
    ratings: DataFrame,
    users: DataFrame,
    n: int,
    method: str,
    bands: int = PENALTY_BANDS,
    max_rounds: int = 64,
) -> DataFrame:
    """Top ``n`` unrated items for every user in ``users``: ``user_id, rank, item_id, prediction``.

    ``ratings`` are the training rows the model was fitted on; ``users`` lists
    target ``user_id`` values (users without training rows get no rows).
    Equal to scoring every (user, candidate) pair; see the module docstring.
    """
    _check_method(method)
    ranked = recommend_for_users_by_method(model, ratings, users, n, [method], bands, max_rounds)
    return ranked.select("user_id", "rank", "item_id", "prediction")


def recommend_for_users_by_method(
    model: RatingModel,
    ratings: DataFrame,
    users: DataFrame,
    n: int,
    methods: list[str] = list(RANKED_METHODS),
    bands: int = PENALTY_BANDS,
    max_rounds: int = 64,
) -> DataFrame:
    """Top ``n`` per user for several methods in one pass: ``user_id, method, rank, item_id, prediction``.

    The methods share the model, the users' histories and every round, so
    ranking under both methods costs about as many jobs as one. Each round
    stages its tables in the session's shared checkpoint folder.
    """
    for method in methods:
        _check_method(method)
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    # Three independent tables are staged by concurrent jobs: the item table
    # with the global mean (a one-row broadcast copied onto every item row, so
    # nothing refits the model later), the target users, and their rated pairs.
    wanted = users.select("user_id").distinct()
    sizes = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")).join(wanted, "user_id", "left_semi")
    with ThreadPoolExecutor(max_workers=3) as pool:
        items_job = pool.submit(
            stage,
            model.items.crossJoin(F.broadcast(model.global_row.select("global_mean"))),
            "model-items",
        )
        targets_job = pool.submit(
            stage,
            model.users.join(wanted, "user_id", "left_semi").select("user_id", "user_mean"),
            "target-users",
        )
        rated_job = pool.submit(
            stage,
            ratings.join(sizes, "user_id").select("user_id", "item_id", "n_ratings").distinct(),
            "rated-pairs",
        )
        items, targets, rated = items_job.result(), targets_job.result(), rated_job.result()
    glob = items.select("global_mean").limit(1)
    model = RatingModel(users=model.users, items=items.drop("global_mean"), global_row=glob)
    lists = stage(_item_lists(model, methods, bands), "item-lists")
    lengths = lists.select("list_id", "list_len").distinct()
    g = F.broadcast(glob.select("global_mean"))

    # Tables that grow with the users or items are joined by merging: their compressed files look
    # small enough to broadcast long after their rows have outgrown the driver.
    near = stage(_rated_near_heads(rated, lists, n), "rated-near-heads")
    queries = (
        _user_lists(targets.join(_rated_per_list(near).hint("merge"), "user_id", "left"), bands, methods)
        .join(F.broadcast(lengths), "list_id")
        .select(
            "user_id",
            "method",
            "user_mean",
            "list_id",
            "list_len",
            (F.lit(n) + F.coalesce(F.col("held")[F.col("list_id")], F.lit(0))).cast("int").alias("k"),
        )
    )
    queries = stage(queries, "list-windows")

    def score(m: Column, d: Column, pen: Column) -> Column:
        # ``pen`` is 0 in baseline lists, and ``x - 0.0`` is ``x`` exactly.
        return _score("penalized", m, d, pen, F.col("global_mean"))

    finished: list[DataFrame] = []
    for _ in range(max_rounds):
        window = queries.select(
            "user_id",
            "method",
            "user_mean",
            "list_id",
            F.explode(F.sequence(F.lit(1), F.least(F.col("k"), F.col("list_len")))).alias("pos"),
        )
        candidates = (
            _at_positions(window, lists.select("list_id", "pos", "item_id", "d", "pen"))
            .crossJoin(g)
            .select(
                "user_id",
                "method",
                "item_id",
                score(F.col("user_mean"), F.col("d"), F.col("pen")).alias("prediction"),
            )
            .join(near.hint("merge"), ["user_id", "item_id"], "left_anti")
            .withColumn("_rs", rank_score(F.col("prediction")))
        )
        ranked = candidates.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("user_id", "method").orderBy(F.desc("_rs"), F.asc("item_id"))
            ).cast("int"),
        ).where(F.col("rank") <= n)
        top = stage(ranked, "top-n")

        nth = top.groupBy("user_id", "method").agg(
            F.max_by(F.struct("_rs", "item_id"), "rank").alias("last"),
            F.count(F.lit(1)).alias("n_found"),
        )
        m = F.col("user_mean")
        s_next = rank_score(score(m, F.col("d"), F.col("pen")))
        after = F.when(F.col("next_d").isNull() & F.col("next_pen").isNull(), F.lit(None)).otherwise(
            rank_score(
                F.when(F.col("variant") == "flat", score(m, F.col("d"), F.col("next_pen"))).otherwise(
                    score(m, F.col("next_d"), F.col("pen_min"))
                )
            )
        )
        following = lists.select(
            "list_id", "pos", "item_id", "d", "pen", "variant", "pen_min", "run_end", "next_d", "next_pen"
        )
        probes = (
            _at_positions(queries.where(F.col("k") < F.col("list_len")).withColumn("pos", F.col("k") + 1), following)
            .crossJoin(g)
            .select(
                "user_id", "method", "list_id", "k", "run_end",
                F.col("item_id").alias("next_item"), s_next.alias("s_next"), after.alias("after"),
            )
            .join(nth.hint("merge"), ["user_id", "method"], "left")
        )
        s_n, id_n, s_next, after = F.col("last._rs"), F.col("last.item_id"), F.col("s_next"), F.col("after")
        settled = (F.coalesce(F.col("n_found"), F.lit(0)) >= n) & F.coalesce(
            ((s_next < s_n) | ((s_next == s_n) & (F.col("next_item") > id_n)))
            & (after.isNull() | (after < s_n)),
            F.lit(False),
        )
        status = probes.where(~settled).select(
            "user_id",
            "method",
            "list_id",
            F.greatest(F.col("k") * 2, F.col("run_end")).cast("int").alias("k_next"),
        )
        status = stage(status, "open-windows")
        if status.isEmpty():
            finished.append(top)
            break
        open_pairs = status.select("user_id", "method").distinct().hint("merge")
        finished.append(top.join(open_pairs, ["user_id", "method"], "left_anti"))
        queries = (
            queries.join(open_pairs, ["user_id", "method"], "left_semi")
            .join(
                status.select("list_id", "user_id", "method", "k_next").hint("merge"),
                ["user_id", "method", "list_id"],
                "left",
            )
            .select(
                "user_id",
                "method",
                "user_mean",
                "list_id",
                "list_len",
                F.coalesce(F.col("k_next"), F.col("k")).alias("k"),
            )
        )
        queries = stage(queries, "list-windows")
        near = rated  # wider windows may reach any rated item
    else:
        raise RuntimeError(f"recommendations did not settle within {max_rounds} rounds")

    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("user_id", "method", "rank", "item_id", "prediction")


def attach_titles(recommendations: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` (NULL when the item has no listing) by a left join on ``item_id``."""
    return recommendations.join(titles, "item_id", "left")


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the ranked lists ``old`` into ``new``: ``user_id, item_id, old_rank, new_rank``.

    One row per item whose rank in the user's list differs; a rank is NULL where the item is not in that list.
    """
    before = old.select("user_id", "item_id", F.col("rank").alias("old_rank"))
    after = new.select("user_id", "item_id", F.col("rank").alias("new_rank"))
    both = before.join(after, ["user_id", "item_id"], "full_outer")
    return both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))

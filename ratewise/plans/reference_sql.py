"""Reference SQL for the rating model, in a portable dialect (DuckDB and Spark SQL).

These statements state what the plans compute, straight from the definitions
and without any pruning, over the service's tables registered as views under
their own names. Tests run them in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

# The usable rows of the log, the default training set.
USABLE_LOG = """SELECT user_id, item_id, rating FROM rating_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"""


def model_ctes(training_sql: str) -> str:
    """Training rows ``t``, user means, deviations, item effects, penalties and the global mean."""
    return "\nt AS (" + training_sql + "),\n" + _MODEL_AFTER_T


_MODEL_AFTER_T = """u AS (SELECT user_id, COUNT(*) AS n_ratings, AVG(rating) AS user_mean FROM t GROUP BY user_id),
g AS (SELECT AVG(rating) AS global_mean FROM t),
ds AS (
  SELECT t.user_id, t.item_id, t.rating, u.user_mean,
         CASE WHEN t.rating > u.user_mean THEN 5 - u.user_mean
              WHEN t.rating < u.user_mean THEN u.user_mean - 1 ELSE 1 END AS sc
  FROM t JOIN u ON t.user_id = u.user_id
),
d AS (
  SELECT user_id, item_id, rating, user_mean,
         CASE WHEN sc = 0 THEN NULL ELSE (rating - user_mean) / sc END AS deviation
  FROM ds
),
ie AS (
  SELECT item_id, COUNT(*) AS n_ratings, AVG(rating) AS item_mean, AVG(deviation) AS deviation
  FROM d GROUP BY item_id
),
nb AS (SELECT MIN(n_ratings) AS n_min, MAX(n_ratings) AS n_max FROM ie),
i AS (
  SELECT ie.item_id, ie.n_ratings, ie.item_mean, ie.deviation,
         CASE WHEN nb.n_max = nb.n_min THEN 0.0
              ELSE CAST(ie.n_ratings - nb.n_min AS DOUBLE) / CAST(nb.n_max - nb.n_min AS DOUBLE)
         END AS x
  FROM ie CROSS JOIN nb
),
im AS (SELECT item_id, n_ratings, item_mean, deviation, x, 0.2 / (1 + EXP(10 * x - 1)) AS penalty FROM i)
"""

# The model over the usable log rows.
MODEL_CTES = model_ctes(USABLE_LOG)

# The baseline for user mean ``m`` and item effect ``dv`` as SQL.
BASELINE_EXPR = (
    "({m} + {dv} * (CASE WHEN {m} + {dv} > {m} THEN 5 - {m} "
    "WHEN {m} + {dv} < {m} THEN {m} - 1 ELSE 1 END))"
)


def baseline_sql(m: str, dv: str) -> str:
    """SQL text of the baseline for the given column names."""
    return BASELINE_EXPR.format(m=m, dv=dv)


# Per held-out row of a known user, the baseline and penalized predictions.
SCORED_HELDOUT_CTES = MODEL_CTES + f""",
h AS (SELECT user_id, item_id, rating FROM heldout_ratings),
sh AS (
  SELECT h.user_id, h.item_id, h.rating, u.user_mean, im.item_mean, im.deviation, im.penalty,
         g.global_mean,
         g.global_mean AS p_global,
         COALESCE(u.user_mean, g.global_mean) AS p_user_mean,
         COALESCE(im.item_mean, g.global_mean) AS p_item_mean,
         CASE WHEN u.user_mean IS NULL THEN NULL
              WHEN im.deviation IS NULL THEN g.global_mean
              ELSE {baseline_sql('u.user_mean', 'im.deviation')} END AS p_baseline,
         CASE WHEN u.user_mean IS NULL THEN NULL
              WHEN im.deviation IS NULL THEN g.global_mean
              ELSE {baseline_sql('u.user_mean', 'im.deviation')} - im.penalty END AS p_penalized
  FROM h LEFT JOIN u ON h.user_id = u.user_id
         LEFT JOIN im ON h.item_id = im.item_id
         CROSS JOIN g
)
"""


def recommend_all_users_sql(method: str, n: int = 5, ctes: str = MODEL_CTES) -> str:
    """Brute force: score every (user, unrated rated-item) pair and keep each user's top n."""
    penalty = " - im.penalty" if method == "penalized" else ""
    return "WITH " + ctes + f""",
rated AS (SELECT DISTINCT user_id, item_id FROM t),
cand AS (
  SELECT u.user_id, im.item_id,
         CASE WHEN im.deviation IS NULL THEN g.global_mean
              ELSE {baseline_sql('u.user_mean', 'im.deviation')}{penalty} END AS prediction
  FROM u CROSS JOIN im CROSS JOIN g
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.item_id = im.item_id)
),
ranked AS (
  SELECT user_id, item_id, prediction,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ROUND(prediction, 9) DESC, item_id) AS rk
  FROM cand
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, prediction FROM ranked WHERE rk <= {n}
"""


# Every user's top 5 by brute force, for each ranked method.
RECOMMEND_FOR_USERS_BASELINE_SQL = recommend_all_users_sql("baseline")
RECOMMEND_FOR_USERS_PENALIZED_SQL = recommend_all_users_sql("penalized")



def _with(ctes: str, body: str) -> str:
    """A statement over ``ctes``; ``body`` may open with ``, name AS (...)`` to add CTEs."""
    return "WITH " + ctes + "\n" + body


# --- model tables ------------------------------------------------------------------------

GLOBAL_MEAN_SQL = _with(MODEL_CTES, "SELECT AVG(rating) AS global_mean, COUNT(*) AS n_ratings FROM t")

DISTINCT_ITEMS_SQL = _with(MODEL_CTES, "SELECT DISTINCT item_id FROM t")

MAE_GLOBAL_SQL = _with(
    MODEL_CTES,
    "SELECT AVG(ABS(h.rating - g.global_mean)) AS mae, COUNT(*) AS n_scored "
    "FROM heldout_ratings h CROSS JOIN g",
)

USER_MEANS_SQL = _with(MODEL_CTES, "SELECT user_id, n_ratings, user_mean FROM u")

ITEM_MEANS_SQL = _with(MODEL_CTES, "SELECT item_id, n_ratings, item_mean FROM ie")

ITEM_POPULARITY_SQL = _with(
    MODEL_CTES,
    "SELECT item_id, n_ratings, n_min AS min_count, n_max AS max_count FROM ie CROSS JOIN nb",
)

POPULARITY_PENALTY_SQL = _with(MODEL_CTES, "SELECT item_id, n_ratings, x, penalty FROM im")

RATING_PROFILE_SQL = _with(
    MODEL_CTES,
    "SELECT user_id, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating, MIN(rating) AS min_rating, "
    "MAX(rating) AS max_rating FROM t GROUP BY user_id",
)

RATING_HISTOGRAM_SQL = _with(
    MODEL_CTES,
    "SELECT rating, COUNT(*) AS n_rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM t GROUP BY rating",
)

NORMALIZED_DEVIATIONS_SQL = _with(
    MODEL_CTES, "SELECT user_id, item_id, rating, user_mean, deviation FROM d"
)

ITEM_DEVIATIONS_SQL = _with(MODEL_CTES, "SELECT item_id, n_ratings, deviation FROM ie")

FIT_BASELINE_MODEL_SQL = _with(
    MODEL_CTES, "SELECT item_id, n_ratings, item_mean, deviation, penalty FROM im"
)

STATISTICS_REPORT_SQL = _with(
    MODEL_CTES,
    """, sides AS (
  SELECT 'user' AS entity, user_mean AS mean FROM u
  UNION ALL SELECT 'item' AS entity, item_mean AS mean FROM ie
),
entities AS (SELECT 'user' AS entity UNION ALL SELECT 'item' AS entity),
agg AS (
  SELECT e.entity, MIN(s.mean) AS min_mean, MAX(s.mean) AS max_mean, AVG(s.mean) AS avg_mean,
         CAST(SUM(CASE WHEN ABS(s.mean - g.global_mean) < 0.5 THEN 1 ELSE 0 END) AS DOUBLE)
           / NULLIF(CAST(COUNT(s.mean) AS DOUBLE), 0) AS ratio_close
  FROM entities e LEFT JOIN sides s ON s.entity = e.entity CROSS JOIN g
  GROUP BY e.entity
)
SELECT agg.entity, g.global_mean, min_mean, max_mean, avg_mean, ratio_close,
       (min_mean > g.global_mean - 0.5) AND (max_mean < g.global_mean + 0.5) AS all_close
FROM agg CROSS JOIN g""",
)

# --- predictions and evaluation ----------------------------------------------------------


def _predict_sql(column: str, known_only: bool) -> str:
    where = " WHERE user_mean IS NOT NULL" if known_only else ""
    return _with(
        SCORED_HELDOUT_CTES,
        f"SELECT user_id, item_id, rating, {column} AS prediction FROM sh{where}",
    )


PREDICT_GLOBAL_SQL = _predict_sql("p_global", False)
PREDICT_USER_MEAN_SQL = _predict_sql("p_user_mean", False)
PREDICT_ITEM_MEAN_SQL = _predict_sql("p_item_mean", False)
PREDICT_BASELINE_SQL = _predict_sql("p_baseline", True)
PREDICT_PENALIZED_SQL = _predict_sql("p_penalized", True)

PREDICTION_ERRORS_SQL = _with(
    SCORED_HELDOUT_CTES,
    """, pairs AS (SELECT DISTINCT user_id, item_id, p_baseline FROM sh WHERE user_mean IS NOT NULL)
SELECT h.user_id, h.item_id, p.p_baseline AS prediction, h.rating,
       ABS(p.p_baseline - h.rating) AS abs_error
FROM pairs p JOIN h ON p.user_id = h.user_id AND p.item_id = h.item_id""",
)

_METHOD_ROWS = """, methods AS (
  SELECT 'global' AS method, user_id, item_id, rating, p_global AS p, user_mean, item_mean FROM sh
  UNION ALL SELECT 'user_mean', user_id, item_id, rating, p_user_mean, user_mean, item_mean FROM sh
  UNION ALL SELECT 'item_mean', user_id, item_id, rating, p_item_mean, user_mean, item_mean FROM sh
  UNION ALL SELECT 'baseline', user_id, item_id, rating, p_baseline, user_mean, item_mean FROM sh
  UNION ALL SELECT 'penalized', user_id, item_id, rating, p_penalized, user_mean, item_mean FROM sh
)"""

EVALUATION_REPORT_SQL = _with(
    SCORED_HELDOUT_CTES,
    _METHOD_ROWS
    + """
SELECT method, AVG(ABS(p - rating)) AS mae, COUNT(p) AS n_scored FROM methods GROUP BY method""",
)

MAE_BY_COLD_START_CASE_SQL = _with(
    SCORED_HELDOUT_CTES,
    _METHOD_ROWS
    + """
SELECT CASE WHEN user_mean IS NOT NULL AND item_mean IS NOT NULL THEN 'known'
            WHEN item_mean IS NOT NULL THEN 'new_user'
            WHEN user_mean IS NOT NULL THEN 'new_item'
            ELSE 'new_both' END AS "case",
       method, COUNT(*) AS n_rows, COUNT(p) AS n_scored, AVG(ABS(p - rating)) AS mae
FROM methods GROUP BY 1, 2""",
)

MAE_BY_USER_ACTIVITY_SQL = _with(
    SCORED_HELDOUT_CTES,
    _METHOD_ROWS
    + """
SELECT CASE WHEN COALESCE(u.n_ratings, 0) = 0 THEN '0'
            WHEN u.n_ratings < 5 THEN '1-4'
            WHEN u.n_ratings < 20 THEN '5-19'
            WHEN u.n_ratings < 100 THEN '20-99'
            ELSE '100+' END AS activity,
       method, COUNT(*) AS n_rows, COUNT(p) AS n_scored, AVG(ABS(p - rating)) AS mae
FROM methods LEFT JOIN u ON methods.user_id = u.user_id GROUP BY 1, 2""",
)

USER_ERROR_PROFILE_SQL = _with(
    SCORED_HELDOUT_CTES,
    """SELECT user_id, COUNT(*) AS n_rows, COUNT(p_baseline) AS n_scored,
       AVG(ABS(p_baseline - rating)) AS mae, MAX(ABS(p_baseline - rating)) AS max_error
FROM sh GROUP BY user_id""",
)

PREDICTION_CHECKSUM_SQL = _with(
    SCORED_HELDOUT_CTES,
    _METHOD_ROWS
    + """
SELECT method, COUNT(p) AS n_predictions, SUM(p) AS prediction_sum FROM methods
WHERE method IN ('user_mean', 'item_mean', 'baseline') GROUP BY method""",
)

ITEM_STATISTICS_WITH_TITLES_SQL = _with(
    MODEL_CTES,
    """, tl AS (SELECT item_id, MAX(title) AS title FROM item_titles GROUP BY item_id)
SELECT im.item_id, tl.title, im.n_ratings, im.item_mean, im.deviation, im.penalty
FROM im LEFT JOIN tl ON im.item_id = tl.item_id""",
)

# --- checks ------------------------------------------------------------------------------

CHECK_DEVIATION_RANGE_SQL = _with(
    MODEL_CTES,
    """SELECT 'deviation_range' AS "check", COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN deviation IS NULL OR deviation < -1 OR deviation > 1 THEN 1 ELSE 0 END) AS BIGINT)
         AS n_violations,
       SUM(CASE WHEN deviation IS NULL OR deviation < -1 OR deviation > 1 THEN 1 ELSE 0 END) = 0 AS passed
FROM d""",
)

CHECK_UNIQUE_PAIRS_SQL = _with(
    MODEL_CTES,
    """SELECT 'unique_pairs' AS "check", n AS n_rows, n - k AS n_violations, n = k AS passed
FROM (SELECT COUNT(*) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, item_id FROM t) x) AS k FROM t) y""",
)

CHECK_PREDICTION_RANGE_SQL = _with(
    SCORED_HELDOUT_CTES,
    """, pr AS (
  SELECT 'baseline_range' AS "check", p_baseline AS p FROM sh WHERE user_mean IS NOT NULL
  UNION ALL SELECT 'penalized_range', p_penalized FROM sh WHERE user_mean IS NOT NULL
)
SELECT "check", COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN p < 1 OR p > 5 THEN 1 ELSE 0 END) AS BIGINT) AS n_violations,
       SUM(CASE WHEN p < 1 OR p > 5 THEN 1 ELSE 0 END) = 0 AS passed
FROM pr GROUP BY "check\"""",
)

CHECK_PREDICTION_COVERAGE_SQL = _with(
    SCORED_HELDOUT_CTES,
    """SELECT 'prediction_coverage' AS "check", COUNT(*) AS n_rows,
       COUNT(*) - COUNT(p_baseline) AS n_violations, COUNT(*) = COUNT(p_baseline) AS passed
FROM sh""",
)

# --- ingestion ---------------------------------------------------------------------------

# Characters of code 0..32 at either end of a string.
_EDGES = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"
_WHOLE = "'^[+-]?[0-9]+$'"
_DECIMAL = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGES}, '', 'g')"


def _whole(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {_WHOLE}) THEN TRY_CAST({expr} AS BIGINT) END"


def _decimal(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {_DECIMAL}) THEN TRY_CAST({expr} AS DOUBLE) END"


RATING_LINE_CTES = f"""
rl AS (SELECT line_no, line, string_split(line, chr(9)) AS f FROM rating_lines),
rf AS (
  SELECT line_no, line, len(f) AS n_fields,
         {_whole(_trim("f[1]"))} AS user_id,
         {_whole(_trim("f[2]"))} AS item_id,
         {_decimal(_trim("f[3]"))} AS rating
  FROM rl
),
rc AS (
  SELECT *, CASE WHEN n_fields < 3 THEN 'too_few_fields'
                 WHEN user_id IS NULL THEN 'bad_user'
                 WHEN item_id IS NULL THEN 'bad_item'
                 WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM rf
)
"""

READ_RATING_LINES_SQL = _with(
    RATING_LINE_CTES, "SELECT line_no, user_id, item_id, rating FROM rc WHERE reason IS NULL"
)

RATING_LINE_REJECTS_SQL = _with(
    RATING_LINE_CTES, "SELECT line_no, line, reason FROM rc WHERE reason IS NOT NULL"
)

SHEET_CTES = f"""
s0 AS (SELECT owner_id, line_no, line, submitted_at, {_trim("line")} AS tl FROM sheet_lines),
s1 AS (
  SELECT *, strpos(tl, ',') AS c1, length(tl) - strpos(reverse(tl), ',') + 1 AS c2 FROM s0
),
s2 AS (
  SELECT *, c1 > 0 AND c2 > c1 AS two,
         {_trim("substring(tl, 1, c1 - 1)")} AS head,
         {_trim("substring(tl, c1 + 1, c2 - c1 - 1)")} AS mid,
         {_trim("substring(tl, c2 + 1, length(tl))")} AS tail
  FROM s1
),
s3 AS (
  SELECT *, CASE WHEN two THEN {_whole("head")} END AS item_id,
         CASE WHEN two THEN {_decimal("tail")} END AS rating
  FROM s2
),
sc AS (
  SELECT *, CASE WHEN NOT two THEN 'malformed'
                 WHEN item_id IS NULL THEN 'bad_id'
                 WHEN tail <> '' AND rating IS NULL THEN 'bad_rating' END AS reason
  FROM s3
),
sr AS (
  SELECT owner_id AS user_id, line_no, item_id, rating, submitted_at FROM sc
  WHERE reason IS NULL AND rating IS NOT NULL
)
"""

READ_PERSONAL_SHEETS_SQL = _with(SHEET_CTES, "SELECT user_id, line_no, item_id, rating FROM sr")

SHEET_LINE_REJECTS_SQL = _with(
    SHEET_CTES, "SELECT owner_id, line_no, line, reason FROM sc WHERE reason IS NOT NULL"
)

READ_SHEET_CATALOG_SQL = _with(
    SHEET_CTES,
    """SELECT item_id, MAX(CASE WHEN mid <> '' THEN mid END) AS title
FROM sc WHERE two AND item_id IS NOT NULL GROUP BY item_id""",
)

SHEET_RATING_PROFILE_SQL = _with(
    SHEET_CTES,
    """, owners AS (SELECT DISTINCT owner_id AS user_id FROM sheet_lines)
SELECT o.user_id, COUNT(sr.rating) AS n_ratings, AVG(sr.rating) AS avg_rating,
       MIN(sr.rating) AS min_rating, MAX(sr.rating) AS max_rating
FROM owners o LEFT JOIN sr ON sr.user_id = o.user_id GROUP BY o.user_id""",
)

CLEAN_ITEM_CATALOG_SQL = """
SELECT item_id,
       MAX(CASE WHEN regexp_replace(title, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> ''
                THEN regexp_replace(title, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') END) AS title,
       COUNT(*) AS n_listings
FROM item_titles GROUP BY item_id
"""

VALIDATE_RATING_LOG_SQL = """
SELECT user_id, item_id, rating, rated_at, loaded_at,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'null_field'
            ELSE 'out_of_scale' END AS reason
FROM rating_log
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rating < 1 OR rating > 5
"""

DEDUPE_RATING_LOG_SQL = """
SELECT user_id, item_id, rating, rated_at, MIN(loaded_at) AS loaded_at
FROM rating_log GROUP BY user_id, item_id, rating, rated_at
"""

LATEST_RATING_PER_PAIR_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id
             ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) AS rk,
         COUNT(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM rating_log WHERE item_id IS NOT NULL AND rating IS NOT NULL
)
SELECT user_id, item_id, rating, rated_at, loaded_at, n_events FROM r WHERE rk = 1
"""

UPSERT_SHEET_RATINGS_SQL = _with(
    SHEET_CTES,
    """, ev AS (
  SELECT user_id, item_id, rating, rated_at AS updated_at, 'log' AS source, loaded_at, NULL AS line_no
  FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  UNION ALL
  SELECT user_id, item_id, rating, submitted_at, 'sheet', NULL, line_no FROM sr
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id
             ORDER BY updated_at DESC NULLS LAST, (source = 'sheet') DESC, loaded_at DESC NULLS LAST,
                      rating DESC, line_no DESC NULLS LAST) AS rk
  FROM ev
)
SELECT user_id, item_id, rating, updated_at, source FROM r WHERE rk = 1""",
)

MERGE_RATINGS_SQL = _with(
    SHEET_CTES,
    """SELECT user_id, item_id, rating FROM rating_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
UNION ALL SELECT user_id, item_id, rating FROM sr""",
)

LATE_RATING_REPORT_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(loaded_at) / 86400000000.0) AS INTEGER) AS DATE)
         AS load_date,
       COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN epoch_us(rated_at) < epoch_us(loaded_at) - 3 * 86400000000 THEN 1 ELSE 0 END)
            AS BIGINT) AS n_late,
       CAST(SUM(CASE WHEN rated_at > loaded_at THEN 1 ELSE 0 END) AS BIGINT) AS n_future,
       CAST(SUM(CASE WHEN rated_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_no_time,
       CAST(MAX(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 86400000000.0)) AS BIGINT)
         AS max_delay_days
FROM rating_log GROUP BY 1
"""

MEASUREMENT_SUMMARY_SQL = """
WITH m AS (SELECT lower(regexp_replace(method, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS method,
                  duration_us AS v FROM method_timings
           WHERE duration_us IS NOT NULL),
s AS (SELECT method, COUNT(*) AS n_values, MIN(v) AS min_value, MAX(v) AS max_value,
             AVG(v) AS avg_value, STDDEV_POP(v) AS stddev_value FROM m GROUP BY method)
SELECT s.*, s.avg_value / (SELECT avg_value FROM s WHERE method = 'global') AS ratio_to_global FROM s
"""

USER_HISTORY_SQL = _with(
    MODEL_CTES,
    """SELECT t.user_id, t.item_id, COUNT(*) AS n_ratings FROM t
WHERE t.user_id IN (SELECT owner_id FROM sheet_lines) GROUP BY t.user_id, t.item_id""",
)


def recommend_one_user_sql(method: str, user_id: int = 100, n: int = 5) -> str:
    """Brute force for one user: score every unrated item and keep the top n."""
    return (
        "SELECT user_id, rank, item_id, prediction FROM ("
        + recommend_all_users_sql(method, n)
        + f") x WHERE user_id = {user_id}"
    )


RECOMMEND_BASELINE_SQL = recommend_one_user_sql("baseline")
RECOMMEND_PENALIZED_SQL = recommend_one_user_sql("penalized")

STREAMING_RATING_INGEST_SQL = """
SELECT user_id, item_id, rating, rated_at, loaded_at FROM rating_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

STREAMING_ITEM_STATS_SQL = """
SELECT item_id, COUNT(*) AS n_ratings, SUM(rating) AS rating_sum, SUM(rating) / COUNT(*) AS item_mean,
       MAX(loaded_at) AS last_loaded_at
FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY item_id
"""

STREAMING_USER_MEANS_SQL = """
SELECT user_id, COUNT(*) AS n_ratings, SUM(rating) AS rating_sum, SUM(rating) / COUNT(*) AS user_mean
FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id
"""

STREAMING_HELDOUT_SCORING_SQL = _with(
    SCORED_HELDOUT_CTES.replace(
        "h AS (SELECT user_id, item_id, rating FROM heldout_ratings)",
        "h AS (SELECT user_id, item_id, rating, rated_at FROM heldout_ratings)",
    ).replace("SELECT h.user_id, h.item_id, h.rating,", "SELECT h.user_id, h.item_id, h.rating, h.rated_at,"),
    """SELECT user_id, item_id, rating, rated_at, p_baseline AS prediction,
       ABS(p_baseline - rating) AS abs_error FROM sh WHERE user_mean IS NOT NULL""",
)


# The log plus every owner's rated sheet lines, and the model fitted on it.
MERGED_MODEL_CTES = (
    SHEET_CTES
    + ","
    + model_ctes(USABLE_LOG + " UNION ALL SELECT user_id, item_id, rating FROM sr")
)

NEW_USER_RECOMMENDATIONS_SQL = f"""
WITH tl AS (SELECT item_id, MAX(title) AS title FROM item_titles GROUP BY item_id),
owners AS (SELECT DISTINCT owner_id FROM sheet_lines),
b AS ({recommend_all_users_sql("baseline", 5, MERGED_MODEL_CTES)}),
p AS ({recommend_all_users_sql("penalized", 5, MERGED_MODEL_CTES)}),
both_methods AS (
  SELECT user_id, 'baseline' AS method, rank, item_id, prediction FROM b
  UNION ALL SELECT user_id, 'penalized' AS method, rank, item_id, prediction FROM p
)
SELECT r.user_id, r.method, r.rank, r.item_id, tl.title, r.prediction
FROM both_methods r LEFT JOIN tl ON r.item_id = tl.item_id
WHERE r.user_id IN (SELECT owner_id FROM owners)
"""

# The owner with the smallest id merged alone into the log.
_OWNER_MODEL_CTES = (
    SHEET_CTES
    + ","
    + model_ctes(
        USABLE_LOG
        + " UNION ALL SELECT user_id, item_id, rating FROM sr"
        + " WHERE user_id = (SELECT MIN(owner_id) FROM sheet_lines)"
    )
)

RECOMMENDATION_REPORT_SQL = f"""
WITH tl AS (SELECT item_id, MAX(title) AS title FROM item_titles GROUP BY item_id),
b AS ({recommend_all_users_sql("baseline", 5, _OWNER_MODEL_CTES)}),
p AS ({recommend_all_users_sql("penalized", 5, _OWNER_MODEL_CTES)}),
both_methods AS (
  SELECT 'baseline' AS method, user_id, rank, item_id, prediction FROM b
  UNION ALL SELECT 'penalized' AS method, user_id, rank, item_id, prediction FROM p
)
SELECT r.method, r.user_id, r.rank, r.item_id, tl.title, r.prediction
FROM both_methods r LEFT JOIN tl ON r.item_id = tl.item_id
WHERE r.user_id = (SELECT MIN(owner_id) FROM sheet_lines)
"""

# Every user's top 5 under both methods, by brute force over the usable log.
_TOP_BOTH_METHODS = f"""
b AS ({RECOMMEND_FOR_USERS_BASELINE_SQL}),
p AS ({RECOMMEND_FOR_USERS_PENALIZED_SQL}),
top AS (
  SELECT 'baseline' AS method, user_id, item_id FROM b
  UNION ALL SELECT 'penalized' AS method, user_id, item_id FROM p
)"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_TOP_BOTH_METHODS},
rated AS (SELECT COUNT(DISTINCT item_id) AS n_rated_items FROM ({USABLE_LOG}) AS t)
SELECT top.method, COUNT(DISTINCT top.item_id) AS n_recommended_items, rated.n_rated_items,
       CAST(COUNT(DISTINCT top.item_id) AS DOUBLE) / rated.n_rated_items AS coverage
FROM top CROSS JOIN rated
GROUP BY top.method, rated.n_rated_items
"""

HELDOUT_HIT_RATE_SQL = f"""
WITH {_TOP_BOTH_METHODS},
liked AS (SELECT user_id, item_id FROM heldout_ratings WHERE rating >= 4),
methods AS (SELECT 'baseline' AS method UNION ALL SELECT 'penalized' AS method)
SELECT m.method, COUNT(*) AS n_liked, COUNT(top.item_id) AS n_hits,
       CAST(COUNT(top.item_id) AS DOUBLE) / COUNT(*) AS hit_rate
FROM liked CROSS JOIN methods m
LEFT JOIN top ON top.method = m.method AND top.user_id = liked.user_id AND top.item_id = liked.item_id
GROUP BY m.method
"""

# --- taste and validation ------------------------------------------------------------------

# Tastes ``w``, and each item's ten most similar items ``sim``, over all pairs that share a user.
SIMILARITY_CTES = MODEL_CTES + """,
w AS (SELECT user_id, item_id, ROUND(AVG(deviation), 9) AS taste FROM d WHERE deviation IS NOT NULL GROUP BY ALL),
sq AS (SELECT item_id, SUM(taste * taste) AS square FROM w GROUP BY item_id),
pr AS (
  SELECT a.item_id, b.item_id AS other, SUM(a.taste * b.taste) AS dot, COUNT(*) AS n_common
  FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING COUNT(*) >= 5
),
al AS (
  SELECT pr.item_id, other, dot / SQRT(a.square * b.square) AS similarity, n_common
  FROM pr JOIN sq a ON a.item_id = pr.item_id JOIN sq b ON b.item_id = other WHERE a.square * b.square > 0
),
sim AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY ROUND(similarity, 9) DESC, other) AS INTEGER) AS rank FROM al
)
"""

SIMILAR_ITEMS_SQL = _with(
    SIMILARITY_CTES, "SELECT item_id, rank, other AS similar_item_id, similarity, n_common FROM sim WHERE rank <= 10"
)

PERSONAL_RECOMMENDATIONS_SQL = _with(
    SIMILARITY_CTES,
    """, sh AS (
  SELECT w.user_id, sim.other AS item_id, w.item_id AS because, similarity * taste AS part
  FROM w JOIN sim ON sim.item_id = w.item_id AND rank <= 10
),
sc AS (
  SELECT user_id, item_id, ROUND(SUM(part), 9) AS score, FIRST(because ORDER BY ROUND(part, 9) DESC, because) AS because_item_id
  FROM sh GROUP BY ALL
),
rk AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
  FROM sc WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = sc.user_id AND t.item_id = sc.item_id)
)
SELECT user_id, rank, item_id, score, because_item_id FROM rk WHERE rank <= 10""",
)


def splits_sql(grouped: str, in_train: str, select: str) -> str:
    """Fit and score each group of ``grouped(user_id, item_id, rating, grp)`` on its own.

    ``in_train`` says which rows ``s`` train the model that predicts group ``f.grp``.
    """
    errors = ", ".join(
        f"('{m}', ABS({p} - rating))"
        for m, p in {
            "global": "g", "user_mean": "COALESCE(m, g)", "item_mean": "COALESCE(im, g)",
            "baseline": f"CASE WHEN m IS NOT NULL THEN COALESCE({baseline_sql('m', 'dv')}, g) END",
            "penalized": f"CASE WHEN m IS NOT NULL THEN COALESCE({baseline_sql('m', 'dv')} - penalty, g) END",
        }.items()
    )
    return f"""WITH s AS ({grouped}),
x AS (SELECT f.grp AS split, s.user_id, s.item_id, s.rating FROM (SELECT DISTINCT grp FROM s) f JOIN s ON {in_train}),
g AS (SELECT split, AVG(rating) AS g, COUNT(*) AS n_train FROM x GROUP BY split),
u AS (SELECT split, user_id, AVG(rating) AS m FROM x GROUP BY ALL),
dv AS (
  SELECT x.*, (rating - m) / NULLIF(CASE WHEN rating > m THEN 5 - m WHEN rating < m THEN m - 1 ELSE 1 END, 0) AS dev
  FROM x JOIN u USING (split, user_id)
),
i AS (SELECT split, item_id, COUNT(*) AS n, AVG(rating) AS im, AVG(dev) AS dv FROM dv GROUP BY ALL),
b AS (SELECT split, MIN(n) AS lo, MAX(n) AS hi FROM i GROUP BY split),
p AS (SELECT i.*, 0.2 / (1 + EXP(10 * COALESCE((n - lo) / CAST(NULLIF(hi - lo, 0) AS DOUBLE), 0) - 1)) AS penalty FROM i JOIN b USING (split)),
e AS (
  SELECT s.grp, rating, g.g, n_train, m, im, dv, penalty
  FROM s LEFT JOIN g ON g.split = grp LEFT JOIN u ON u.split = grp AND u.user_id = s.user_id
         LEFT JOIN p ON p.split = grp AND p.item_id = s.item_id
),
r AS (
  SELECT grp, COALESCE(n_train, 0) AS n_train, v.method, v.error
  FROM e, LATERAL (VALUES {errors}) AS v(method, error)
)
{select}"""


CROSS_VALIDATION_REPORT_SQL = splits_sql(
    USABLE_LOG.replace("rating FROM", "rating, CAST(((user_id % 5 + item_id % 5) % 5 + 5) % 5 AS INTEGER) AS grp FROM"),
    "s.grp <> f.grp",
    "SELECT grp AS fold, method, COUNT(*) AS n_rows, COUNT(error) AS n_scored, AVG(error) AS mae FROM r GROUP BY ALL",
)

BACKTEST_BY_YEAR_SQL = splits_sql(
    USABLE_LOG.replace("rating FROM", "rating, CAST(YEAR(rated_at) AS INTEGER) AS grp FROM") + " AND rated_at IS NOT NULL",
    "s.grp < f.grp",
    """SELECT grp AS year, method, n_train, COUNT(*) AS n_rows, COUNT(error) AS n_scored, AVG(error) AS mae
FROM r WHERE n_train > 0 GROUP BY ALL""",
)

POINT_IN_TIME_PREDICTIONS_SQL = """
WITH h AS (SELECT *, ROW_NUMBER() OVER () AS place FROM heldout_ratings),
t AS (SELECT * FROM rating_log WHERE item_id IS NOT NULL AND rating IS NOT NULL),
k AS (
  SELECT place, COUNT(*) FILTER (t.user_id = h.user_id) AS n_user, COUNT(*) FILTER (t.item_id = h.item_id) AS n_item,
         AVG(t.rating) AS g, AVG(t.rating) FILTER (t.user_id = h.user_id) AS u, AVG(t.rating) FILTER (t.item_id = h.item_id) AS i
  FROM h JOIN t ON t.loaded_at < h.rated_at GROUP BY place
)
SELECT user_id, item_id, rating, rated_at, COALESCE(n_user, 0) AS n_user, COALESCE(n_item, 0) AS n_item,
       g AS global_prediction, COALESCE(u, g) AS user_prediction, COALESCE(i, g) AS item_prediction
FROM h LEFT JOIN k USING (place)
"""

STREAMING_WEEKLY_ITEM_RATINGS_SQL = """
SELECT CAST(DATE_TRUNC('week', rated_at) AS DATE) AS week_start, item_id,
       COUNT(*) FILTER (NOT COALESCE(loaded_at >= DATE_TRUNC('week', rated_at) + INTERVAL 14 DAY, FALSE)) AS n_on_time,
       COUNT(*) FILTER (loaded_at >= DATE_TRUNC('week', rated_at) + INTERVAL 14 DAY) AS n_late, AVG(rating) AS avg_rating
FROM rating_log WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
"""

MERGE_DUPLICATE_ITEMS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT item_id, NULLIF(UPPER(REPLACE(
    regexp_replace(regexp_replace(title, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '[ \\t\\r\\n]+', ' ', 'g'), 'ß', 'SS')), '') AS title
  FROM item_titles
),
reached(item_id, other) AS (
  SELECT DISTINCT item_id, item_id FROM t
  UNION
  SELECT r.item_id, b.item_id FROM reached r JOIN t a ON a.item_id = r.other JOIN t b USING (title)
),
g AS (SELECT item_id, MIN(other) AS canonical_id, COUNT(*) AS n_items FROM reached GROUP BY item_id),
n AS (
  SELECT canonical_id, COUNT(user_id) AS n_ratings FROM g
  LEFT JOIN (FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL) USING (item_id) GROUP BY canonical_id
)
SELECT item_id, canonical_id, n_items, n_ratings FROM g JOIN n USING (canonical_id)
"""

WRITE_TRAIN_TEST_FILES_SQL = f"""
WITH c AS ({LATEST_RATING_PER_PAIR_SQL}),
p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id) AS place,
         COUNT(*) OVER (PARTITION BY user_id) AS n FROM c
)
SELECT user_id, item_id, rating, rated_at, CASE WHEN place <= n // 5 THEN 'test' ELSE 'train' END AS part FROM p
"""

"""Reference SQL (DuckDB dialect) for the neighbour-model jobs.

Plain statements of what each job returns: the split is the MD5 bucket
rule, similarity a grouped sum over a self-join on the track, neighbour
lists a ``row_number`` and predictions conditional sums per size.
"""

from encore.plans.preparation_sql import (
    DEDUPED_CTE,
    LOG_RATINGS_CTES,
    SCANNED_CTE,
    TRACK_NAMES_CTE,
)

_SPLIT_RULE = ("(CAST(('0x' || substr(md5(CAST({u} AS VARCHAR) || ':' || CAST({t} AS VARCHAR)), 1, 8))"
               " AS UBIGINT) % 10) < 7")

SPLIT_CTE = f"""split AS (
  SELECT user_id, track_id, rating, {_SPLIT_RULE.format(u='user_id', t='track_id')} AS is_train FROM deduped),
train AS (SELECT user_id, track_id, rating FROM split WHERE is_train),
test AS (SELECT user_id, track_id, rating FROM split WHERE NOT is_train)"""

EXPORT_SPLIT = f"{SCANNED_CTE}, {DEDUPED_CTE}, {SPLIT_CTE}"

MEANS_CTE = """means AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM train GROUP BY user_id)"""

COSINE_CTE = """cosine AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b,
         coalesce(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0.0) AS cosine,
         count(*) AS n_common
  FROM train a JOIN train b ON a.track_id = b.track_id AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id)"""

EDGES_CTE = """edges AS (
  SELECT user_a AS user_id, user_b AS other_id, cosine, n_common FROM cosine
  UNION ALL SELECT user_b, user_a, cosine, n_common FROM cosine)"""


def neighbors_cte(kept: int, min_common: int = 10) -> str:
    return f"""neighbors AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 9) DESC, other_id) AS INTEGER) AS rank,
           other_id AS neighbor_id, cosine, n_common
    FROM edges WHERE n_common >= {min_common})
  WHERE rank <= {kept})"""


def scores_cte(k: int) -> str:
    return f"""scores AS (
  SELECT n.user_id, t.track_id, sum(n.cosine * t.rating) / sum(n.cosine) AS score, count(*) AS n_contrib
  FROM neighbors n JOIN train t ON t.user_id = n.neighbor_id
  WHERE n.rank <= {k}
  GROUP BY n.user_id, t.track_id HAVING sum(n.cosine) <> 0)"""


def top_cte(n: int, exclude_seen: bool = False) -> str:
    where = ("WHERE NOT EXISTS (SELECT 1 FROM train r WHERE r.user_id = s.user_id AND r.track_id = s.track_id)"
             if exclude_seen else "")
    return f"""top AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id) AS INTEGER) AS rank,
           track_id, score
    FROM scores s {where})
  WHERE rank <= {n})"""


def predictions_cte(ks: list[int]) -> str:
    sums = ",\n         ".join(
        f"sum(CASE WHEN n.rank <= {k} THEN n.cosine * (t.rating - m.mean_rating) END) AS num_{k}, "
        f"sum(CASE WHEN n.rank <= {k} THEN abs(n.cosine) ELSE 0 END) AS den_{k}" for k in ks)
    preds = ",\n         ".join(
        f"CASE WHEN coalesce(c.den_{k}, 0) <> 0 THEN coalesce(um.mean_rating, 0) + c.num_{k} / c.den_{k} "
        f"ELSE coalesce(um.mean_rating, 0) END AS prediction_{k}" for k in ks)
    return f"""contrib AS (
  SELECT q.user_id, q.track_id,
         {sums}
  FROM test q
  JOIN neighbors n ON n.user_id = q.user_id
  JOIN train t ON t.user_id = n.neighbor_id AND t.track_id = q.track_id
  JOIN means m ON m.user_id = n.neighbor_id
  GROUP BY q.user_id, q.track_id),
predictions AS (
  SELECT q.user_id, q.track_id, q.rating,
         {preds}
  FROM test q LEFT JOIN contrib c USING (user_id, track_id) LEFT JOIN means um ON um.user_id = q.user_id)"""


def sweep_select(ks: list[int]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {k} AS k, sqrt(avg((prediction_{k} - rating) * (prediction_{k} - rating))) AS rmse, "
        f"count(*) AS n FROM predictions" for k in ks)
    return f"SELECT CAST(k AS INTEGER) AS k, CASE WHEN n > 0 THEN rmse END AS rmse, CAST(n AS BIGINT) AS n FROM ({parts})"


KS = list(range(10, 130, 10))

# Used after the export split, which already defines the decoded fields.
LAST_NAMES_CTE = f"""{TRACK_NAMES_CTE},
last_names AS (SELECT track_id, arg_max(song, (file_name, line_no)) AS song FROM track_names GROUP BY track_id)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {EXPORT_SPLIT}\nSELECT user_id, track_id, rating, is_train FROM split"

USER_PROFILES_SQL = f"""WITH {EXPORT_SPLIT}
SELECT user_id, list(track_id ORDER BY track_id) AS track_ids, list(rating ORDER BY track_id) AS ratings
FROM train GROUP BY user_id"""

USER_MEANS_SQL = f"WITH {EXPORT_SPLIT}, {MEANS_CTE}\nSELECT * FROM means"

CO_RATINGS_SQL = f"""WITH {EXPORT_SPLIT}
SELECT a.user_id AS user_a, b.user_id AS user_b, a.track_id, a.rating AS rating_a, b.rating AS rating_b
FROM train a JOIN train b ON a.track_id = b.track_id AND a.user_id < b.user_id"""

USER_PAIRS_SQL = f"""WITH {EXPORT_SPLIT}
SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b
FROM train a JOIN train b ON a.track_id = b.track_id AND a.user_id < b.user_id"""

USER_COSINE_SQL = f"WITH {EXPORT_SPLIT}, {COSINE_CTE}\nSELECT * FROM cosine"

SYMMETRIC_SIMILARITY_SQL = f"WITH {EXPORT_SPLIT}, {COSINE_CTE}, {EDGES_CTE}\nSELECT * FROM edges"

TOP_NEIGHBORS_SQL = f"WITH {EXPORT_SPLIT}, {COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(200)}\nSELECT * FROM neighbors"

_EXPORT_MODEL_200 = f"{EXPORT_SPLIT}, {MEANS_CTE}, {COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(200)}"
_EXPORT_MODEL_2 = f"{EXPORT_SPLIT}, {MEANS_CTE}, {COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(2)}"

KNN_PREDICT_SQL = f"""WITH {_EXPORT_MODEL_200}, {predictions_cte([20])}
SELECT user_id, track_id, prediction_20 AS prediction FROM predictions"""

KNN_SCORES_SQL = f"WITH {_EXPORT_MODEL_200}, {scores_cte(200)}\nSELECT * FROM scores"

KNN_TOP_TRACKS_SQL = f"WITH {_EXPORT_MODEL_200}, {scores_cte(200)}, {top_cte(5)}\nSELECT * FROM top"

KNN_TOP_UNSEEN_SQL = f"WITH {_EXPORT_MODEL_200}, {scores_cte(200)}, {top_cte(5, True)}\nSELECT * FROM top"

KNN_HOLDOUT_RMSE_SQL = f"WITH {_EXPORT_MODEL_200}, {predictions_cte([20])}\n{sweep_select([20])}"

KNN_K_SWEEP_SQL = f"WITH {_EXPORT_MODEL_200}, {predictions_cte(KS)}\n{sweep_select(KS)}"

KNN_SWEEP_JOB_SQL = f"WITH {_EXPORT_MODEL_2}, {predictions_cte(KS)}\n{sweep_select(KS)}"

BEST_K_SQL = f"""WITH {_EXPORT_MODEL_200}, {predictions_cte(KS)}, sweep AS ({sweep_select(KS)})
SELECT k, rmse FROM sweep WHERE rmse <= (SELECT min(rmse) FROM sweep) * (1 + 1e-12) ORDER BY k LIMIT 1"""

USER_MEAN_BASELINE_SQL = f"""WITH {EXPORT_SPLIT}, {MEANS_CTE}
SELECT CASE WHEN count(*) > 0 THEN sqrt(avg((coalesce(m.mean_rating, 0) - q.rating) ** 2)) END AS rmse,
       count(*) AS n
FROM test q LEFT JOIN means m USING (user_id)"""

KNN_RECOMMEND_JOB_SQL = f"""WITH {_EXPORT_MODEL_2}, {scores_cte(2)}, {top_cte(5)}, {LAST_NAMES_CTE}
SELECT t.user_id, t.rank, t.track_id, t.score, l.song FROM top t LEFT JOIN last_names l USING (track_id)"""

KNN_ENTRY_FOR_USER_SQL = f"""WITH {_EXPORT_MODEL_2}, {scores_cte(2)}, {top_cte(5)}, {LAST_NAMES_CTE}
SELECT u.user_id, coalesce((SELECT list(l.song ORDER BY t.rank) FROM top t LEFT JOIN last_names l USING (track_id)
                            WHERE t.user_id = u.user_id), []) AS songs
FROM (SELECT DISTINCT user_id FROM deduped WHERE user_id = 10) u"""

KNN_NAMED_LISTS_SQL = f"""WITH {_EXPORT_MODEL_200}, {scores_cte(200)}, {top_cte(5)}, {LAST_NAMES_CTE}
SELECT u.user_id, coalesce((SELECT list(l.song ORDER BY t.rank) FROM top t LEFT JOIN last_names l USING (track_id)
                            WHERE t.user_id = u.user_id), []) AS songs
FROM (SELECT DISTINCT user_id FROM train) u"""

NEIGHBOURLESS_USERS_SQL = f"""WITH {_EXPORT_MODEL_200}
SELECT m.user_id, m.n_ratings,
       coalesce((SELECT max(n_common) FROM edges e WHERE e.user_id = m.user_id), 0) AS max_common
FROM means m WHERE NOT EXISTS (SELECT 1 FROM neighbors n WHERE n.user_id = m.user_id)"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {_EXPORT_MODEL_200}, {scores_cte(200)}, {top_cte(5)}
SELECT (SELECT count(DISTINCT user_id) FROM train) AS n_users,
       (SELECT count(DISTINCT user_id) FROM top) AS n_served,
       (SELECT count(DISTINCT track_id) FROM deduped) AS n_tracks,
       (SELECT count(DISTINCT track_id) FROM top) AS n_recommended,
       (SELECT count(*) FROM top t JOIN train r USING (user_id, track_id)) AS n_seen"""

# From the typed log: one rating per (user_id, track_id), the largest row_id kept.
LOG_DEDUPED_CTE = f"""{LOG_RATINGS_CTES},
deduped AS (
  SELECT user_id, track_id, rating, song, row_id, user_key, track_key FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, track_id ORDER BY row_id DESC) AS rn FROM ratings)
  WHERE rn = 1)"""

LOG_TO_KNN_TOP5_SQL = f"""WITH {LOG_DEDUPED_CTE},
train AS (SELECT user_id, track_id, rating FROM deduped),
{COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(200)}, {scores_cte(200)}, {top_cte(5)},
users AS (SELECT DISTINCT user_id, user_key FROM deduped),
tracks AS (SELECT track_id, arg_max(track_key, row_id) AS track_key, arg_max(song, row_id) AS song
           FROM deduped GROUP BY track_id)
SELECT u.user_key, t.rank, k.track_key, t.score, k.song
FROM top t JOIN users u USING (user_id) JOIN tracks k USING (track_id)"""

KNN_SWEEP_FROM_LOG_SQL = f"""WITH {LOG_DEDUPED_CTE}, {SPLIT_CTE.replace('FROM deduped', 'FROM deduped', 1)},
{MEANS_CTE}, {COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(200)}, {predictions_cte(KS)}
{sweep_select(KS)}"""

TASTE_AGREEMENT_SQL = f"""WITH {LOG_DEDUPED_CTE},
train AS (SELECT user_id, track_id, rating FROM deduped),
{COSINE_CTE}, {EDGES_CTE}, {neighbors_cte(200)}, {scores_cte(200)}, {top_cte(5)},
users AS (SELECT DISTINCT user_id, user_key FROM deduped),
tracks AS (SELECT track_id, arg_max(track_key, row_id) AS track_key FROM deduped GROUP BY track_id),
recs AS (SELECT u.user_key, t.rank, k.track_key FROM top t JOIN users u USING (user_id) JOIN tracks k USING (track_id)),
tag_weights AS (
  SELECT track_key, lower(trim(tag)) AS tag, sum(tag_count) AS w
  FROM (SELECT DISTINCT track_key, tag, tag_count FROM track_tags) GROUP BY ALL),
genre AS (
  SELECT track_key, tag AS genre FROM (
    SELECT *, row_number() OVER (PARTITION BY track_key ORDER BY w DESC, tag) AS rn FROM tag_weights)
  WHERE rn = 1),
held AS (
  SELECT r.user_key, g.genre, count(*) AS c
  FROM (SELECT DISTINCT user_key, track_key FROM deduped) r JOIN genre g USING (track_key) GROUP BY ALL),
favourite AS (
  SELECT user_key, genre AS user_genre FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY c DESC, genre) AS rn FROM held)
  WHERE rn = 1)
SELECT r.user_key, r.rank, r.track_key, f.user_genre, g.genre AS track_genre,
       f.user_genre = g.genre AS agrees
FROM recs r LEFT JOIN favourite f USING (user_key) LEFT JOIN genre g USING (track_key)"""

SERVE_KNN_REQUESTS_SQL = f"""WITH {_EXPORT_MODEL_2}, {scores_cte(2)}, {LAST_NAMES_CTE},
ranked AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id) AS rank,
         track_id, score
  FROM scores),
reqs AS (
  SELECT DISTINCT request_id, user_id, coalesce(n_tracks, 5) AS n
  FROM rec_requests WHERE lower(trim(model)) = 'knn' AND user_id IS NOT NULL)
SELECT q.request_id, CAST(r.rank AS INTEGER) AS rank, q.user_id, r.track_id, r.score, l.song
FROM reqs q JOIN ranked r USING (user_id) LEFT JOIN last_names l USING (track_id)
WHERE r.rank <= q.n"""

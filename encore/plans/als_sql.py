"""Reference SQL (DuckDB dialect) for the rank-1 factorisation jobs.

At rank 1 the ridge solve is a division, so the ten alternating updates
unroll into plain common table expressions: ``x<t>`` and ``y<t>`` hold the
user and track factors after iteration t, from ``y0`` = 1 for every track.
"""

from encore.plans.preparation_sql import DEDUPED_CTE, SCANNED_CTE

ITERATIONS = 10
REG = 0.001


def _unrolled(iterations: int = ITERATIONS, reg: float = REG) -> str:
    parts = [
        "r AS (SELECT user_id, track_id, CAST(rating AS DOUBLE) AS rating FROM deduped)",
        "sizes AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks FROM r)",
        "y0 AS (SELECT DISTINCT track_id AS id, 1.0 AS f FROM r)",
    ]
    for t in range(1, iterations + 1):
        parts.append(
            f"x{t} AS (SELECT r.user_id AS id, sum(r.rating * y.f) / "
            f"((SELECT sum(f * f) FROM y{t - 1}) + {reg} * (SELECT n_users FROM sizes)) AS f "
            f"FROM r JOIN y{t - 1} y ON y.id = r.track_id GROUP BY r.user_id)")
        parts.append(
            f"y{t} AS (SELECT r.track_id AS id, sum(r.rating * x.f) / "
            f"((SELECT sum(f * f) FROM x{t}) + {reg} * (SELECT n_tracks FROM sizes)) AS f "
            f"FROM r JOIN x{t} x ON x.id = r.user_id GROUP BY r.track_id)")
    return ",\n".join(parts)


def _rmse(t: int) -> str:
    return (f"SELECT {t} AS iteration, sqrt(greatest(0, "
            f"(SELECT sum(rating * rating) FROM r) "
            f"- 2 * (SELECT sum(r.rating * x.f * y.f) FROM r JOIN x{t} x ON x.id = r.user_id "
            f"JOIN y{t} y ON y.id = r.track_id) "
            f"+ (SELECT sum(f * f) FROM x{t}) * (SELECT sum(f * f) FROM y{t})) "
            f"/ ((SELECT n_users FROM sizes) * (SELECT n_tracks FROM sizes))) AS rmse")


RANK1_CTES = f"""{SCANNED_CTE}, {DEDUPED_CTE},
{_unrolled()}"""

FIRST_SEEN_TRACKS_CTE = """track_order AS (
  SELECT track_id, row_number() OVER (ORDER BY first) - 1 AS position
  FROM (SELECT track_id, min((file_name, line_no)) AS first FROM scanned GROUP BY track_id))"""

_LAST = f"{ITERATIONS}"

ALS_RANK1_FIT_SQL = f"""WITH {RANK1_CTES}
SELECT 'user' AS kind, id, f AS factor FROM x{_LAST}
UNION ALL SELECT 'track', id, f FROM y{_LAST}"""

ALS_RANK1_HISTORY_SQL = f"""WITH {RANK1_CTES},
history AS ({' UNION ALL '.join(_rmse(t) for t in range(1, ITERATIONS + 1))})
SELECT CAST(iteration AS INTEGER) AS iteration, rmse, avg(rmse) OVER () AS mean_rmse FROM history"""

ALS_RATED_SCORES_SQL = f"""WITH {RANK1_CTES}
SELECT r.user_id, r.track_id, CAST(r.rating AS INTEGER) AS rating, x.f * y.f AS score,
       x.f * y.f - r.rating AS error
FROM r JOIN x{_LAST} x ON x.id = r.user_id JOIN y{_LAST} y ON y.id = r.track_id"""

PENALIZE_SEEN_SQL = f"""WITH {RANK1_CTES}
SELECT r.user_id, r.track_id, x.f * y.f AS score, x.f * y.f - 5 AS adjusted
FROM r JOIN x{_LAST} x ON x.id = r.user_id JOIN y{_LAST} y ON y.id = r.track_id
WHERE r.rating >= 0.5"""

_ALL_CELLS = f"""cells AS (
  SELECT x.id AS user_id, y.id AS track_id, x.f * y.f AS score, o.position,
         EXISTS (SELECT 1 FROM r WHERE r.user_id = x.id AND r.track_id = y.id AND r.rating >= 0.5) AS rated
  FROM x{_LAST} x, y{_LAST} y JOIN track_order o ON o.track_id = y.id)"""

ALS_TOP_TRACK_SQL = f"""WITH {RANK1_CTES}, {FIRST_SEEN_TRACKS_CTE}, {_ALL_CELLS}
SELECT user_id, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY round(CASE WHEN rated THEN score - 5 ELSE score END, 9) DESC, position) AS rn
  FROM cells) WHERE rn = 1"""

ALS_TOP_UNSEEN_SQL = f"""WITH {RANK1_CTES}, {FIRST_SEEN_TRACKS_CTE}, {_ALL_CELLS}
SELECT user_id, CAST(rn AS INTEGER) AS rank, track_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, position) AS rn
  FROM cells WHERE NOT rated) WHERE rn <= 5"""

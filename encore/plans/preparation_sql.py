"""Reference SQL (DuckDB dialect) for the preparation jobs.

Each constant states what one job returns, as plain SQL over views named
after the input tables.  The tests run these statements in DuckDB and
compare them with the Spark jobs.  The shared pieces are common table
expressions; a full statement is ``WITH`` + the pieces it needs + a select.
"""

from encore.functions.text import MISSING_TOKENS
from encore.sources.ratings_csv import RATINGS_HEADER, SIX_FIELD_LINE_PATTERN

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _unquote(x: str) -> str:
    return (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END")


def _decode(x: str) -> str:
    u = _unquote(x)
    return f"CASE WHEN ({u}) = '' OR ({u}) IN ({_TOKENS}) THEN NULL ELSE ({u}) END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


# Raw log lines split on tabs, with the reason a line is skipped.
LOG_PARTS_CTE = """log_parts AS (
  SELECT source_file, line_no, line, string_split(line, chr(9)) AS parts,
         CASE WHEN line = '' THEN 'blank'
              WHEN len(string_split(line, chr(9))) > 6 THEN 'too_many_fields' END AS reason
  FROM log_lines)"""

LOG_RECORDS_CTE = f"""log_records AS (
  SELECT source_file, line_no,
         {_decode('parts[1]')} AS user_key, {_decode('parts[2]')} AS ts,
         {_decode('parts[3]')} AS artist_key, {_decode('parts[4]')} AS artist_name,
         {_decode('parts[5]')} AS track_key, {_decode('parts[6]')} AS track_name
  FROM log_parts WHERE reason IS NULL)"""

INGEST_LISTEN_LOG_SQL = f"""WITH {LOG_PARTS_CTE}, {LOG_RECORDS_CTE}
SELECT * FROM log_records"""

LISTEN_LOG_REJECTS_SQL = f"""WITH {LOG_PARTS_CTE}
SELECT source_file, line_no, reason, line FROM log_parts WHERE reason IS NOT NULL"""


def _cleaned_cte(source: str) -> str:
    return f"""cleaned AS (
  SELECT user_key, track_key,
         regexp_replace(track_name, '[^\\x00-\\x7F]', '', 'g') AS t,
         regexp_replace(artist_name, '[^\\x00-\\x7F]', '', 'g') AS a
  FROM {source}
  WHERE user_key IS NOT NULL AND artist_name IS NOT NULL
    AND track_key IS NOT NULL AND track_name IS NOT NULL),
plays AS (SELECT user_key, track_key, t || ' :by ' || a AS song FROM cleaned WHERE t <> '' AND a <> '')"""


def _ratings_ctes(source: str) -> str:
    return f"""{_cleaned_cte(source)},
counts AS (SELECT user_key, track_key, song, count(*) AS play_count FROM plays GROUP BY ALL),
ranged AS (SELECT *, min(play_count) OVER (PARTITION BY user_key) AS lo,
                     max(play_count) OVER (PARTITION BY user_key) AS hi FROM counts),
ratings AS (
  SELECT CAST(row_number() OVER (ORDER BY user_key, track_key, song) - 1 AS BIGINT) AS row_id,
         song, play_count,
         CAST(dense_rank() OVER (ORDER BY user_key) - 1 AS BIGINT) AS user_id,
         CAST(dense_rank() OVER (ORDER BY track_key) - 1 AS BIGINT) AS track_id,
         CAST(CASE WHEN lo = hi THEN 3
                   ELSE greatest(1, (5 * (play_count - lo) + (hi - lo) - 1) // (hi - lo)) END AS INTEGER)
           AS rating,
         user_key, track_key
  FROM ranged)"""


PREPARE_RATINGS_TABLE_SQL = f"""WITH {_ratings_ctes('play_log')}
SELECT row_id, song, play_count, user_id, track_id, rating FROM ratings"""

PREPARE_RATINGS_FILE_SQL = f"""WITH {LOG_PARTS_CTE}, {LOG_RECORDS_CTE}, {_ratings_ctes('log_records')}
SELECT row_id, song, play_count, user_id, track_id, rating FROM ratings"""

# The typed log's ratings with their keys, for jobs that start from the log.
LOG_RATINGS_CTES = _ratings_ctes("play_log")

CLEAN_PLAYS_SQL = f"""WITH cleaned AS (
  SELECT user_key, track_key, played_at,
         regexp_replace(track_name, '[^\\x00-\\x7F]', '', 'g') AS t,
         regexp_replace(artist_name, '[^\\x00-\\x7F]', '', 'g') AS a
  FROM play_log
  WHERE user_key IS NOT NULL AND artist_name IS NOT NULL
    AND track_key IS NOT NULL AND track_name IS NOT NULL)
SELECT user_key, track_key, t || ' :by ' || a AS song, played_at FROM cleaned WHERE t <> '' AND a <> ''"""

PLAY_COUNTS_SQL = f"""WITH {_cleaned_cte('play_log')}
SELECT user_key, track_key, song, count(*) AS play_count FROM plays GROUP BY ALL"""

TRACK_LABEL_CONFLICTS_SQL = f"""WITH {_cleaned_cte('play_log')}
SELECT track_key, count(DISTINCT song) AS n_labels, list_sort(list(DISTINCT song)) AS labels,
       count(*) AS n_plays
FROM plays GROUP BY track_key HAVING count(DISTINCT song) >= 2"""

LOG_STATS_SQL = f"""WITH {_cleaned_cte('play_log')}
SELECT (SELECT count(*) FROM play_log) AS n_raw, count(*) AS n_plays,
       count(DISTINCT user_key) AS n_users, count(DISTINCT track_key) AS n_tracks,
       count(DISTINCT song) AS n_songs
FROM plays"""

ENCODE_USER_IDS_SQL = f"""WITH {_cleaned_cte('play_log')}
SELECT user_key, CAST(dense_rank() OVER (ORDER BY user_key) - 1 AS BIGINT) AS user_id
FROM (SELECT DISTINCT user_key FROM plays)"""

ENCODE_TRACK_IDS_SQL = f"""WITH {_cleaned_cte('play_log')}
SELECT track_key, CAST(dense_rank() OVER (ORDER BY track_key) - 1 AS BIGINT) AS track_id
FROM (SELECT DISTINCT track_key FROM plays)"""

BIN_RATINGS_SQL = f"""WITH {_ratings_ctes('play_log')}
SELECT user_key, track_key, song, play_count, rating FROM ratings"""

# Ratings export lines with exactly six CSV fields, decoded.
_PAT = SIX_FIELD_LINE_PATTERN
EXPORT_FIELDS_CTE = f"""export_fields AS (
  SELECT file_name, line_no, f.* FROM (
    SELECT file_name, line_no,
           regexp_extract(line, '{_PAT}', ['r1', 'r2', 'r3', 'r4', 'r5', 'r6']) AS f
    FROM rating_export
    WHERE line <> '' AND line <> '{RATINGS_HEADER}' AND regexp_full_match(line, '{_PAT}'))),
export_decoded AS (
  SELECT file_name, line_no,
         {_unquote('r1')} AS f1, {_unquote('r2')} AS f2, {_unquote('r3')} AS f3,
         {_unquote('r4')} AS f4, {_unquote('r5')} AS f5, {_unquote('r6')} AS f6
  FROM export_fields)"""

SCANNED_CTE = f"""{EXPORT_FIELDS_CTE},
scanned AS (
  SELECT file_name, line_no, {_int('f1')} AS row_id, f2 AS song, {_int('f3')} AS play_count,
         {_int('f4')} AS user_id, {_int('f5')} AS track_id, TRY_CAST({_int('f6')} AS INTEGER) AS rating
  FROM export_decoded
  WHERE {_int('f4')} IS NOT NULL AND {_int('f5')} IS NOT NULL AND TRY_CAST({_int('f6')} AS INTEGER) IS NOT NULL)"""

TRACK_NAMES_CTE = f"""track_names AS (
  SELECT file_name, line_no, {_int('f1')} AS row_id, {_int('f5')} AS track_id, f2 AS song
  FROM export_decoded WHERE {_int('f5')} IS NOT NULL)"""

DEDUPED_CTE = """deduped AS (
  SELECT user_id, track_id, rating, song, row_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, track_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM scanned) WHERE rn = 1)"""

SCAN_RATINGS_EXPORT_SQL = f"WITH {SCANNED_CTE}\nSELECT * FROM scanned"

SCAN_TRACK_NAMES_SQL = f"WITH {EXPORT_FIELDS_CTE}, {TRACK_NAMES_CTE}\nSELECT * FROM track_names"

RATINGS_CSV_ROUNDTRIP_SQL = f"""WITH {SCANNED_CTE}
SELECT row_id, song, play_count, user_id, track_id, rating FROM scanned"""

EXPORT_QUALITY_REPORT_SQL = f"""WITH {SCANNED_CTE},
kept AS (SELECT file_name, count(*) AS n_kept FROM scanned GROUP BY file_name),
per_file AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank,
         count(*) FILTER (WHERE line = '{RATINGS_HEADER}') AS n_header
  FROM rating_export GROUP BY file_name)
SELECT p.file_name, n_lines, n_blank, n_header, coalesce(n_kept, 0) AS n_kept,
       n_lines - n_blank - n_header - coalesce(n_kept, 0) AS n_rejected
FROM per_file p LEFT JOIN kept k USING (file_name)"""

DATASET_STATS_SQL = f"""WITH {SCANNED_CTE}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks
FROM scanned"""

DEDUPE_RATINGS_SQL = f"WITH {SCANNED_CTE}, {DEDUPED_CTE}\nSELECT * FROM deduped"

TRACK_CATALOG_FIRST_SQL = f"""WITH {SCANNED_CTE}
SELECT track_id, arg_min(song, (file_name, line_no)) AS song FROM scanned GROUP BY track_id"""

TRACK_CATALOG_LAST_SQL = f"""WITH {EXPORT_FIELDS_CTE}, {TRACK_NAMES_CTE}
SELECT track_id, arg_max(song, (file_name, line_no)) AS song FROM track_names GROUP BY track_id"""

FIRST_SEEN_INDEX_SQL = f"""WITH {SCANNED_CTE},
firsts AS (
  SELECT 'user' AS kind, user_id AS id, min((file_name, line_no)) AS first FROM scanned GROUP BY user_id
  UNION ALL
  SELECT 'track', track_id, min((file_name, line_no)) FROM scanned GROUP BY track_id)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY first) - 1 AS BIGINT) AS position
FROM firsts"""

RATING_DISTRIBUTION_SQL = f"""WITH {SCANNED_CTE}
SELECT file_name, rating, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM scanned GROUP BY file_name, rating"""

TRACK_POPULARITY_SQL = f"""WITH {_ratings_ctes('play_log')},
per_listener AS (
  SELECT track_key, user_key, sum(play_count) AS plays, avg(rating) AS rating
  FROM ratings GROUP BY track_key, user_key)
SELECT track_key, sum(plays) AS plays, count(*) AS listeners, avg(rating) AS mean_rating
FROM per_listener GROUP BY track_key"""

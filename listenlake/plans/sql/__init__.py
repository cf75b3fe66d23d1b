"""Expected-result SQL (DuckDB dialect) stating what the data-folder jobs return.

Each constant is one self-contained query over the tables registered as views
under their table names (``listen_events``, ``topic_messages``,
``lake_files``, ``stored_recommendations``).  Tests run them in DuckDB and
compare the results with the Spark jobs of the same name.
"""

from __future__ import annotations

# Plays: page exactly 'NextSong', NULL text read as '' and NULL numbers as 0.
PLAYS = """
plays AS (
  SELECT coalesce(ts, '') AS ts, coalesce(userId, '') AS userId, coalesce(sessionId, 0) AS sessionId,
         coalesce(page, '') AS page, coalesce(auth, '') AS auth, coalesce(method, '') AS method,
         coalesce(status, 0) AS status, coalesce(level, '') AS level,
         coalesce(itemInSession, 0) AS itemInSession, coalesce(location, '') AS location,
         coalesce(userAgent, '') AS userAgent, coalesce(lastName, '') AS lastName,
         coalesce(firstName, '') AS firstName, coalesce(registration, '') AS registration,
         coalesce(gender, '') AS gender, coalesce(artist, '') AS artist, coalesce(song, '') AS song,
         coalesce(length, CAST(0 AS FLOAT)) AS length
  FROM listen_events WHERE page = 'NextSong'
)"""

# The listens fact over the plays.
LISTENS = PLAYS + """,
listens AS (
  SELECT upper(md5(userId || ts || CAST(sessionId AS VARCHAR))) AS event_id,
         CASE WHEN TRY_CAST(ts AS BIGINT) BETWEEN -9223372036854000 AND 9223372036854000
              THEN make_timestamp(CAST(floor(TRY_CAST(ts AS BIGINT) / 1000.0) AS BIGINT) * 1000000) END
           AS event_time,
         userId AS user_id, sessionId AS session_id, artist, song, length, page, location
  FROM plays
)"""

# Play counts per listener, title and artist, and the active listeners' rows.
INTERACTIONS = LISTENS + """,
counts AS (SELECT user_id, song, artist, count(*) AS play_count FROM listens GROUP BY user_id, song, artist),
active AS (SELECT user_id FROM counts GROUP BY user_id HAVING sum(play_count) >= 3),
interactions AS (SELECT * FROM counts WHERE user_id IN (SELECT user_id FROM active))"""


def _parse_time(x: str) -> str:
    return f"""CASE
  WHEN regexp_full_match({x}, '[0-9]{{13}}')
    THEN make_timestamp(CAST(floor(CAST({x} AS BIGINT) / 1000.0) AS BIGINT) * 1000000)
  WHEN regexp_full_match({x}, '[0-9]{{9,10}}') THEN make_timestamp(CAST({x} AS BIGINT) * 1000000)
  WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN try_strptime({x}, '%Y%m%d%H%M%S')
  WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')
  WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?')
    THEN date_trunc('second', timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)))
END"""


EVENT_COLUMNS = (
    "ts, userId, sessionId, page, auth, method, status, level, itemInSession, location, userAgent, "
    "lastName, firstName, registration, gender, artist, song, length"
)

LAKE_SCAN_SQL = f"SELECT {EVENT_COLUMNS} FROM listen_events"

FILL_NULL_DEFAULTS_SQL = f"""
SELECT coalesce(ts, '') AS ts, coalesce(userId, '') AS userId, coalesce(sessionId, 0) AS sessionId,
       coalesce(page, '') AS page, coalesce(auth, '') AS auth, coalesce(method, '') AS method,
       coalesce(status, 0) AS status, coalesce(level, '') AS level,
       coalesce(itemInSession, 0) AS itemInSession, coalesce(location, '') AS location,
       coalesce(userAgent, '') AS userAgent, coalesce(lastName, '') AS lastName,
       coalesce(firstName, '') AS firstName, coalesce(registration, '') AS registration,
       coalesce(gender, '') AS gender, coalesce(artist, '') AS artist, coalesce(song, '') AS song,
       coalesce(length, CAST(0 AS FLOAT)) AS length
FROM listen_events"""

PLAY_FILTER_SQL = f"WITH {PLAYS} SELECT {EVENT_COLUMNS} FROM plays"

STG_EVENTS_SQL = f"""WITH {PLAYS}
SELECT {_parse_time('ts')} AS event_time, {_parse_time('registration')} AS registered_at,
       userId, sessionId, page, auth, level, artist, song, length, firstName, lastName, gender,
       location, userAgent
FROM plays"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT ts, registration, {_parse_time('ts')} AS event_time, {_parse_time('registration')} AS registered_at
FROM listen_events"""

FCT_LISTENS_SQL = f"WITH {LISTENS} SELECT * FROM listens"

FCT_LISTENS_KNOWN_USERS_SQL = f"""WITH {LISTENS}
SELECT l.* FROM listens l WHERE l.user_id <> ''"""

MART_TOP_ARTISTS_SQL = f"""WITH {LISTENS}
SELECT artist, count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       round_even(sum(CAST(length AS DOUBLE)) / 60.0, 2) AS total_minutes_played
FROM listens GROUP BY artist"""

MART_HOURLY_TRENDS_SQL = f"""WITH {LISTENS},
hours AS (
  SELECT make_timestamp(CAST(floor(epoch(event_time) / 3600.0) AS BIGINT) * 3600 * 1000000) AS hour_timestamp, user_id
  FROM listens
)
SELECT hour_timestamp, count(*) AS total_listens, count(DISTINCT user_id) AS unique_listeners
FROM hours GROUP BY hour_timestamp"""

MART_LOCATION_STATS_SQL = f"""WITH {LISTENS}
SELECT location, count(*) AS total_plays, count(DISTINCT user_id) AS unique_users,
       split_part(location, ',', 1) AS city
FROM listens GROUP BY location"""

MART_USER_PLAY_COUNTS_SQL = f"""WITH {LISTENS}
SELECT user_id, song, artist, count(*) AS play_count FROM listens GROUP BY user_id, song, artist"""

DASHBOARD_OVERVIEW_SQL = f"""WITH {LISTENS}
SELECT count(*) AS total_listens, count(DISTINCT song) AS total_songs,
       count(DISTINCT artist) AS total_artists, count(DISTINCT user_id) AS total_users,
       count(DISTINCT session_id) AS total_sessions
FROM listens"""

TOP_ARTISTS_SQL = f"""WITH mart AS ({MART_TOP_ARTISTS_SQL})
SELECT * FROM mart ORDER BY play_count DESC, artist LIMIT 10"""

TOP_LOCATIONS_SQL = f"""WITH mart AS ({MART_LOCATION_STATS_SQL})
SELECT * FROM mart ORDER BY total_plays DESC, location LIMIT 10"""

HOURLY_SERIES_SQL = f"""WITH mart AS ({MART_HOURLY_TRENDS_SQL})
SELECT * FROM mart ORDER BY hour_timestamp ASC NULLS LAST"""

ARTIST_METRICS_LONG_SQL = f"""WITH top AS ({TOP_ARTISTS_SQL})
SELECT artist, 'play_count' AS Metric, CAST(play_count AS DOUBLE) AS Value FROM top
UNION ALL SELECT artist, 'unique_listeners', CAST(unique_listeners AS DOUBLE) FROM top
UNION ALL SELECT artist, 'total_minutes_played', CAST(total_minutes_played AS DOUBLE) FROM top"""

HOURLY_METRICS_LONG_SQL = f"""WITH mart AS ({MART_HOURLY_TRENDS_SQL})
SELECT hour_timestamp, 'total_listens' AS Metric, total_listens AS Count FROM mart
UNION ALL SELECT hour_timestamp, 'unique_listeners', unique_listeners FROM mart"""

LOCATION_METRICS_LONG_SQL = f"""WITH top AS ({TOP_LOCATIONS_SQL})
SELECT location, 'total_plays' AS Metric, total_plays AS Value FROM top
UNION ALL SELECT location, 'unique_users', unique_users FROM top"""

SPOT_TOP_ARTISTS_SQL = f"""WITH mart AS ({MART_TOP_ARTISTS_SQL})
SELECT artist, play_count FROM mart ORDER BY play_count DESC, artist LIMIT 5"""

SPOT_LATEST_HOURS_SQL = f"""WITH mart AS ({MART_HOURLY_TRENDS_SQL})
SELECT hour_timestamp, total_listens FROM mart ORDER BY hour_timestamp DESC NULLS LAST LIMIT 5"""

SPOT_TOP_LOCATIONS_SQL = f"""WITH mart AS ({MART_LOCATION_STATS_SQL})
SELECT location, total_plays FROM mart ORDER BY total_plays DESC, location LIMIT 5"""

SPOT_TOP_USER_SONGS_SQL = f"""WITH mart AS ({MART_USER_PLAY_COUNTS_SQL})
SELECT user_id, song, play_count FROM mart ORDER BY play_count DESC, user_id, song, artist LIMIT 5"""

ACTIVE_USERS_SQL = f"WITH {INTERACTIONS} SELECT user_id FROM active"

ACTIVE_INTERACTIONS_SQL = f"WITH {INTERACTIONS} SELECT user_id, song, artist, play_count FROM interactions"

SONG_ARTIST_PAIRS_SQL = f"WITH {INTERACTIONS} SELECT DISTINCT song, artist FROM interactions"

# Dense ids: rows holding the label, most first, ties by label.
INDEX_LABELS_SQL = f"""WITH {INTERACTIONS}
SELECT 'user' AS kind, user_id AS label,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS idx
FROM interactions GROUP BY user_id
UNION ALL
SELECT 'song', song, CAST(row_number() OVER (ORDER BY count(*) DESC, song) - 1 AS INTEGER)
FROM interactions GROUP BY song"""

ENCODE_INTERACTIONS_SQL = f"""WITH labels AS ({INDEX_LABELS_SQL}), {INTERACTIONS}
SELECT i.user_id, i.song, i.artist, u.idx AS user_idx, s.idx AS song_idx, CAST(i.play_count AS FLOAT) AS rating
FROM interactions i
JOIN labels u ON u.kind = 'user' AND u.label = i.user_id
JOIN labels s ON s.kind = 'song' AND s.label = i.song"""

TRAINING_SIZE_CHECK_SQL = f"""WITH {INTERACTIONS}
SELECT 'training_rows' AS "check", count(*) AS observed, count(*) >= 100 AS passed FROM interactions"""

MODEL_ROW_COUNTS_SQL = f"""WITH {LISTENS}
SELECT 'stg_events' AS "check", count(*) AS observed, true AS passed FROM listens
UNION ALL SELECT 'fct_listens', count(*), true FROM listens
UNION ALL SELECT 'mart_top_artists', count(DISTINCT artist), true FROM listens
UNION ALL SELECT 'mart_hourly_trends', count(*), true FROM (
  SELECT DISTINCT floor(epoch(event_time) / 3600.0) FROM listens)
UNION ALL SELECT 'mart_location_stats', count(DISTINCT location), true FROM listens
UNION ALL SELECT 'mart_user_play_counts', count(*), true FROM (SELECT DISTINCT user_id, song, artist FROM listens)"""

REFRESH_MARTS_SQL = f"""WITH {LISTENS}
SELECT 'mart_top_artists' AS mart, count(DISTINCT artist) AS rows FROM listens
UNION ALL SELECT 'mart_hourly_trends', count(*) FROM (SELECT DISTINCT floor(epoch(event_time) / 3600.0) FROM listens)
UNION ALL SELECT 'mart_location_stats', count(DISTINCT location) FROM listens
UNION ALL SELECT 'mart_user_play_counts', count(*) FROM (SELECT DISTINCT user_id, song, artist FROM listens)"""

# The catalog job always lists the two external tables and the two staging views.
REGISTER_LAKE_CATALOG_SQL = """
SELECT * FROM (VALUES ('events', false), ('fct_listens', true), ('recommendations', false), ('stg_events', true))
  AS listed(name, is_view)"""

RECOMMENDATIONS_SCAN_SQL = "SELECT user_id, rec_rank, song, artist, score FROM stored_recommendations"

RECOMMENDED_USERS_SQL = "SELECT DISTINCT user_id FROM stored_recommendations ORDER BY user_id"

USER_RECOMMENDATIONS_SQL = """
SELECT rec_rank AS Rank, song AS Song, artist AS Artist, CAST(round_even(CAST(score AS DOUBLE), 2) AS FLOAT) AS Score
FROM stored_recommendations
WHERE user_id = (SELECT min(user_id) FROM stored_recommendations)
ORDER BY rec_rank"""

PUBLISH_RECOMMENDATIONS_SQL = RECOMMENDATIONS_SCAN_SQL

# Paths relative to their <scheme>://<bucket>/<root>/ prefix.
_UNDER = "regexp_matches(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/[^/]+/{folder}/')"

LIST_LAKE_FILES_SQL = f"""
SELECT path, length, timezone('UTC', modificationTime) AS modificationTime
FROM lake_files WHERE {_UNDER.format(folder='data')}"""

FRESHNESS_GATE_SQL = f"""
SELECT 'freshness' AS "check", count(*) AS observed, count(*) >= 1 AS passed
FROM lake_files
WHERE {_UNDER.format(folder='data')} AND suffix(path, '.parquet')
  AND modificationTime >= TIMESTAMPTZ '2026-03-30 00:00:00+00'"""

RECOMMENDATIONS_OUTPUT_GATE_SQL = f"""
SELECT 'recommendations_output' AS "check", count(*) AS observed, count(*) >= 1 AS passed
FROM lake_files WHERE {_UNDER.format(folder='recommendations')} AND suffix(path, '.parquet')"""

EVENTS_NONEMPTY_GATE_SQL = """
SELECT 'events_rows' AS "check", count(*) AS observed, count(*) > 0 AS passed FROM listen_events
UNION ALL SELECT 'events_direct_rows', count(*), true FROM listen_events"""

# The lake by event day holds the same rows as the lake.
COMPACTED_LAKE_SQL = f"""
SELECT {EVENT_COLUMNS}, CAST({_parse_time("ts")} AS DATE) AS event_date FROM listen_events"""

# Titles by the share of listeners they have in common, over all pairs.
SIMILAR_SONGS_SQL = f"""WITH {LISTENS},
heard AS (SELECT DISTINCT user_id, song FROM listens WHERE user_id <> '' AND song <> ''),
sizes AS (SELECT song, count(*) AS size FROM heard GROUP BY song),
pairs AS (
  SELECT a.song, b.song AS similar_song, count(*) AS shared
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.song <> b.song GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
  SELECT p.song, p.similar_song, shared, shared::DOUBLE / (a.size + b.size - shared) AS similarity,
         row_number() OVER (PARTITION BY p.song ORDER BY shared::DOUBLE / (a.size + b.size - shared) DESC, p.similar_song) AS rank
  FROM pairs p JOIN sizes a ON a.song = p.song JOIN sizes b ON b.song = p.similar_song
)
SELECT song, CAST(rank AS INTEGER) AS rank, similar_song, shared AS shared_listeners, similarity FROM ranked WHERE rank <= 10"""

# Steps of more than one between neighbouring offsets of a partition.
LOST_OFFSETS_SQL = """
WITH steps AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrived,
         lag("offset") OVER w AS previous, timezone('UTC', lag("timestamp") OVER w) AS arrived_before
  FROM topic_messages WINDOW w AS (PARTITION BY "partition" ORDER BY "offset", "timestamp")
)
SELECT "partition", previous + 1 AS first_lost, "offset" - 1 AS last_lost, "offset" - previous - 1 AS lost,
       arrived_before AS last_before, arrived AS first_after
FROM steps WHERE "offset" > previous + 1"""


def oracle_queries() -> dict[str, str]:
    """Query name -> expected-result SQL, for the jobs whose result SQL can state."""
    return {
        "lake_scan": LAKE_SCAN_SQL,
        "adhoc_file_scan": LAKE_SCAN_SQL,
        "fill_null_defaults": FILL_NULL_DEFAULTS_SQL,
        "play_filter": PLAY_FILTER_SQL,
        "stg_events": STG_EVENTS_SQL,
        "parse_event_times": PARSE_EVENT_TIMES_SQL,
        "fct_listens": FCT_LISTENS_SQL,
        "fct_listens_known_users": FCT_LISTENS_KNOWN_USERS_SQL,
        "mart_top_artists": MART_TOP_ARTISTS_SQL,
        "mart_hourly_trends": MART_HOURLY_TRENDS_SQL,
        "mart_location_stats": MART_LOCATION_STATS_SQL,
        "mart_user_play_counts": MART_USER_PLAY_COUNTS_SQL,
        "dashboard_overview": DASHBOARD_OVERVIEW_SQL,
        "top_artists": TOP_ARTISTS_SQL,
        "top_locations": TOP_LOCATIONS_SQL,
        "hourly_series": HOURLY_SERIES_SQL,
        "artist_metrics_long": ARTIST_METRICS_LONG_SQL,
        "hourly_metrics_long": HOURLY_METRICS_LONG_SQL,
        "location_metrics_long": LOCATION_METRICS_LONG_SQL,
        "spot_top_artists": SPOT_TOP_ARTISTS_SQL,
        "spot_latest_hours": SPOT_LATEST_HOURS_SQL,
        "spot_top_locations": SPOT_TOP_LOCATIONS_SQL,
        "spot_top_user_songs": SPOT_TOP_USER_SONGS_SQL,
        "active_users": ACTIVE_USERS_SQL,
        "active_interactions": ACTIVE_INTERACTIONS_SQL,
        "song_artist_pairs": SONG_ARTIST_PAIRS_SQL,
        "index_labels": INDEX_LABELS_SQL,
        "encode_interactions": ENCODE_INTERACTIONS_SQL,
        "training_size_check": TRAINING_SIZE_CHECK_SQL,
        "model_row_counts": MODEL_ROW_COUNTS_SQL,
        "recommendations_scan": RECOMMENDATIONS_SCAN_SQL,
        "publish_recommendations": PUBLISH_RECOMMENDATIONS_SQL,
        "recommended_users": RECOMMENDED_USERS_SQL,
        "user_recommendations": USER_RECOMMENDATIONS_SQL,
        "list_lake_files": LIST_LAKE_FILES_SQL,
        "freshness_gate": FRESHNESS_GATE_SQL,
        "recommendations_output_gate": RECOMMENDATIONS_OUTPUT_GATE_SQL,
        "events_nonempty_gate": EVENTS_NONEMPTY_GATE_SQL,
        "compact_lake": COMPACTED_LAKE_SQL,
        "similar_songs": SIMILAR_SONGS_SQL,
        "lost_offset_report": LOST_OFFSETS_SQL,
    }

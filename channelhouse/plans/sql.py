"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from channelhouse.extraction.sql import (
    CALLS,
    CHANNEL_RECORDS,
    COMMENT_RECORDS,
    SEARCHES,
    VIDEO_RECORDS,
)
from channelhouse.loading.sql import (
    CANDIDATES_CTE,
    CHANNEL_VALUE_COLUMNS,
    COMMENT_VALUE_COLUMNS,
    VIDEO_VALUE_COLUMNS,
    WAREHOUSE_ROWS_CTE,
    latest,
)
from channelhouse.reports import sql as reports

HARVEST_CTE = f"""
WITH RECURSIVE {CALLS}, {CHANNEL_RECORDS}, {SEARCHES}, {VIDEO_RECORDS}, {COMMENT_RECORDS},
asked AS (
    SELECT batch_id, channel_id, channel_name, p.playlist_id, playlist_name,
           coalesce(c.reject_reason, CASE WHEN stop_reason = 'failed' THEN
               'search call for page ' || (search_pages - 1) || ': ' || status END) AS reason
    FROM channel_records c
    JOIN playlist_records p USING (batch_id, channel_id)
    JOIN searches USING (batch_id, channel_id)
),
listed AS (
    SELECT * FROM listings SEMI JOIN (FROM asked WHERE reason IS NULL) USING (batch_id, channel_id)
),
unanswered AS (
    SELECT batch_id, channel_id, video_id, endpoint, endpoint || ' call: missing' AS reason
    FROM (SELECT *, video_id AS request_key, unnest(['videos', 'commentThreads']) AS endpoint
          FROM listed)
    ANTI JOIN (FROM calls WHERE page_no = 0) USING (batch_id, endpoint, request_key)
),
listed_videos AS (
    SELECT * FROM (
        SELECT batch_id, channel_id, video_id, video_name, like_count, reject_reason AS reason
        FROM listed JOIN video_records USING (batch_id, video_id)
        UNION ALL
        SELECT batch_id, channel_id, video_id, NULL, NULL, reason
        FROM unanswered WHERE endpoint = 'videos'
    )
),
listed_comments AS (
    SELECT * REPLACE (coalesce(reason, inherited) AS reason) FROM (
        SELECT batch_id, channel_id, video_id, comment_id, comment_text, reject_reason AS reason
        FROM listed JOIN comment_records USING (batch_id, video_id)
        UNION ALL
        SELECT batch_id, channel_id, video_id, NULL, NULL, reason
        FROM unanswered WHERE endpoint = 'commentThreads'
    ) LEFT JOIN (
        SELECT DISTINCT batch_id, video_id, 'its video was rejected' AS inherited
        FROM listed_videos WHERE reason IS NOT NULL
    ) USING (batch_id, video_id)
),
harvested(batch_id, channel_id, entity, id, parent_id, name, reason) AS (
    SELECT * FROM (
        SELECT batch_id, channel_id, 'playlist', playlist_id, channel_id, playlist_name, reason
        FROM asked WHERE reason IS NULL
        UNION ALL
        SELECT batch_id, channel_id, 'channel', channel_id, NULL, channel_name, reason FROM asked
        UNION ALL
        SELECT batch_id, channel_id, 'video', video_id, channel_id, video_name, reason
        FROM listed_videos
        UNION ALL
        SELECT batch_id, channel_id, 'comment', comment_id, video_id, comment_text, reason
        FROM listed_comments
    )
)"""

HARVEST_TO_LAKE_SQL = f"""
{HARVEST_CTE}
SELECT batch_id, entity, id, parent_id, name FROM harvested WHERE reason IS NULL
"""

HARVEST_ALL_OR_NOTHING_SQL = f"""
{HARVEST_CTE}
SELECT batch_id, channel_id, count(reason) = 0 AS stored,
       if(stored, count(*) FILTER (entity = 'video'), 0) AS video_records,
       if(stored, count(*) FILTER (entity = 'comment'), 0) AS comment_records,
       coalesce(min(reason) FILTER (entity = 'channel'), min(reason) FILTER (entity = 'video'),
                min(reason)) AS reject_reason
FROM harvested GROUP BY batch_id, channel_id
"""

LAKE_AFTER_STRICT_HARVEST_SQL = f"""
{HARVEST_CTE}
SELECT batch_id, entity, id, parent_id, name
FROM harvested QUALIFY count(reason) OVER (PARTITION BY batch_id, channel_id) = 0
"""

HARVEST_AFTER_RETRY_SQL = f"""
WITH attempts AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS parsed
    FROM (SELECT *, NULL AS attempt FROM responses UNION ALL BY NAME FROM retry_responses)
),
answers AS (
    SELECT * FROM attempts
    WHERE json_type(parsed) = 'OBJECT' AND coalesce(json_type(parsed, '$.error'), 'NULL') = 'NULL'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, endpoint, request_key, page_no ORDER BY attempt NULLS FIRST) = 1
),
first_harvest AS ({HARVEST_TO_LAKE_SQL}),
completed AS (WITH responses AS (FROM answers) FROM ({HARVEST_TO_LAKE_SQL}))
SELECT *, false AS recovered FROM first_harvest
UNION ALL
SELECT *, true FROM (FROM completed EXCEPT ALL FROM first_harvest)
"""

HARVEST_REJECT_SUMMARY_SQL = f"""
{HARVEST_CTE},
judged AS (
    SELECT batch_id, channel_id, video_id, c.status,
           coalesce(asked.reason, v.reject_reason,
                    if(c.status IS NULL, 'videos call: missing', NULL)) AS cause
    FROM listings JOIN asked USING (batch_id, channel_id)
    LEFT JOIN video_records v USING (batch_id, video_id)
    LEFT JOIN (SELECT batch_id, request_key AS video_id, status FROM calls
               WHERE endpoint = 'videos' AND page_no = 0) c USING (batch_id, video_id)
)
SELECT batch_id, entity, reason AS reject_reason, count(*) AS records,
       count(DISTINCT channel_id) AS channel_count
FROM (
    SELECT batch_id, channel_id, unnest(['channel', 'playlist']) AS entity, reason FROM asked
    UNION ALL
    SELECT batch_id, channel_id, 'video', cause FROM judged WHERE status IS DISTINCT FROM 'empty'
    UNION ALL
    SELECT batch_id, channel_id, 'comment', cause
    FROM judged JOIN comment_records USING (batch_id, video_id)
    WHERE coalesce(reject_reason, '') NOT LIKE '% call: %'
    UNION ALL
    SELECT batch_id, channel_id, 'comment', reason FROM listed_comments WHERE inherited IS NULL
)
WHERE reason IS NOT NULL GROUP BY ALL
"""

RESPONSES_TO_REPORT_SQL = f"""
{HARVEST_CTE},
sound AS (
    SELECT * REPLACE (if(playlist_id = 'No Playlist Found', playlist_id || ':' || channel_id,
                         playlist_id) AS playlist_id)
    FROM asked WHERE reason IS NULL
),
channels AS (
    SELECT channel_id, channel_name
    FROM sound QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY batch_id) = 1
),
playlists AS (
    SELECT playlist_id, channel_id FROM sound
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY batch_id, channel_id) = 1
),
videos AS (
    SELECT video_id, video_name, like_count, playlist_id
    FROM listed_videos v JOIN sound USING (batch_id, channel_id)
    WHERE v.reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY batch_id, channel_id) = 1
)
SELECT channel_name, video_id, video_name, like_count
FROM videos JOIN playlists USING (playlist_id) JOIN channels USING (channel_id)
QUALIFY like_count = max(like_count) OVER (PARTITION BY channel_name)
ORDER BY like_count DESC, video_id
"""

LAKE_ROUNDTRIP_SQL = (
    "SELECT * EXCLUDE (record_id, batch_id, harvested_at) FROM lake_videos"
)

_BATCHES_CTE = """
batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn FROM lake_rows GROUP BY batch_id
),
marked AS (
    SELECT l.*, turn,
           l.id IS NULL OR count(*) OVER (PARTITION BY l.batch_id, l.entity, l.id) > 1
               OR EXISTS (FROM warehouse_rows w WHERE w.entity = l.entity AND w.id = l.id) AS clash
    FROM lake_rows l JOIN batches b ON b.batch_id = l.batch_id
)"""

_STRICT_BATCHES_CTE = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {WAREHOUSE_ROWS_CTE}, {_BATCHES_CTE},
holders AS (SELECT entity, id, list(DISTINCT batch_id) AS held_in FROM lake_rows GROUP BY ALL),
audited AS (
    SELECT m.batch_id, turn, clash, coalesce(own.held_in, []) AS held_in,
           coalesce(parent.held_in, []) AS parent_in,
           m.parent_id IS NULL OR list_contains(parent_in, m.batch_id)
               OR EXISTS (FROM warehouse_rows w
                          WHERE w.entity = m.parent_entity AND w.id = m.parent_id) AS has_parent
    FROM marked m
    LEFT JOIN holders own ON own.entity = m.entity AND own.id = m.id
    LEFT JOIN holders parent ON parent.entity = m.parent_entity AND parent.id = m.parent_id
),
turns(turn, batch_id, key_violations, orphans, records, accepted) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT turn, batch_id, clashes, lost, records,
           if(clashes + lost = 0, list_append(accepted, batch_id), accepted)
    FROM (
        SELECT a.turn, a.batch_id, accepted, count(*) AS records,
               count(*) FILTER (clash OR list_has_any(held_in, accepted)) AS clashes,
               count(*) FILTER (NOT has_parent AND NOT list_has_any(parent_in, accepted)) AS lost
        FROM turns t JOIN audited a ON a.turn = t.turn + 1 GROUP BY ALL
    )
),
verdicts AS (
    SELECT batch_id, key_violations, orphans, key_violations + orphans = 0 AS loaded,
           if(loaded, records, 0) AS rows_loaded
    FROM turns WHERE turn > 0
)"""

MIGRATE_STRICT_BATCHES_SQL = f"{_STRICT_BATCHES_CTE} SELECT * FROM verdicts"

WAREHOUSE_AFTER_STRICT_LOAD_SQL = f"""
{_STRICT_BATCHES_CTE}
SELECT * FROM warehouse_rows
UNION ALL
SELECT entity, id, parent_id, name, batch_id
FROM lake_rows JOIN verdicts USING (batch_id) WHERE loaded
"""

_OWNERS_CTE = """
owners(entity, record_id, channel_id) AS (
    SELECT DISTINCT * FROM (
        SELECT 'channel', record_id, channel_id FROM lake_channels
        UNION ALL SELECT 'playlist', record_id, channel_id FROM lake_playlists
        UNION ALL SELECT 'video', record_id, channel_id FROM lake_videos
        UNION ALL
        SELECT 'comment', c.record_id, channel_id
        FROM lake_comments c JOIN lake_videos USING (batch_id, video_id)
    )
)"""

_LOADED_BY_CHANNEL_CTE = """
loaded_by(turn, batch_id, channel_id, entity, id) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
    UNION ALL (
        SELECT turn + 1, batch_id, channel_id, entity, id
        FROM loaded_by WHERE turn < (SELECT max(turn) FROM batches)
        UNION ALL
        SELECT o.turn, o.batch_id, o.channel_id, o.entity, o.id
        FROM owned o LEFT JOIN loaded_by l ON l.entity = o.entity AND l.id = o.id
        WHERE o.turn = (SELECT max(turn) + 1 FROM loaded_by)
        QUALIFY NOT bool_or(clash OR l.id IS NOT NULL) OVER (PARTITION BY o.channel_id)
    )
),
added AS (FROM loaded_by WHERE turn = (SELECT max(turn) FROM batches))"""

MIGRATE_PER_CHANNEL_SQL = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {WAREHOUSE_ROWS_CTE}, {_BATCHES_CTE}, {_OWNERS_CTE},
owned AS (
    SELECT turn, batch_id, channel_id, entity, id, clash
    FROM marked JOIN owners USING (entity, record_id)
    SEMI JOIN lake_channels USING (batch_id, channel_id)
), {_LOADED_BY_CHANNEL_CTE}
SELECT batch_id, channel_id, count(id) > 0 AS loaded,
       count(*) FILTER (entity = 'video') AS videos_loaded,
       count(*) FILTER (entity = 'comment') AS comments_loaded
FROM (SELECT DISTINCT batch_id, channel_id FROM lake_channels)
LEFT JOIN added USING (batch_id, channel_id)
GROUP BY batch_id, channel_id
"""

MIGRATE_CHOSEN_CHANNELS_SQL = f"""
WITH RECURSIVE {CANDIDATES_CTE}, {WAREHOUSE_ROWS_CTE}, {_BATCHES_CTE}, {_OWNERS_CTE},
owned AS (
    SELECT turn, batch_id, channel_id, entity, id, parent_id, name,
           id IS NULL OR count(*) OVER (PARTITION BY batch_id, entity, id) > 1
               OR EXISTS (FROM warehouse_rows w WHERE w.entity = m.entity AND w.id = m.id) AS clash
    FROM marked m JOIN owners USING (entity, record_id)
    SEMI JOIN lake_channels USING (batch_id, channel_id)
    SEMI JOIN channel_requests USING (channel_id)
), {_LOADED_BY_CHANNEL_CTE}
SELECT entity, id, parent_id, name, channel_id, batch_id
FROM owned SEMI JOIN added USING (batch_id, channel_id)
"""


def _build_skip_existing_cte(entity: str, existing_cte: str) -> str:
    """Build two CTEs: an entity's eligible records, and the warehouse rows after loading them."""
    return f"""
    eligible_{entity}s AS (
        SELECT * FROM lake_rows l
        WHERE entity = '{entity}' AND id IS NOT NULL AND (parent_id IS NULL OR EXISTS (
            FROM {existing_cte} w
            WHERE w.entity = l.parent_entity AND w.id = l.parent_id AND w.since <= l.batch_id))
    ),
    with_{entity}s AS (
        SELECT * FROM {existing_cte}
        UNION ALL
        SELECT entity, id, parent_id, name, batch_id, batch_id
        FROM eligible_{entity}s ANTI JOIN {existing_cte} USING (entity, id)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, record_id) = 1
    )"""


_SKIP_EXISTING_CTE = f"""
{_build_skip_existing_cte("channel", "at_start")}, {_build_skip_existing_cte("playlist", "with_channels")},
{_build_skip_existing_cte("video", "with_playlists")}, {_build_skip_existing_cte("comment", "with_videos")}"""

MIGRATE_SKIP_EXISTING_SQL = f"""
WITH {CANDIDATES_CTE}, {WAREHOUSE_ROWS_CTE},
at_start AS (SELECT *, '' AS since FROM warehouse_rows), {_SKIP_EXISTING_CTE}
SELECT * EXCLUDE (since) FROM with_comments
"""

MIGRATE_RESUME_AFTER_STOP_SQL = f"""
WITH {CANDIDATES_CTE},
at_start AS (SELECT entity, id, parent_id, name, batch_id, '' AS since FROM lake_rows WHERE false),
{_SKIP_EXISTING_CTE},
eligible AS (
    FROM eligible_channels UNION ALL FROM eligible_playlists
    UNION ALL FROM eligible_videos UNION ALL FROM eligible_comments
)
SELECT batch_id, entity, coalesce(w.n, 0) AS loaded, coalesce(e.n, 0) - loaded AS skipped,
       l.n - coalesce(e.n, 0) AS set_aside
FROM (SELECT batch_id, entity, count(*) AS n FROM lake_rows GROUP BY ALL) l
LEFT JOIN (SELECT batch_id, entity, count(*) AS n FROM eligible GROUP BY ALL) e
    USING (batch_id, entity)
LEFT JOIN (SELECT batch_id, entity, count(*) AS n FROM with_comments GROUP BY ALL) w
    USING (batch_id, entity)
"""


def _build_upsert_sql(
    target_table: str,
    source_table: str,
    key: str,
    insert_only_columns: list[str],
    value_columns: str,
) -> str:
    update_columns = value_columns.split(", ")
    select_exprs = [
        *(
            f"if(w.{key} IS NULL, l.{name}, w.{name}) AS {name}"
            for name in [key, *insert_only_columns]
        ),
        *(
            f"if(l.{key} IS NULL, w.{name}, l.{name}) AS {name}"
            for name in update_columns
        ),
    ]
    change_condition = " OR ".join(
        f"l.{name} IS DISTINCT FROM w.{name}" for name in update_columns
    )
    return f"""
    SELECT {", ".join(select_exprs)},
           CASE WHEN w.{key} IS NULL THEN 'inserted'
                WHEN l.{key} IS NOT NULL AND ({change_condition}) THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM {target_table} w FULL JOIN {latest(source_table, key)} l ON l.{key} = w.{key}
    """


UPSERT_CHANNELS_SQL = _build_upsert_sql(
    "wh_channels", "lake_channels", "channel_id", [], CHANNEL_VALUE_COLUMNS
)

UPSERT_VIDEOS_SQL = f"""
WITH {CANDIDATES_CTE}
{_build_upsert_sql("wh_videos", "video_rows", "video_id", ["playlist_id"], VIDEO_VALUE_COLUMNS)}
"""

CHANNEL_HISTORY_SQL = f"""
WITH starts AS (
    SELECT *, [channel_name, channel_description, channel_status] AS state
    FROM {latest("lake_channels", "channel_id, harvested_at")}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY channel_id ORDER BY harvested_at)
)
SELECT channel_id, CAST(row_number() OVER in_time AS INT) AS version_no,
       channel_name, channel_description, channel_status,
       harvested_at AS valid_from, lead(harvested_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY channel_id ORDER BY harvested_at)
"""

COMPACT_LAKE_COMMENTS_SQL = f"""
SELECT comment_id, {COMMENT_VALUE_COLUMNS}, record_count, first_seen, last_seen, edited
FROM {latest("lake_comments", "comment_id")}
JOIN (
    SELECT comment_id, count(*) AS record_count, min(harvested_at) AS first_seen,
           max(harvested_at) AS last_seen, count(DISTINCT comment_text) > 1 AS edited
    FROM lake_comments GROUP BY comment_id
) USING (comment_id)
"""

PUBLISH_REPORTS_SQL = f"""
SELECT * FROM (VALUES
    (1, 'videos_with_channels', 'Video Names|Channel Names',
     (SELECT count(*) FROM ({reports.VIDEOS_WITH_CHANNELS_SQL}))),
    (2, 'video_count_per_channel', 'Channel name|Video Count',
     (SELECT count(*) FROM ({reports.VIDEO_COUNT_PER_CHANNEL_SQL}))),
    (3, 'top_viewed_videos', 'Video Name|View Count',
     (SELECT count(*) FROM ({reports.TOP_VIEWED_VIDEOS_SQL}))),
    (4, 'comments_per_video', 'Video Name|Num of Comments',
     (SELECT count(*) FROM ({reports.COMMENTS_PER_VIDEO_SQL}))),
    (5, 'most_liked_per_channel', 'Channel Name|Video Name|Highest Likes',
     (SELECT count(*) FROM ({reports.MOST_LIKED_PER_CHANNEL_SQL}))),
    (6, 'likes_dislikes_per_video', 'Video Name|Likes|Dislikes',
     (SELECT count(*) FROM ({reports.LIKES_DISLIKES_PER_VIDEO_SQL}))),
    (7, 'views_per_channel', 'Channel Name|Total Views',
     (SELECT count(*) FROM ({reports.VIEWS_PER_CHANNEL_SQL}))),
    (8, 'published_in_year', 'Channel Name|Video Name',
     (SELECT count(*) FROM ({reports.PUBLISHED_IN_YEAR_SQL}))),
    (9, 'avg_duration_per_channel', 'Channel Name|Average Duration',
     (SELECT count(*) FROM ({reports.AVG_DURATION_PER_CHANNEL_SQL}))),
    (10, 'most_commented_per_channel', 'Channel Name|Video Name|Comments',
     (SELECT count(*) FROM ({reports.MOST_COMMENTED_PER_CHANNEL_SQL})))
) AS published(report_no, report_name, labels, row_count)
"""

PUBLISH_FOLDED_REPORTS_SQL = f"""
WITH {reports.CHANNEL_VIDEOS_CTE},
folded AS (SELECT *, lower(strip_accents(channel_name)) AS name_key FROM channel_videos)
SELECT 2 AS report_no, min(channel_name) AS channel_name, NULL AS video_name,
       count(*)::DECIMAL(24, 4) AS figure
FROM folded GROUP BY name_key
UNION ALL
SELECT 9, min(channel_name), NULL, {reports.MEAN_DURATION_EXPR} FROM folded GROUP BY name_key
UNION ALL
SELECT report_no, channel_name, video_name, counter
FROM (SELECT *, unnest([5, 10]) AS report_no, unnest([like_count, comment_count]) AS counter
      FROM folded WHERE channel_name IS NOT NULL)
QUALIFY counter = max(counter) OVER (PARTITION BY report_no, name_key)
"""

PURGE_PRIVATE_CHANNELS_SQL = f"""
WITH private AS (
    SELECT channel_id FROM {latest("lake_channels", "channel_id")} WHERE channel_status = 'private'
    UNION ALL
    SELECT channel_id FROM wh_channels ANTI JOIN lake_channels USING (channel_id)
    WHERE channel_status = 'private'
),
playlists AS (FROM wh_playlists SEMI JOIN private USING (channel_id)),
videos AS (FROM wh_videos SEMI JOIN playlists USING (playlist_id)),
video_records AS (FROM lake_videos SEMI JOIN private USING (channel_id)),
vanished AS (
    (SELECT video_id FROM videos UNION SELECT video_id FROM video_records)
    EXCEPT SELECT video_id FROM wh_videos ANTI JOIN playlists USING (playlist_id)
    EXCEPT SELECT video_id FROM lake_videos ANTI JOIN private USING (channel_id)
)
SELECT 'wh_channels' AS table_name, channel_id AS row_key, batch_id
FROM wh_channels SEMI JOIN private USING (channel_id)
UNION ALL SELECT 'wh_playlists', playlist_id, batch_id FROM playlists
UNION ALL SELECT 'wh_videos', video_id, batch_id FROM videos
UNION ALL
SELECT 'wh_comments', comment_id, batch_id FROM wh_comments SEMI JOIN videos USING (video_id)
UNION ALL
SELECT 'lake_channels', record_id, batch_id FROM lake_channels SEMI JOIN private USING (channel_id)
UNION ALL
SELECT 'lake_playlists', record_id, batch_id
FROM lake_playlists SEMI JOIN private USING (channel_id)
UNION ALL SELECT 'lake_videos', record_id, batch_id FROM video_records
UNION ALL
SELECT 'lake_comments', record_id, batch_id FROM lake_comments SEMI JOIN vanished USING (video_id)
"""

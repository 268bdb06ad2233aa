"""Reference DuckDB SQL for the load steps and audits. Tests compare Spark results against it."""

CHANNEL_VALUE_COLUMNS = "channel_name, subscription_count, channel_views, channel_description, channel_status"
VIDEO_VALUE_COLUMNS = (
    "video_name, video_description, published_date, view_count, like_count, dislike_count, "
    "favorite_count, comment_count, duration_secs, thumbnail, caption_status"
)
COMMENT_VALUE_COLUMNS = "video_id, comment_text, comment_author, comment_published_date"

CANDIDATES_CTE = """
playlist_rows AS (
    SELECT * REPLACE (if(playlist_id = 'No Playlist Found', playlist_id || ':' || channel_id,
                         playlist_id) AS playlist_id)
    FROM lake_playlists
),
video_rows AS (
    SELECT v.*, (SELECT arg_min(p.playlist_id, p.record_id) FROM playlist_rows p
                 WHERE p.batch_id = v.batch_id AND p.channel_id = v.channel_id) AS playlist_id
    FROM lake_videos v
),
lake_rows(batch_id, record_id, entity, id, parent_entity, parent_id, name) AS (
    SELECT batch_id, record_id, 'playlist', playlist_id, 'channel', channel_id, playlist_name
    FROM playlist_rows
    UNION ALL
    SELECT batch_id, record_id, 'channel', channel_id, NULL, NULL, channel_name FROM lake_channels
    UNION ALL
    SELECT batch_id, record_id, 'video', video_id, 'playlist', playlist_id, video_name
    FROM video_rows
    UNION ALL
    SELECT batch_id, record_id, 'comment', comment_id, 'video', video_id, comment_text
    FROM lake_comments
)"""

WAREHOUSE_ROWS_CTE = """
warehouse_rows(entity, id, parent_id, name, batch_id) AS (
    SELECT 'playlist', playlist_id, channel_id, playlist_name, batch_id FROM wh_playlists
    UNION ALL SELECT 'channel', channel_id, NULL, channel_name, batch_id FROM wh_channels
    UNION ALL SELECT 'video', video_id, playlist_id, video_name, batch_id FROM wh_videos
    UNION ALL SELECT 'comment', comment_id, video_id, comment_text, batch_id FROM wh_comments
)"""


def latest(table: str, key: str) -> str:
    """Return a subquery that selects the latest record for each ``key``."""
    return f"""(SELECT * FROM {table} QUALIFY row_number()
                OVER (PARTITION BY {key} ORDER BY harvested_at DESC, record_id DESC) = 1)"""


def _build_limit_violations_sql(
    entity: str, int_columns: str, varchar_columns: str, text_columns: str
) -> str:
    checks = [
        *((name, name, "-2147483648 AND 2147483647") for name in int_columns.split()),
        *((name, f"length({name})", "0 AND 255") for name in varchar_columns.split()),
        *((name, f"strlen({name})", "0 AND 65535") for name in text_columns.split()),
    ]
    return " UNION ALL ".join(
        f"""SELECT '{entity}' AS entity, record_id, '{name}' AS column_name, {size_expr} AS measured
            FROM lake_{entity}s WHERE {size_expr} NOT BETWEEN {bounds}"""
        for name, size_expr, bounds in checks
    )


def _build_diff_sql(entity: str, value_columns: str) -> str:
    key = f"{entity}_id"
    diff_exprs = ", ".join(
        f"CASE WHEN l.{name} IS DISTINCT FROM w.{name} THEN '{name}' END"
        for name in sorted(value_columns.split(", "))
    )
    return f"""
    SELECT '{entity}' AS entity, coalesce(l.{key}, w.{key}) AS id,
           CASE WHEN w.{key} IS NULL THEN 'lake_only' WHEN l.{key} IS NULL THEN 'warehouse_only'
                ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN concat_ws(',', {diff_exprs}) END AS differing_columns
    FROM {latest(f"lake_{entity}s", key)} l FULL JOIN wh_{entity}s w ON l.{key} = w.{key}
    WHERE id IS NOT NULL AND differing_columns IS DISTINCT FROM ''
    """


LOAD_CHANNELS_SQL = (
    f"SELECT channel_id, {CHANNEL_VALUE_COLUMNS}, batch_id FROM lake_channels"
)

LOAD_PLAYLISTS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT playlist_id, channel_id, playlist_name, batch_id FROM playlist_rows
"""

LOAD_VIDEOS_SQL = f"""
WITH {CANDIDATES_CTE}
SELECT video_id, playlist_id, {VIDEO_VALUE_COLUMNS}, batch_id FROM video_rows
"""

LOAD_COMMENTS_SQL = (
    f"SELECT comment_id, {COMMENT_VALUE_COLUMNS}, batch_id FROM lake_comments"
)

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {CANDIDATES_CTE}, {WAREHOUSE_ROWS_CTE}
SELECT l.batch_id, l.entity, l.id, count(*) AS batch_records, w.id IS NOT NULL AS in_warehouse
FROM lake_rows l LEFT JOIN warehouse_rows w ON w.entity = l.entity AND w.id = l.id
GROUP BY l.batch_id, l.entity, l.id, w.id
HAVING l.id IS NULL OR count(*) > 1 OR w.id IS NOT NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'playlist' AS entity, record_id, batch_id, playlist_id AS id, channel_id AS parent_id
FROM lake_playlists p
WHERE channel_id NOT IN (SELECT channel_id FROM wh_channels)
  AND channel_id NOT IN (SELECT channel_id FROM lake_channels c WHERE c.batch_id = p.batch_id)
UNION ALL
SELECT 'comment', record_id, batch_id, comment_id, video_id
FROM lake_comments c
WHERE video_id NOT IN (SELECT video_id FROM wh_videos)
  AND video_id NOT IN (SELECT video_id FROM lake_videos v WHERE v.batch_id = c.batch_id)
"""

COLUMN_LIMIT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _build_limit_violations_sql(
            "channel",
            "subscription_count channel_views",
            "channel_id channel_name channel_status",
            "channel_description",
        ),
        _build_limit_violations_sql(
            "playlist", "", "playlist_id channel_id playlist_name", ""
        ),
        _build_limit_violations_sql(
            "video",
            "view_count like_count dislike_count favorite_count comment_count duration_secs",
            "video_id video_name thumbnail caption_status",
            "video_description",
        ),
        _build_limit_violations_sql(
            "comment", "", "comment_id video_id comment_author", "comment_text"
        ),
    ]
)

RECONCILE_LAKE_WAREHOUSE_SQL = f"""
{_build_diff_sql("channel", CHANNEL_VALUE_COLUMNS)}
UNION ALL {_build_diff_sql("video", VIDEO_VALUE_COLUMNS)}
UNION ALL {_build_diff_sql("comment", COMMENT_VALUE_COLUMNS)}
"""

WAREHOUSE_BROKEN_LINKS_SQL = f"""
WITH RECURSIVE {WAREHOUSE_ROWS_CTE},
linked AS (
    SELECT *, CASE entity WHEN 'playlist' THEN 'channel' WHEN 'video' THEN 'playlist'
                          ELSE 'video' END AS parent_entity
    FROM warehouse_rows WHERE entity <> 'channel'
),
reached(entity, id) AS (
    SELECT 'channel', channel_id FROM wh_channels
    UNION ALL
    SELECT l.entity, l.id
    FROM linked l JOIN reached r ON r.entity = parent_entity AND r.id = parent_id
)
SELECT l.entity, l.id, l.parent_id, l.batch_id,
       CASE WHEN l.parent_id IS NULL THEN 'null_link' WHEN p.id IS NULL THEN 'parent_missing'
            ELSE 'parent_cut_off' END AS problem
FROM linked l
ANTI JOIN reached r ON r.entity = l.entity AND r.id = l.id
LEFT JOIN warehouse_rows p ON p.entity = l.parent_entity AND p.id = l.parent_id
"""

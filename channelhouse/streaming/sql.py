"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from channelhouse.analytics.sql import CHANNEL_COMMENTS, total
from channelhouse.extraction.sql import CALLS, COMMENT_RECORDS, VIDEO_RECORDS
from channelhouse.loading.sql import COMMENT_VALUE_COLUMNS, latest
from channelhouse.plans.sql import HARVEST_CTE
from channelhouse.reports.sql import MEAN_DURATION_EXPR

STREAM_VIDEO_EXTRACTION_SQL = f"""
WITH {CALLS}, {VIDEO_RECORDS}
SELECT * EXCLUDE (reject_reason) FROM video_records WHERE reject_reason IS NULL
"""

STREAM_COMMENT_EXTRACTION_SQL = f"""
WITH {CALLS}, {VIDEO_RECORDS}, {COMMENT_RECORDS}
SELECT c.* EXCLUDE (reject_reason), video_name
FROM comment_records c JOIN video_records v ON v.batch_id = c.batch_id AND v.video_id = c.video_id
WHERE c.reject_reason IS NULL AND v.reject_reason IS NULL
"""

STREAM_COMMENT_LOAD_SQL = f"""
SELECT comment_id, {COMMENT_VALUE_COLUMNS}, batch_id
FROM lake_comments ANTI JOIN wh_comments USING (comment_id) SEMI JOIN wh_videos USING (video_id)
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY batch_id, record_id) = 1
"""

STREAM_CHANNEL_TOTALS_SQL = f"""
SELECT channel_id, count(*) AS video_count, {total("view_count")} AS total_views,
       max(like_count) AS max_likes, {MEAN_DURATION_EXPR} AS avg_duration_secs
FROM {latest("lake_videos", "video_id")} WHERE channel_id IS NOT NULL GROUP BY channel_id
"""

STREAM_DAILY_CHANNEL_COMMENTS_SQL = f"""
WITH {CHANNEL_COMMENTS}
SELECT channel_id, comment_published_date::DATE AS comment_day, count(*) AS comment_total,
       count(DISTINCT nullif(comment_author, '')) AS commenters
FROM channel_comments WHERE comment_published_date IS NOT NULL GROUP BY ALL
"""

STREAM_CALL_HEALTH_SQL = f"""
WITH {CALLS}
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS call_count,
       count(*) FILTER (status NOT IN ('ok', 'empty')) AS failed_calls,
       count(*) FILTER (status = 'empty') AS empty_calls,
       count(*) FILTER (error_reason = 'quotaExceeded') AS quota_errors,
       failed_calls / call_count AS failure_rate
FROM calls GROUP BY endpoint, hour_start
"""

STREAM_DISCUSSION_BURSTS_SQL = """
WITH pauses AS (
    SELECT video_id, comment_published_date AS posted,
           epoch_us(posted) - lag(epoch_us(posted)) OVER (PARTITION BY video_id ORDER BY posted)
               AS pause
    FROM wh_comments WHERE video_id IS NOT NULL AND comment_published_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY video_id ORDER BY posted) AS burst
    FROM pauses
)
SELECT video_id, min(posted) AS burst_start, max(posted) AS burst_end, count(*) AS comment_total
FROM numbered GROUP BY video_id, burst
"""

STREAM_HARVEST_TO_WAREHOUSE_SQL = f"""
{HARVEST_CTE},
sound AS (
    SELECT * REPLACE (if(playlist_id = 'No Playlist Found', playlist_id || ':' || channel_id,
                         playlist_id) AS playlist_id)
    FROM asked WHERE reason IS NULL
),
videos AS (FROM listed_videos WHERE reason IS NULL)
SELECT entity, id, parent_id, name, batch_id FROM (
    SELECT 'channel' AS entity, channel_id AS id, NULL AS parent_id, channel_name AS name, batch_id,
           channel_id AS turn, 0 AS pos
    FROM sound
    UNION ALL
    SELECT 'playlist', playlist_id, channel_id, playlist_name, batch_id, channel_id, 0 FROM sound
    UNION ALL
    SELECT 'video', video_id, playlist_id, video_name, batch_id, channel_id, 0
    FROM videos JOIN sound USING (batch_id, channel_id)
    UNION ALL
    SELECT 'comment', comment_id, video_id, comment_text, batch_id, video_id, pos
    FROM (FROM comment_records WHERE reject_reason IS NULL)
    SEMI JOIN (FROM listed_comments WHERE reason IS NULL) USING (batch_id, video_id)
    SEMI JOIN videos USING (video_id)
)
QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY batch_id, turn, pos) = 1
"""

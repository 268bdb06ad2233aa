"""DuckDB reference queries for the standard reports, used in tests to verify the Spark results."""

CHANNEL_VIDEOS_CTE = """
channel_videos AS (
    SELECT v.*, c.channel_id, c.channel_name
    FROM wh_videos v
    JOIN wh_playlists p ON p.playlist_id = v.playlist_id
    JOIN wh_channels c ON c.channel_id = p.channel_id
)"""

MEAN_DURATION_EXPR = """
    CAST(CAST(sign(sum(duration_secs)) * ((abs(sum(duration_secs)) * 20000 + count(duration_secs))
              // nullif(2 * count(duration_secs), 0)) AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(24, 4))
"""

VIDEOS_WITH_CHANNELS_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT video_name, channel_name FROM channel_videos
"""

VIDEO_COUNT_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, count(*) AS video_count FROM channel_videos GROUP BY ALL
"""

TOP_VIEWED_VIDEOS_SQL = """
SELECT video_name, view_count FROM wh_videos ORDER BY view_count DESC NULLS LAST, video_id LIMIT 10
"""

COMMENTS_PER_VIDEO_SQL = """
SELECT video_name, comment_count FROM wh_videos ORDER BY comment_count DESC NULLS LAST, video_id
"""

MOST_LIKED_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, video_name, like_count
FROM channel_videos
WHERE channel_name IS NOT NULL
QUALIFY like_count = max(like_count) OVER (PARTITION BY channel_name)
ORDER BY like_count DESC, video_id
"""

LIKES_DISLIKES_PER_VIDEO_SQL = """
SELECT video_name, like_count, dislike_count
FROM wh_videos ORDER BY like_count DESC NULLS LAST, video_id
"""

VIEWS_PER_CHANNEL_SQL = "SELECT channel_name, channel_views FROM wh_channels"

PUBLISHED_IN_YEAR_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, video_name FROM channel_videos WHERE year(published_date) = 2022
"""

AVG_DURATION_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, {MEAN_DURATION_EXPR} AS avg_duration_secs FROM channel_videos GROUP BY channel_name
"""

MOST_COMMENTED_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, video_name, comment_count
FROM channel_videos
WHERE channel_name IS NOT NULL
QUALIFY comment_count = max(comment_count) OVER (PARTITION BY channel_name)
"""

CHANNELS_RANKED_BY_VIDEOS_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_name, count(*) AS video_count, rank() OVER (ORDER BY count(*) DESC) AS video_rank
FROM channel_videos
GROUP BY channel_name
ORDER BY video_count DESC, channel_name NULLS LAST
"""

TOP_VIEWED_VIDEOS_WITH_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT CAST(row_number() OVER (ORDER BY v.view_count DESC NULLS LAST, v.video_id) AS INT) AS place,
       v.video_id, v.video_name, v.view_count, c.channel_name
FROM wh_videos v LEFT JOIN channel_videos c ON c.video_id = v.video_id
ORDER BY place LIMIT 10
"""

CHANNELS_PUBLISHED_IN_YEAR_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT DISTINCT channel_name FROM channel_videos WHERE year(published_date) = 2022
"""

REPORTS_PER_FOLDED_NAME_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT min(v.channel_name) AS channel_name, count(DISTINCT channel_id) AS channel_count,
       count(*) AS video_count, max(like_count) AS max_likes, max(comment_count) AS max_comments,
       {MEAN_DURATION_EXPR} AS avg_duration_secs
FROM channel_videos v
GROUP BY lower(strip_accents(v.channel_name))
"""

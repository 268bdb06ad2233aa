"""DuckDB SQL reference queries for the exact analyses, used by tests to verify Spark results."""

from channelhouse.loading.sql import latest
from channelhouse.reports.sql import CHANNEL_VIDEOS_CTE

CHANNEL_COMMENTS = f"""
{CHANNEL_VIDEOS_CTE},
channel_comments AS (
    SELECT c.*, v.channel_id FROM wh_comments c JOIN channel_videos v ON v.video_id = c.video_id
)"""

VIDEO_TAGS = f"""
video_tags AS (
    SELECT DISTINCT video_id, channel_id, view_count, like_count, lower(trim(raw, ' ')) AS tag
    FROM (SELECT *, unnest(tags) AS raw FROM {latest("lake_videos", "video_id")})
    WHERE tag <> ''
)"""

_AUDIENCE_OVERLAP_CTES = f"""
{CHANNEL_COMMENTS},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, comment_author
          FROM channel_comments WHERE comment_author <> '')
),
shared AS (
    SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_authors,
           a.size AS audience_a, b.size AS audience_b,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audiences a
    JOIN audiences b ON a.comment_author = b.comment_author AND a.channel_id < b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.size, b.size
    HAVING count(*) >= 3 AND 10 * count(*) >= a.size + b.size - count(*)
)"""


def total(column: str) -> str:
    """Return SQL that sums a column as a BIGINT, treating nulls as 0."""
    return f"CAST(coalesce(sum({column}), 0) AS BIGINT)"


CHANNEL_SCORECARD_SQL = f"""
WITH {CHANNEL_COMMENTS}
SELECT c.channel_id, c.channel_name, subscription_count, channel_views,
       count(video_id) AS video_count, {total("view_count")} AS video_views,
       {total("like_count")} AS likes, {total("comment_count")} AS stated_comments,
       coalesce(max(stored), 0) AS stored_comments, coalesce(max(authors), 0) AS commenters,
       max(published_date) AS last_published,
       (likes::DOUBLE + stated_comments) / nullif(video_views, 0) AS engagement_rate,
       video_views / nullif(channel_views, 0) AS view_coverage
FROM wh_channels c
LEFT JOIN channel_videos USING (channel_id)
LEFT JOIN (
    SELECT channel_id, count(*) AS stored, count(DISTINCT nullif(comment_author, '')) AS authors
    FROM channel_comments GROUP BY channel_id
) USING (channel_id)
GROUP BY c.channel_id, c.channel_name, subscription_count, channel_views
"""

TOP_VIDEOS_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT channel_id,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id) AS INT)
           AS place,
       video_id, video_name, view_count,
       view_count / nullif(sum(view_count) OVER (PARTITION BY channel_id), 0) AS view_share
FROM channel_videos WHERE view_count IS NOT NULL QUALIFY place <= 3
"""

PUBLISHING_ROLLUP_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT CASE WHEN channel_id IS NULL THEN 'all' WHEN publish_year IS NULL THEN 'channel'
            WHEN publish_month IS NULL THEN 'year' ELSE 'month' END AS grain,
       channel_id, publish_year, publish_month, count(*) AS video_count,
       {total("view_count")} AS total_views, {total("duration_secs")} AS total_duration_secs
FROM (SELECT *, year(published_date)::INT AS publish_year,
             month(published_date)::INT AS publish_month
      FROM channel_videos WHERE published_date IS NOT NULL)
GROUP BY ROLLUP (channel_id, publish_year, publish_month) HAVING count(*) > 0
"""

UPLOAD_CADENCE_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE},
uploads AS (
    SELECT channel_id, date_trunc('week', published_date)::DATE AS week,
           (epoch_us(published_date) - lag(epoch_us(published_date))
               OVER (PARTITION BY channel_id ORDER BY published_date)) / 1e6 AS gap
    FROM channel_videos WHERE published_date IS NOT NULL
),
streaks AS (
    SELECT channel_id, count(DISTINCT week)::INT AS weeks
    FROM (SELECT *, week - 7 * dense_rank() OVER (PARTITION BY channel_id ORDER BY week)::INT AS run
          FROM uploads)
    GROUP BY channel_id, run
)
SELECT channel_id, count(*) AS video_count, median(gap) AS median_gap_secs,
       max(gap) AS longest_gap_secs,
       (SELECT max(weeks) FROM streaks s WHERE s.channel_id = u.channel_id) AS longest_streak_weeks
FROM uploads u GROUP BY channel_id
"""

CHANNEL_KEYWORDS_SQL = rf"""
WITH {CHANNEL_VIDEOS_CTE},
uses AS (
    SELECT channel_id, word, count(*) AS occurrences
    FROM (SELECT channel_id,
                 unnest(regexp_extract_all(lower(video_name), '[\p{{L}}\p{{Nd}}]+')) AS word
          FROM channel_videos)
    GROUP BY ALL
),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS channel_count,
           occurrences * ln((SELECT count(DISTINCT channel_id) FROM uses) / channel_count) AS score
    FROM uses
)
SELECT channel_id,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY round(score, 9) DESC, word) AS INT)
           AS place,
       word, occurrences, channel_count, score
FROM scored QUALIFY place <= 5
"""

DURATION_BAND_ENGAGEMENT_SQL = """
SELECT CASE WHEN duration_secs BETWEEN 1 AND 59 THEN 'under_1m'
            WHEN duration_secs BETWEEN 60 AND 239 THEN 'under_4m'
            WHEN duration_secs BETWEEN 240 AND 1199 THEN 'under_20m'
            WHEN duration_secs BETWEEN 1200 AND 3599 THEN 'under_1h'
            WHEN duration_secs >= 3600 THEN 'long' ELSE 'unknown' END AS duration_band,
       caption_status, count(*) AS video_count, median(view_count::DOUBLE) AS median_views,
       sum(like_count) FILTER (view_count IS NOT NULL)
           / nullif(sum(view_count) FILTER (like_count IS NOT NULL), 0) AS like_rate
FROM wh_videos GROUP BY ALL
"""

PUBLISH_SLOT_PERFORMANCE_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT isodow(published_date)::INT AS iso_weekday, hour(published_date)::INT AS publish_hour,
       count(*) AS video_count, exp(avg(lift)) AS view_factor
FROM (SELECT published_date, ln(1 + view_count::DOUBLE) AS log_views,
             log_views - avg(log_views) OVER (PARTITION BY channel_id) AS lift
      FROM channel_videos WHERE published_date IS NOT NULL AND view_count >= 0)
GROUP BY ALL
"""

BREAKOUT_VIDEOS_SQL = f"""
WITH {CHANNEL_VIDEOS_CTE}
SELECT video_id, channel_id, video_name, view_count,
       median(view_count::DOUBLE) OVER channel AS median_views,
       view_count / nullif(median_views, 0) AS view_multiple
FROM channel_videos
WINDOW channel AS (PARTITION BY channel_id)
QUALIFY count(view_count) OVER channel >= 5 AND median_views > 0 AND view_count >= 10 * median_views
"""

WEEKLY_SUBSCRIBERS_SQL = """
WITH records AS (
    SELECT *, date_trunc('week', harvested_at) AS week
    FROM lake_channels WHERE subscription_count IS NOT NULL
),
weeks AS (
    SELECT channel_id,
           unnest(generate_series(min(week), (SELECT max(week) FROM records), INTERVAL 7 DAY))
               AS week
    FROM records GROUP BY channel_id
),
filled AS (
    SELECT w.channel_id, w.week::DATE AS week_start, subscription_count, r.week = w.week AS observed
    FROM weeks w JOIN records r ON r.channel_id = w.channel_id AND r.week <= w.week
    QUALIFY row_number()
        OVER (PARTITION BY w.channel_id, w.week ORDER BY harvested_at DESC, record_id DESC) = 1
)
SELECT *, subscription_count - lag(subscription_count)
              OVER (PARTITION BY channel_id ORDER BY week_start) AS weekly_change
FROM filled
"""

_VIDEO_SNAPSHOTS_SUBQUERY = """(SELECT *, date_trunc('week', harvested_at)::DATE AS week_start
                     FROM lake_videos WHERE view_count IS NOT NULL)"""

VIDEO_VIEW_GROWTH_SQL = f"""
SELECT *, view_gain / ((epoch_us(harvested_at) - epoch_us(previous_at)) / 86400e6) AS views_per_day
FROM (
    SELECT video_id, harvested_at, lag(harvested_at) OVER in_time AS previous_at,
           view_count - lag(view_count) OVER in_time AS view_gain,
           like_count - lag(like_count) OVER in_time AS like_gain
    FROM {latest(_VIDEO_SNAPSHOTS_SUBQUERY, "video_id, harvested_at")}
    WINDOW in_time AS (PARTITION BY video_id ORDER BY harvested_at)
)
WHERE previous_at IS NOT NULL
"""

TRENDING_VIDEOS_SQL = f"""
WITH steps AS (
    SELECT week_start, video_id, lag(view_count) OVER in_time AS previous_views, view_count,
           (week_start - lag(week_start) OVER in_time) / 7 AS weeks
    FROM {latest(_VIDEO_SNAPSHOTS_SUBQUERY, "video_id, week_start")}
    WINDOW in_time AS (PARTITION BY video_id ORDER BY week_start)
),
risen AS (
    SELECT *, (view_count - previous_views) / (previous_views * weeks) AS weekly_growth
    FROM steps WHERE previous_views >= 100 AND view_count > previous_views
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY weekly_growth DESC, video_id)::INT
           AS place,
       video_id, previous_views, view_count, weekly_growth
FROM risen QUALIFY place <= 10
"""

CATALOG_CHANGES_SQL = """
WITH lists AS (
    SELECT DISTINCT channel_id, batch_id, video_id FROM lake_videos WHERE channel_id IS NOT NULL
),
steps AS (
    SELECT channel_id, batch_id,
           lag(batch_id) OVER (PARTITION BY channel_id ORDER BY batch_id) AS previous_batch_id
    FROM lists GROUP BY channel_id, batch_id QUALIFY previous_batch_id IS NOT NULL
)
SELECT s.channel_id, s.batch_id, video_id, previous_batch_id,
       if(max(l.batch_id) = s.batch_id, 'added', 'dropped') AS change_kind
FROM steps s
JOIN lists l ON l.channel_id = s.channel_id AND l.batch_id IN (s.batch_id, previous_batch_id)
GROUP BY s.channel_id, s.batch_id, video_id, previous_batch_id HAVING count(*) = 1
"""

TAG_PERFORMANCE_SQL = f"""
WITH {VIDEO_TAGS}
SELECT tag, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       {total("view_count")} AS total_views, {total("like_count")} AS total_likes,
       total_likes / nullif(total_views, 0) AS like_rate
FROM video_tags GROUP BY tag
"""

TAG_PAIRS_SQL = f"""
WITH {VIDEO_TAGS},
counted AS (SELECT video_id, tag, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_videos,
       a.videos AS videos_a, b.videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM video_tags) / (a.videos * b.videos) AS lift
FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos HAVING count(*) >= 3
"""

COMMENT_COVERAGE_SQL = """
SELECT video_id, video_name, comment_count, count(comment_id) AS stored_comments,
       comment_count - stored_comments AS missing_comments,
       stored_comments / nullif(comment_count, 0) AS coverage
FROM wh_videos LEFT JOIN wh_comments USING (video_id)
GROUP BY video_id, video_name, comment_count
"""

COMMENT_DELAY_PER_VIDEO_SQL = """
SELECT video_id, count(*) AS comment_total, min(delay) AS first_delay_secs,
       median(delay) AS median_delay_secs,
       count(*) FILTER (delay >= 0 AND delay < 86400) AS first_day_comments
FROM (SELECT video_id, (epoch_us(comment_published_date) - epoch_us(published_date)) / 1e6 AS delay
      FROM wh_comments JOIN wh_videos USING (video_id))
WHERE delay IS NOT NULL GROUP BY video_id
"""

PEAK_COMMENT_HOUR_SQL = """
SELECT * FROM (
    SELECT video_id, comment_published_date AS peak_start,
           count(*) OVER (PARTITION BY video_id ORDER BY epoch_us(comment_published_date)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS peak_comments,
           count(*) OVER (PARTITION BY video_id) AS comment_total
    FROM wh_comments WHERE video_id IS NOT NULL AND comment_published_date IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY peak_comments DESC, peak_start) = 1
"""

PASTED_COMMENT_CAMPAIGNS_SQL = rf"""
WITH {CHANNEL_COMMENTS}
SELECT trim(regexp_replace(lower(comment_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS message,
       count(*) AS comment_total, count(DISTINCT video_id) AS video_count,
       count(DISTINCT channel_id) AS channel_count,
       count(DISTINCT nullif(comment_author, '')) AS author_count,
       min(comment_published_date) AS first_posted, max(comment_published_date) AS last_posted
FROM channel_comments
GROUP BY message HAVING length(message) >= 20 AND channel_count >= 3
"""

TOP_COMMENTERS_PER_CHANNEL_SQL = f"""
WITH {CHANNEL_COMMENTS}
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, comment_author)::INT
           AS place,
       comment_author, count(*) AS comment_total, count(DISTINCT video_id) AS video_count,
       max(comment_published_date) AS last_commented
FROM channel_comments WHERE comment_author <> ''
GROUP BY channel_id, comment_author QUALIFY place <= 5
"""

COMMENTER_RETENTION_SQL = """
WITH activity AS (
    SELECT comment_author, date_trunc('month', comment_published_date)::DATE AS active_month,
           min(active_month) OVER (PARTITION BY comment_author) AS cohort_month
    FROM wh_comments WHERE comment_author <> '' AND comment_published_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT comment_author) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_later,
       count(DISTINCT comment_author) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
"""

AUDIENCE_OVERLAP_SQL = f"WITH {_AUDIENCE_OVERLAP_CTES} SELECT * FROM shared"

AUDIENCE_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_AUDIENCE_OVERLAP_CTES},
links AS (
    SELECT unnest([channel_a, channel_b]) AS here, unnest([channel_b, channel_a]) AS there
    FROM shared
),
reached(origin, channel_id) AS (
    SELECT channel_id, channel_id FROM wh_channels
    UNION
    SELECT origin, there FROM reached JOIN links ON here = channel_id WHERE origin < there
)
SELECT channel_id, min(origin) AS community_id,
       count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reached GROUP BY channel_id
"""

CHANNEL_INFLUENCE_SQL = f"""
WITH RECURSIVE {CHANNEL_COMMENTS},
moves AS (
    SELECT lag(channel_id) OVER (PARTITION BY comment_author
                                 ORDER BY comment_published_date, comment_id) AS source,
           channel_id AS target
    FROM channel_comments WHERE comment_author <> '' AND comment_published_date IS NOT NULL
),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS part
    FROM moves WHERE source <> target GROUP BY source, target
),
ranks(step, channel_id, influence) AS (
    SELECT 0, channel_id, 1 / count(*) OVER () FROM wh_channels
    UNION ALL
    SELECT step + 1, channel_id,
           (0.15 + 0.85 * sum(if(channel_id IN (SELECT source FROM edges), 0, influence)) OVER ())
               / count(*) OVER () + 0.85 * coalesce(inflow, 0)
    FROM ranks LEFT JOIN (
        SELECT target, sum(influence * part) AS inflow
        FROM ranks JOIN edges ON source = channel_id GROUP BY target
    ) ON target = channel_id
    WHERE step < 20
)
SELECT channel_id, influence FROM ranks WHERE step = 20
"""

APPROX_HEAVY_COMMENTERS_SQL = """
SELECT comment_author, count(*) AS comment_total, sum(count(*)) OVER ()::BIGINT AS all_comments
FROM wh_comments WHERE comment_author <> ''
GROUP BY comment_author QUALIFY 500 * comment_total >= all_comments
"""

SUSPICIOUS_ENGAGEMENT_SQL = rf"""
WITH steps AS (
    SELECT video_id, (lag(view_count) OVER in_time)::DOUBLE AS old_views,
           (lag(like_count) OVER in_time)::DOUBLE AS old_likes,
           view_count - old_views AS views, like_count - old_likes AS likes,
           CASE WHEN like_count > 0 AND old_likes > 0 AND old_views > 0
                THEN sqrt(old_likes) END AS root,
           views * (root - 1) ** 2 / old_views AS fewest,
           views * (root + 1) ** 2 / old_views AS most
    FROM {latest(_VIDEO_SNAPSHOTS_SUBQUERY, "video_id, harvested_at")}
    WINDOW in_time AS (PARTITION BY video_id ORDER BY harvested_at)
    QUALIFY row_number() OVER in_time > 1
),
counters AS (
    SELECT video_id, greatest(0, max(-views / old_views) FILTER (old_views >= 500)) AS view_loss,
           max(fewest / greatest(likes, 1)) FILTER (views >= 500 AND fewest >= 20) AS view_lead,
           max(likes / greatest(most, 1)) FILTER (likes >= 20 AND most >= 0) AS like_lead
    FROM steps GROUP BY video_id
),
messages AS (
    SELECT video_id, trim(regexp_replace(lower(comment_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS text,
           length(text) >= 20 AND count(DISTINCT video_id) OVER (PARTITION BY text) >= 3 AS pasted,
           CASE WHEN comment_author <> ''
                THEN count(*) OVER (PARTITION BY video_id, comment_author) END AS by_author
    FROM {latest("lake_comments", "comment_id")} WHERE comment_id IS NOT NULL
),
shares AS (
    SELECT video_id, count(*) FILTER (pasted) / count(*) AS pasted_share,
           max(by_author) / count(*) AS top_author_share
    FROM messages GROUP BY video_id HAVING count(*) >= 5
),
measures AS (
    SELECT video_id, channel_id,
           CASE WHEN view_count >= 500 THEN greatest(like_count, comment_count) / view_count
           END AS reactions_per_view,
           view_loss, view_lead, like_lead, pasted_share, top_author_share,
           concat_ws(',', if(view_loss >= 0.05, 'views_removed', NULL),
                     if(view_lead >= 2, 'views_without_likes', NULL),
                     if(like_lead >= 2, 'likes_without_views', NULL),
                     if(reactions_per_view > 1, 'more_reactions_than_views', NULL),
                     if(pasted_share >= 0.5, 'pasted_comments', NULL),
                     if(top_author_share >= 0.5, 'dominant_author', NULL)) AS signals
    FROM {latest("lake_videos", "video_id")}
    LEFT JOIN counters USING (video_id) LEFT JOIN shares USING (video_id)
)
SELECT video_id, channel_id, len(string_split(signals, ','))::INT AS signal_count, signals,
       * EXCLUDE (video_id, channel_id, signals)
FROM measures WHERE signals <> ''
"""

HARVEST_PRIORITIES_SQL = """
WITH rates AS (
    SELECT channel_id,
           (epoch_us(max(harvested_at)) - epoch_us(min(harvested_at))) / 86400e6 AS span,
           list(channel_views::DOUBLE ORDER BY harvested_at, record_id) AS views
    FROM lake_channels WHERE channel_views IS NOT NULL GROUP BY channel_id HAVING span >= 1
),
sizes AS (
    SELECT channel_id, count(*) AS videos FROM lake_videos GROUP BY channel_id, batch_id
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY channel_id)
),
needs AS (
    SELECT channel_id, last_harvested,
           greatest(views[-1] - views[1], 0) / span
               * ((epoch_us(max(last_harvested) OVER ()) - epoch_us(last_harvested)) / 86400e6)
               AS unseen_views,
           3 + 2 * least(coalesce(videos, 0), 50) AS api_calls
    FROM (SELECT channel_id, max(harvested_at) AS last_harvested FROM lake_channels GROUP BY ALL)
    LEFT JOIN rates USING (channel_id) LEFT JOIN sizes USING (channel_id)
)
SELECT row_number() OVER queue AS place, *, (sum(api_calls) OVER queue)::BIGINT AS calls_so_far
FROM needs
WINDOW queue AS (ORDER BY unseen_views / api_calls DESC NULLS FIRST, last_harvested, channel_id)
"""

"""DuckDB SQL reference implementations of the extraction steps, used to test the Spark results."""


def _json_text_sql(path: str) -> str:
    return f"json_extract_string(item, '$.{path}')"


def _parse_counter_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
                    THEN TRY_CAST({text} AS BIGINT) END"""


def _counter_or_zero_sql(text: str) -> str:
    return f"CASE WHEN status = 'ok' AND {text} IS NULL THEN 0 ELSE {_parse_counter_sql(text)} END"


def _parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\dZ"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
                    THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"""


def _parse_duration_sql(text: str) -> str:
    units = {"W": 604800, "D": 86400, "H": 3600, "M": 60, r"([.,]\d+)?S": 1}
    seconds = " + ".join(
        rf"TRY_CAST('0' || regexp_extract({text}, '(\d+){unit}', 1) AS BIGINT)::HUGEINT * {multiplier}"
        for unit, multiplier in units.items()
    )
    pattern = r"P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+([.,]\d+)?S)?)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT IN ('P', 'PT')
                    THEN TRY_CAST({seconds} AS BIGINT) END"""


def _absent_check_sql(path: str) -> str:
    return f"WHEN {_json_text_sql(path)} IS NULL THEN 'item: {path} is absent'"


def _malformed_check_sql(path: str, column: str) -> str:
    return f"WHEN {_json_text_sql(path)} IS NOT NULL AND {column} IS NULL THEN 'item: {path} is malformed'"


def _reject_reason_sql(endpoint: str, *checks: str) -> str:
    return f"""'{endpoint} ' || CASE WHEN status = 'empty' THEN NULL
        WHEN status IS DISTINCT FROM 'ok' THEN 'call: ' || coalesce(status, 'missing')
        {" ".join(checks)} END"""


_COMMENT_SNIPPET_PATH = "snippet.topLevelComment.snippet"

_CHANNEL_REJECT_REASON = _reject_reason_sql(
    "channels",
    _absent_check_sql("snippet.title"),
    _malformed_check_sql("statistics.subscriberCount", "subscription_count"),
    _malformed_check_sql("statistics.viewCount", "channel_views"),
    _absent_check_sql("snippet.description"),
)
_PLAYLIST_REJECT_REASON = _reject_reason_sql(
    "playlists", _absent_check_sql("id"), _absent_check_sql("snippet.title")
)
_VIDEO_REJECT_REASON = _reject_reason_sql(
    "videos",
    _absent_check_sql("snippet.title"),
    _absent_check_sql("snippet.localized.description"),
    _absent_check_sql("snippet.publishedAt"),
    _malformed_check_sql("snippet.publishedAt", "published_date"),
    _malformed_check_sql("statistics.viewCount", "view_count"),
    _malformed_check_sql("statistics.likeCount", "like_count"),
    _malformed_check_sql("statistics.dislikeCount", "dislike_count"),
    _malformed_check_sql("statistics.favoriteCount", "favorite_count"),
    _malformed_check_sql("statistics.commentCount", "comment_count"),
    _absent_check_sql("contentDetails.duration"),
    _malformed_check_sql("contentDetails.duration", "duration_secs"),
    _absent_check_sql("snippet.thumbnails.default.url"),
    _absent_check_sql("contentDetails.caption"),
)
_COMMENT_REJECT_REASON = _reject_reason_sql(
    "commentThreads",
    _absent_check_sql("id"),
    _absent_check_sql(f"{_COMMENT_SNIPPET_PATH}.textDisplay"),
    _absent_check_sql(f"{_COMMENT_SNIPPET_PATH}.authorDisplayName"),
    _absent_check_sql(f"{_COMMENT_SNIPPET_PATH}.publishedAt"),
    _malformed_check_sql(
        f"{_COMMENT_SNIPPET_PATH}.publishedAt", "comment_published_date"
    ),
)

CALLS = """
bodies AS (
    SELECT batch_id, endpoint, request_key, page_no, fetched_at, body, count(*) AS copies,
           CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM responses GROUP BY ALL
),
calls AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN json_type(document) <> 'OBJECT' THEN 'corrupt'
                WHEN json_type(document, '$.error') <> 'NULL' THEN 'error'
                WHEN json_array_length(document, '$.items') > 0 THEN 'ok'
                ELSE 'empty' END AS status,
           CASE WHEN status = 'ok' THEN json_extract(document, '$.items[*]') END AS items,
           items[1] AS item,
           CASE WHEN status IN ('ok', 'empty')
                THEN json_extract_string(document, '$.nextPageToken') END AS next_page_token,
           CASE WHEN status = 'error'
                THEN json_extract_string(document, '$.error.errors[0].reason') END AS error_reason
    FROM bodies
),
all_items AS (
    SELECT batch_id, endpoint, request_key, page_no, status,
           CAST(generate_subscripts(items, 1) - 1 AS INT) AS pos, unnest(items) AS item
    FROM calls
)"""

CHANNEL_RECORDS = f"""
requests AS (SELECT DISTINCT batch_id, channel_id FROM channel_requests),
playlist_records AS (
    SELECT r.batch_id, r.channel_id,
           if(status = 'empty', 'No Playlist Found', {_json_text_sql("id")}) AS playlist_id,
           if(status = 'empty', '', {_json_text_sql("snippet.title")}) AS playlist_name,
           {_PLAYLIST_REJECT_REASON} AS reject_reason
    FROM requests r LEFT JOIN calls c
      ON c.batch_id = r.batch_id AND request_key = channel_id
     AND endpoint = 'playlists' AND page_no = 0
),
channel_records AS (
    SELECT r.batch_id, r.channel_id,
           if(status = 'empty', '', {_json_text_sql("snippet.title")}) AS channel_name,
           if(status = 'empty', 0, {_parse_counter_sql(_json_text_sql("statistics.subscriberCount"))})
               AS subscription_count,
           if(status = 'empty', 0, {_parse_counter_sql(_json_text_sql("statistics.viewCount"))}) AS channel_views,
           if(status = 'empty', '', {_json_text_sql("snippet.description")}) AS channel_description,
           if(status = 'empty', '', {_json_text_sql("status.privacyStatus")}) AS channel_status,
           playlist_id, coalesce({_CHANNEL_REJECT_REASON}, r.reject_reason) AS reject_reason
    FROM playlist_records r LEFT JOIN calls c
      ON c.batch_id = r.batch_id AND request_key = channel_id
     AND endpoint = 'channels' AND page_no = 0
)"""

SEARCHES = """
search_calls AS (
    SELECT batch_id, request_key AS channel_id, page_no, status, next_page_token,
           list_filter(json_extract_string(document, '$.items[*].id.videoId'),
                       lambda id: id IS NOT NULL) AS ids
    FROM calls WHERE endpoint = 'search'
),
walk(batch_id, channel_id, search_pages, ids, stop_reason, status) AS (
    SELECT DISTINCT batch_id, channel_id, 0, []::VARCHAR[], NULL::VARCHAR, NULL::VARCHAR
    FROM channel_requests
    UNION ALL
    SELECT w.batch_id, w.channel_id, w.search_pages + 1, w.ids || coalesce(c.ids, []),
           CASE WHEN coalesce(c.status, 'missing') NOT IN ('ok', 'empty') THEN 'failed'
                WHEN len(w.ids) + len(c.ids) >= 50 THEN 'cap'
                WHEN coalesce(c.next_page_token, '') = '' THEN 'last_page' END,
           coalesce(c.status, 'missing')
    FROM walk w LEFT JOIN search_calls c
      ON c.batch_id = w.batch_id AND c.channel_id = w.channel_id AND c.page_no = w.search_pages
    WHERE w.stop_reason IS NULL
),
searches AS (
    SELECT *, if(stop_reason = 'failed', [], ids[1:50]) AS video_ids
    FROM walk WHERE stop_reason IS NOT NULL
),
listings AS (
    SELECT batch_id, channel_id, CAST(generate_subscripts(video_ids, 1) - 1 AS INT) AS pos,
           unnest(video_ids) AS video_id
    FROM searches
)"""

VIDEO_RECORDS = f"""
video_records AS (
    SELECT batch_id, request_key AS video_id,
           {_json_text_sql("snippet.title")} AS video_name,
           {_json_text_sql("snippet.localized.description")} AS video_description,
           {_parse_timestamp_sql(_json_text_sql("snippet.publishedAt"))} AS published_date,
           {_counter_or_zero_sql(_json_text_sql("statistics.viewCount"))} AS view_count,
           {_counter_or_zero_sql(_json_text_sql("statistics.likeCount"))} AS like_count,
           {_counter_or_zero_sql(_json_text_sql("statistics.dislikeCount"))} AS dislike_count,
           {_parse_counter_sql(_json_text_sql("statistics.favoriteCount"))} AS favorite_count,
           {_parse_counter_sql(_json_text_sql("statistics.commentCount"))} AS comment_count,
           {_parse_duration_sql(_json_text_sql("contentDetails.duration"))} AS duration_secs,
           {_json_text_sql("snippet.thumbnails.default.url")} AS thumbnail,
           {_json_text_sql("contentDetails.caption")} AS caption_status,
           CASE WHEN status = 'ok' THEN coalesce({_json_text_sql("snippet.tags[*]")}, []) END AS tags,
           {_VIDEO_REJECT_REASON} AS reject_reason
    FROM calls WHERE endpoint = 'videos' AND page_no = 0 AND status <> 'empty'
)"""

COMMENT_RECORDS = f"""
comment_records AS (
    SELECT batch_id, request_key AS video_id, pos, {_json_text_sql("id")} AS comment_id,
           {_json_text_sql(f"{_COMMENT_SNIPPET_PATH}.textDisplay")} AS comment_text,
           {_json_text_sql(f"{_COMMENT_SNIPPET_PATH}.authorDisplayName")} AS comment_author,
           {_parse_timestamp_sql(_json_text_sql(f"{_COMMENT_SNIPPET_PATH}.publishedAt"))} AS comment_published_date,
           {_COMMENT_REJECT_REASON} AS reject_reason
    FROM (SELECT * FROM all_items
          UNION ALL
          SELECT batch_id, endpoint, request_key, page_no, status, 0, NULL
          FROM calls WHERE status NOT IN ('ok', 'empty'))
    WHERE endpoint = 'commentThreads' AND page_no = 0 AND pos < 10
)"""

_COLUMNS_WITH_REJECT_STATUS = (
    "* EXCLUDE (reject_reason), reject_reason IS NOT NULL AS rejected, reject_reason"
)

READ_RESPONSES_SQL = f"""
WITH {CALLS}
SELECT batch_id, endpoint, request_key, page_no, copies, status,
       CAST(if(status = 'empty', 0, len(items)) AS INT) AS item_count, next_page_token, error_reason
FROM calls
"""

EXTRACT_CHANNELS_SQL = f"""
WITH {CALLS}, {CHANNEL_RECORDS}
SELECT {_COLUMNS_WITH_REJECT_STATUS} FROM channel_records
"""

EXTRACT_PLAYLISTS_SQL = f"""
WITH {CALLS}, {CHANNEL_RECORDS}
SELECT {_COLUMNS_WITH_REJECT_STATUS} FROM playlist_records
"""

LIST_CHANNEL_VIDEOS_SQL = f"WITH RECURSIVE {CALLS}, {SEARCHES} SELECT * FROM listings"

EXTRACT_VIDEOS_SQL = f"WITH {CALLS}, {VIDEO_RECORDS} SELECT {_COLUMNS_WITH_REJECT_STATUS} FROM video_records"

EXTRACT_COMMENTS_SQL = f"""
WITH {CALLS}, {COMMENT_RECORDS}
SELECT {_COLUMNS_WITH_REJECT_STATUS} FROM comment_records
"""

NORMALIZE_COUNTERS_SQL = f"""
WITH {CALLS},
counters(endpoint, counter_name, if_absent) AS (
    VALUES ('channels', 'subscriberCount', NULL), ('channels', 'viewCount', NULL),
           ('videos', 'viewCount', 0), ('videos', 'likeCount', 0), ('videos', 'dislikeCount', 0),
           ('videos', 'favoriteCount', NULL), ('videos', 'commentCount', NULL)
)
SELECT batch_id, endpoint, request_key, counter_name,
       json_extract_string(item, '$.statistics.' || counter_name) AS raw_text,
       if(raw_text IS NULL, if_absent, {_parse_counter_sql("raw_text")}) AS counter_value,
       raw_text IS NOT NULL AND counter_value IS NULL AS rejected
FROM calls JOIN counters USING (endpoint)
WHERE page_no = 0 AND status = 'ok'
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH {CALLS}
SELECT batch_id, endpoint, request_key, page_no, pos,
       if(endpoint = 'videos', {_json_text_sql("snippet.publishedAt")}, {_json_text_sql(f"{_COMMENT_SNIPPET_PATH}.publishedAt")})
           AS raw_text,
       {_parse_timestamp_sql("raw_text")} AS published,
       CAST(published AS VARCHAR) AS published_text, published IS NULL AS rejected
FROM all_items WHERE endpoint IN ('videos', 'commentThreads')
"""

NORMALIZE_DURATIONS_SQL = f"""
WITH {CALLS}
SELECT batch_id, request_key AS video_id, {_json_text_sql("contentDetails.duration")} AS raw_text,
       {_parse_duration_sql("raw_text")} AS duration_secs, duration_secs IS NULL AS rejected
FROM calls WHERE endpoint = 'videos' AND page_no = 0 AND status = 'ok'
"""

HARVEST_RETRY_LIST_SQL = f"""
WITH RECURSIVE {CALLS}, {SEARCHES},
needed(batch_id, endpoint, request_key, page_no) AS (
    SELECT DISTINCT * FROM (
        SELECT batch_id, unnest(['channels', 'playlists']), channel_id, 0 FROM searches
        UNION ALL
        SELECT batch_id, 'search', channel_id, CAST(unnest(range(search_pages)) AS INT)
        FROM searches
        UNION ALL
        SELECT batch_id, unnest(['videos', 'commentThreads']), video_id, 0 FROM listings
    )
)
SELECT batch_id, endpoint, request_key, page_no,
       CASE WHEN status IS NULL THEN 'missing' WHEN status = 'error' THEN 'error'
            ELSE 'unreadable' END AS cause,
       error_reason
FROM needed LEFT JOIN calls USING (batch_id, endpoint, request_key, page_no)
WHERE status IS NULL OR status NOT IN ('ok', 'empty')
"""

HARVEST_CALL_COUNTS_SQL = f"""
WITH RECURSIVE {CALLS}, {SEARCHES}
SELECT batch_id, channel_id, search_pages, CAST(len(video_ids) AS INT) AS listed_videos,
       stop_reason, 2 + search_pages + 2 * listed_videos AS api_calls
FROM searches
"""

RESPONSE_FIELD_COVERAGE_SQL = f"""
WITH RECURSIVE {CALLS},
members(batch_id, endpoint, item_key, path, value) AS (
    SELECT batch_id, endpoint, concat_ws(':', page_no, pos, request_key), []::VARCHAR[], item
    FROM all_items
    UNION ALL
    SELECT batch_id, endpoint, item_key, list_append(path, name), member
    FROM (SELECT *, unnest(json_keys(value)) AS name, unnest(json_extract(value, '$.*')) AS member
          FROM members WHERE json_type(value) = 'OBJECT')
),
totals AS (SELECT batch_id, endpoint, count(*) AS items_total FROM all_items GROUP BY ALL)
SELECT batch_id, endpoint, array_to_string(path, '.') AS field_path,
       count(DISTINCT item_key) AS items_with, items_total
FROM members JOIN totals USING (batch_id, endpoint)
WHERE len(path) > 0 AND json_type(value) NOT IN ('OBJECT', 'NULL')
GROUP BY ALL
"""

"""Generate small random tables with duplicate ids, orphaned foreign keys, ties and nulls.

All values, including the deliberately malformed response bodies, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests import support

TEXTS = [
    "Café",
    "CAFE",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Café ",
    "",
    'say "hi", {ok}: \\ 🙂',
    "Buy   followers at\tmy page NOW\n",
    "buy followers at my page now",
    "дубаву リチナ 42",
    "Ａ wide",
    "x" * 256,
]
TAGS = ["a", " A ", "b", "c", "d", "é", "É", "two words", "", None]
COUNT_VALUES = [0, 0, 1, 7, 7, 100, 150, 900, 5_000, 3_000_000_000, 2**53 + 1, -5]
DURATIONS = [0, 1, 59, 60, 239, 240, 1199, 1200, 3599, 3600, -1]
COUNT_STRINGS = ["0", "7", "007", " 12 ", "-3", "+4", "3000000000", None]
INVALID_COUNT_STRINGS = ["", "1.5", "0x1F", "7\n", "9223372036854775808"]
TIMESTAMP_STRINGS = ["2022-03-13T02:30:00Z", "2022-1-2T3:4:5Z", "2024-02-29T23:59:59Z"]
INVALID_TIMESTAMP_STRINGS = [
    "2022-02-30T00:00:00Z",
    "2022-01-01T00:00:00+05:30",
    "2022-01-01T24:00:00Z",
    None,
]
DURATION_STRINGS = ["PT45S", "P0D", "PT1,9S", "P2W3DT4H", "P1DT"]
INVALID_DURATION_STRINGS = ["P", "PT", "P1M", "PT1.5H", "P99999999999999999W", None]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>502</html>",
    '{"items": [{"id": "cut off',
    '{"items": []} trailing',
    '{"error": "down"}',
    support.make_error_body("quotaExceeded"),
    support.make_error_body("backendError"),
]
# Year boundaries, the training/scoring cutoff dates, and both DST transitions.
TIMESTAMPS = [
    datetime(2021, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 1, 30),
    datetime(2022, 11, 6, 0, 45),
    datetime(2022, 12, 25, 23, 30),
    datetime(2023, 1, 1),
    datetime(2023, 7, 1),
]
OFFSET_SECS = [
    0,
    0,
    0.000001,
    1800,
    1800.000001,
    3599.999999,
    3600,
    5400,
    86_400,
    7 * 86_400,
]
BATCH_IDS = ["007", "b1", "b2", "b3 ü/=", "b4"]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def mostly(self, common_values, rare_values):
        return self.choice(rare_values if self.random() < 0.04 else common_values)

    def time(self):
        if self.random() < 0.05:
            return None
        return self.choice(TIMESTAMPS) + timedelta(seconds=self.choice(OFFSET_SECS))

    def fetch_time(self):
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            hours=self.choice([-170, 0, 1, 21.5, 600])
        )


def _make_ids(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def _generate_channel(rng, channel_id):
    return {
        "channel_id": channel_id,
        "channel_name": rng.maybe(TEXTS[:5]),
        "subscription_count": rng.maybe(COUNT_VALUES),
        "channel_views": rng.maybe(COUNT_VALUES),
        "channel_description": rng.mostly([""], [None, "é" * 40_000]),
        "channel_status": rng.choice([None, None, "public"]),
        "playlist_id": "p0",
    }


def _generate_video(rng, video_id):
    count_columns = [
        "view_count",
        "like_count",
        "dislike_count",
        "favorite_count",
        "comment_count",
    ]
    return {
        "video_id": video_id,
        "channel_id": rng.maybe(_make_ids("ch", 30)[6:]),
        "playlist_id": rng.maybe(_make_ids("p", 13)),
        "video_name": rng.maybe(TEXTS),
        "video_description": rng.maybe(TEXTS),
        "published_date": rng.time(),
        **{name: rng.maybe(COUNT_VALUES) for name in count_columns},
        "duration_secs": rng.maybe(DURATIONS),
        "caption_status": rng.maybe(["true", "false", ""]),
        "tags": rng.maybe([rng.choices(TAGS, k=rng.randrange(6))]),
    }


def _generate_comment(rng, comment_id, video_id):
    return {
        "comment_id": comment_id,
        "video_id": video_id,
        "comment_text": rng.maybe(TEXTS),
        "comment_author": rng.maybe(
            ["", "@bot", "@bot", "@bot", "@Bot", *_make_ids("@u", 40)]
        ),
        "comment_published_date": rng.time(),
    }


def _generate_warehouse_tables(rng):
    video_ids = _make_ids("v", 70)
    return {
        "wh_channels": [
            _generate_channel(rng, channel_id) for channel_id in _make_ids("ch", 10)
        ],
        "wh_playlists": [
            {"playlist_id": playlist_id, "channel_id": rng.maybe(_make_ids("ch", 11))}
            for playlist_id in _make_ids("p", 12)
        ],
        "wh_videos": [_generate_video(rng, video_id) for video_id in video_ids],
        "wh_comments": [
            _generate_comment(
                rng, comment_id, rng.maybe([*video_ids, *["v0"] * 30, "gone"])
            )
            for comment_id in _make_ids("c", 300)
        ],
    }


def _generate_lake_tables(rng):
    channel_ids = _make_ids("ch", 30)[6:]
    video_ids = _make_ids("v", 110)[60:]
    playlist_ids = [*_make_ids("p", 60)[10:], *["No Playlist Found"] * 15]
    tables = {
        "lake_channels": [
            _generate_channel(rng, rng.choice(channel_ids)) for _ in range(50)
        ],
        "lake_playlists": [
            {
                "playlist_id": rng.choice(playlist_ids),
                "channel_id": rng.choice(channel_ids),
            }
            for _ in range(50)
        ],
        "lake_videos": [_generate_video(rng, rng.choice(video_ids)) for _ in range(90)],
        "lake_comments": [
            _generate_comment(
                rng,
                rng.mostly(_make_ids("c", 450)[290:], [None]),
                rng.choice(video_ids[:25]),
            )
            for _ in range(200)
        ],
    }
    for records in tables.values():
        for record in records:
            record.update(batch_id=rng.choice(BATCH_IDS), harvested_at=rng.fetch_time())
    return tables


def _generate_api_calls(rng, channel_ids, video_ids):
    def pick_text():
        return rng.mostly(TEXTS, [None])

    def pick_count():
        return rng.mostly(COUNT_STRINGS, INVALID_COUNT_STRINGS)

    def pick_timestamp():
        return rng.mostly(TIMESTAMP_STRINGS, INVALID_TIMESTAMP_STRINGS)

    def generate_items(item_factory, sizes=(0, 1, 1, 1, 1, 2)):
        return [
            rng.mostly([item_factory()], [item_factory(), None])
            for _ in range(rng.choice(sizes))
        ]

    def generate_video_item():
        duration = rng.mostly(DURATION_STRINGS, INVALID_DURATION_STRINGS)
        tags = rng.maybe([rng.choices(TAGS[:-1], k=2), []])
        return support.make_video_item(
            pick_text(),
            pick_timestamp(),
            duration,
            tags,
            likeCount=pick_count(),
            commentCount=pick_count(),
        )

    def generate_thread_item():
        return support.make_thread_item(
            rng.choice(_make_ids("c", 200)), pick_text(), published=pick_timestamp()
        )

    for channel_id in channel_ids:
        items = generate_items(
            lambda: support.make_channel_item(pick_text(), viewCount=pick_count())
        )
        yield support.make_api_call("channels", channel_id, *items)
        items = generate_items(
            lambda: support.make_playlist_item(
                rng.choice(_make_ids("p", 12)), pick_text()
            )
        )
        yield support.make_api_call("playlists", channel_id, *items)
        for page_no in range(rng.choice([1, 1, 4])):
            page_video_ids = rng.choices(
                [*video_ids, None], k=rng.choice([0, 1, 2, 2, 30])
            )
            token = rng.choice(
                [None, "", "next"] if page_no == 0 else [None, "next", "next"]
            )
            yield support.make_search_page(
                channel_id, page_video_ids, page_no=page_no, token=token
            )
    for video_id in video_ids:
        yield support.make_api_call(
            "videos", video_id, *generate_items(generate_video_item)
        )
        for page_no in range(rng.choice([1, 1, 2])):
            threads = generate_items(generate_thread_item, sizes=(0, 1, 1, 2, 2, 12))
            yield support.make_api_call(
                "commentThreads", video_id, *threads, page_no=page_no
            )


def _generate_landing_tables(rng):
    channel_ids = [*_make_ids("ch", 14), " ch1", ""]
    requests = []
    responses = []
    for batch_id in BATCH_IDS[::2]:
        requests += [
            {"batch_id": batch_id, "channel_id": c}
            for c in rng.choices(channel_ids, k=30)
        ]
        for call in _generate_api_calls(rng, channel_ids, _make_ids("v", 20)):
            call.update(batch_id=batch_id, fetched_at=rng.fetch_time())
            if rng.random() < 0.07:
                call["body"] = rng.choice(
                    [*MALFORMED_BODIES, "{}", '{"items": null, "error": null}']
                )
            responses += [call] * rng.mostly([1, 1, 1, 3], [0])
    return {"channel_requests": requests, "responses": responses}


def _generate_retry_responses(rng):
    for batch_id in BATCH_IDS[::2]:
        for attempt in (4, 1):
            for call in _generate_api_calls(
                rng, [*_make_ids("ch", 14), " ch1", ""], _make_ids("v", 22)
            ):
                call.update(
                    batch_id=batch_id, attempt=attempt, fetched_at=rng.fetch_time()
                )
                if rng.random() < 0.3:
                    call["body"] = rng.choice(MALFORMED_BODIES)
                yield from [call] * rng.choice([0, 1, 2])


def generate_edge_case_tables(seed):
    """Return the rows of all eleven tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_warehouse_tables(rng),
        **_generate_lake_tables(rng),
        **_generate_landing_tables(rng),
    }
    for channel in [*tables["wh_channels"][::3], *tables["lake_channels"][::3]]:
        channel["channel_status"] = "private"
    return {**tables, "retry_responses": list(_generate_retry_responses(rng))}

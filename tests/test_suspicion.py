"""Tests that each injected anomaly triggers its own signal and organic growth triggers none."""

from datetime import timedelta

from channelhouse.analytics.queries import suspicious_engagement
from tests.support import BASE_TIMESTAMP, rows, write_tables

# Synthetic (views, likes) snapshots for each video across two harvests.
METRIC_HISTORIES = {
    "steady": [(1000, 50), (1100, 55)],
    "viral": [(1000, 50), (90_000, 4400)],
    "viral from few likes": [(600, 6), (60_000, 600)],
    "viral from few views": [(200, 20), (2000, 200)],
    "viral from nothing": [(10, 1), (10**9, 10**8)],
    "tiny": [(2, 1), (40, 1)],
    "hidden likes": [(1000, 0), (90_000, 0)],
    "purged": [(10_000, 400), (8000, 400)],
    "bought views": [(1000, 50), (50_000, 55)],
    "bought likes": [(10_000, 50), (10_100, 3000)],
    "impossible": [(600, 900), (600, 900)],
}


def test_flags_only_injected_anomalies(spark, tmp_path):
    videos = [
        {
            "video_id": video_id,
            "harvested_at": BASE_TIMESTAMP + timedelta(weeks=week),
            "view_count": views,
            "like_count": likes,
        }
        for video_id, history in METRIC_HISTORIES.items()
        for week, (views, likes) in enumerate(history)
    ]
    videos += [{"video_id": "spammed"}, {"video_id": "monologue"}]
    # Synthetic comments, each harvested twice.
    spam_text = "Visit my page for free followers"
    comment_rows = [("spammed", f"@{n}", spam_text) for n in range(5)]
    comment_rows += [("monologue", "@same", f"thought {n}") for n in range(5)]
    comment_rows += [("steady", "", f"nice {n}") for n in range(5)]
    comment_rows += [("steady", "@0", spam_text.upper()), ("viral", "@0", spam_text)]
    comments = [
        {
            "comment_id": str(n),
            "video_id": video_id,
            "comment_author": author,
            "comment_text": text,
        }
        for n, (video_id, author, text) in enumerate(comment_rows)
    ]
    data_dir = write_tables(tmp_path, lake_videos=videos, lake_comments=comments * 2)
    assert dict(
        rows(suspicious_engagement(spark, data_dir), "video_id", "signals")
    ) == {
        "purged": "views_removed",
        "bought views": "views_without_likes",
        "bought likes": "likes_without_views",
        "impossible": "more_reactions_than_views",
        "spammed": "pasted_comments",
        "monologue": "dominant_author",
    }

"""Registry of the ten standard reports, identified by number."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from channelhouse.model import Tables
from channelhouse.reports import standard


@dataclass(frozen=True)
class Report:
    """Definition of a standard report.

    ``ordered`` indicates whether row order is significant, and ``by_name`` whether the report
    groups by channel name.
    """

    number: int
    compute: Callable[..., DataFrame]
    labels: tuple[str, ...]
    ordered: bool = False
    by_name: bool = False

    @property
    def name(self) -> str:
        return self.compute.__name__

    def labelled(
        self, warehouse: Tables, name_collation: str | None = None
    ) -> DataFrame:
        """Compute the report and rename its columns to their display labels.

        Channel names are compared using ``name_collation`` if given, otherwise by exact match.
        """
        options = {"name_collation": name_collation} if self.by_name else {}
        return self.compute(warehouse, **options).toDF(*self.labels)


# Each report's number and the display labels of its columns.
REPORTS = (
    Report(1, standard.videos_with_channels, ("Video Names", "Channel Names")),
    Report(
        2,
        standard.video_count_per_channel,
        ("Channel name", "Video Count"),
        by_name=True,
    ),
    Report(3, standard.top_viewed_videos, ("Video Name", "View Count"), ordered=True),
    Report(
        4, standard.comments_per_video, ("Video Name", "Num of Comments"), ordered=True
    ),
    Report(
        5,
        standard.most_liked_per_channel,
        ("Channel Name", "Video Name", "Highest Likes"),
        ordered=True,
        by_name=True,
    ),
    Report(
        6,
        standard.likes_dislikes_per_video,
        ("Video Name", "Likes", "Dislikes"),
        ordered=True,
    ),
    Report(7, standard.views_per_channel, ("Channel Name", "Total Views")),
    Report(8, standard.published_in_year, ("Channel Name", "Video Name")),
    Report(
        9,
        standard.avg_duration_per_channel,
        ("Channel Name", "Average Duration"),
        by_name=True,
    ),
    Report(
        10,
        standard.most_commented_per_channel,
        ("Channel Name", "Video Name", "Comments"),
        by_name=True,
    ),
)


def get_report_by_number(number: int) -> Report:
    """Return the report with the given number, or raise ``ValueError`` if there is none."""
    for report in REPORTS:
        if report.number == number:
            return report
    raise ValueError(f"there is no report {number}; choose from 1 to {len(REPORTS)}")

"""Tests for the load job, checked against a reference loader that inserts batches sequentially."""

import random
from collections import Counter

import pytest

from channelhouse.loading.keys import find_broken_links
from channelhouse.model import CHANNEL, COMMENT, ENTITIES, PLAYLIST, VIDEO, Tables
from channelhouse.plans.load import (
    KeyViolationError,
    load,
    load_selected_channels,
    load_tally,
)
from channelhouse.plans.refresh import refresh
from channelhouse.sources.tables import read_lake_tables
from channelhouse.sources.warehouse import Warehouse
from tests.support import collect_multiset, rows, with_defaults, write_tables


def generate_random_lake(seed):
    """Generate mostly valid batches with a few key conflicts and orphans that depend on load order."""
    rng = random.Random(seed)
    tables = {entity: [] for entity in ENTITIES}
    for batch_id in (f"b{n:02d}" for n in range(12)):
        for channel_id in (f"ch{n}" for n in rng.sample(range(40), 2)):
            channel = {"batch_id": batch_id, "channel_id": channel_id}
            playlist_id = rng.choice(["No Playlist Found", f"p{rng.randrange(30)}"])
            tables[CHANNEL] += [channel] * (rng.random() < 0.95)
            tables[PLAYLIST] += [{**channel, "playlist_id": playlist_id}] * (
                rng.random() < 0.9
            )
            tables[VIDEO].append({**channel, "video_id": f"v{rng.randrange(50)}"})
            video = rng.choice(
                tables[VIDEO] if rng.random() < 0.3 else tables[VIDEO][-1:]
            )
            comment = {
                "comment_id": f"c{rng.randrange(60)}",
                "video_id": video["video_id"],
            }
            tables[COMMENT].append({"batch_id": batch_id, **comment})
    return {entity: with_defaults(records) for entity, records in tables.items()}


def get_batch_rows(lake, batch_id):
    """Yield ``(entity, key, parent key, channel IDs)`` for each record in a batch, parents first."""
    batch = {e: [r for r in lake[e] if r["batch_id"] == batch_id] for e in ENTITIES}
    playlists = {}
    for record in batch[CHANNEL]:
        yield CHANNEL, record["channel_id"], None, {record["channel_id"]}
    for record in batch[PLAYLIST]:
        key = record["playlist_id"]
        channel_id = record["channel_id"]
        key = f"{key}:{channel_id}" if key == "No Playlist Found" else key
        playlists.setdefault(channel_id, key)
        yield PLAYLIST, key, channel_id, {channel_id}
    for record in batch[VIDEO]:
        yield VIDEO, record["video_id"], playlists.get(record["channel_id"]), {
            record["channel_id"]
        }
    for record in batch[COMMENT]:
        channel_ids = {
            v["channel_id"] for v in batch[VIDEO] if v["video_id"] == record["video_id"]
        }
        yield COMMENT, record["comment_id"], record["video_id"], channel_ids


def simulate_sequential_load(lake, mode):
    loaded = {}

    def insert(batch_id, transaction):
        staged = dict(loaded)
        for entity, key, parent, _ in transaction:
            if (entity, key) in staged or (
                parent and (entity.parent, parent) not in staged
            ):
                return
            staged[entity, key] = (parent, batch_id)
        loaded.update(staged)

    for batch_id in sorted(
        {record["batch_id"] for records in lake.values() for record in records}
    ):
        batch = list(get_batch_rows(lake, batch_id))
        if mode == "refuse_channel":
            key_counts = Counter(row[:2] for row in batch)
            channels = {key for entity, key, *_ in batch if entity is CHANNEL}
            groups = [
                [row for row in batch if channel in row[3]] for channel in channels
            ]
            transactions = [
                group
                for group in groups
                if all(key_counts[row[:2]] == 1 for row in group)
            ]
        else:
            transactions = (
                [batch] if mode == "refuse_batch" else [[row] for row in batch]
            )
        for transaction in transactions:
            insert(batch_id, transaction)
    return Counter((entity.name, key, *rest) for (entity, key), rest in loaded.items())


def create_lake_tables(spark, data_dir, records):
    tables = {f"lake_{entity.table}": data for entity, data in records.items()}
    return read_lake_tables(spark, write_tables(data_dir, **tables))


def collect_inventory(warehouse):
    return collect_multiset(warehouse.tables().inventory().drop("name"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    """A valid batch without comments, followed by one with a duplicate channel and an orphan."""
    second_batch = {"batch_id": "b2"}
    records = {
        CHANNEL: [{"channel_id": "a"}, {"channel_id": "a", **second_batch}],
        PLAYLIST: [{"playlist_id": "No Playlist Found", "channel_id": "a"}],
        VIDEO: [
            {"video_id": "v1", "channel_id": "a"},
            {"video_id": "v2", **second_batch},
        ],
        COMMENT: [
            {"comment_id": "c1", "video_id": "v1", **second_batch},
            {"comment_id": "c2", "video_id": "gone", **second_batch},
            {"comment_id": None, "video_id": "v2", **second_batch},
        ],
    }
    return create_lake_tables(spark, tmp_path_factory.mktemp("lake"), records)


@pytest.mark.parametrize("mode", ["refuse_batch", "refuse_channel", "skip"])
def test_multi_batch_load_matches_sequential_load(spark, tmp_path, warehouse, mode):
    records = generate_random_lake(seed=3)
    lake = create_lake_tables(spark, tmp_path / "lake", records)
    load(lake, warehouse, ["b00", "b01"], on_conflict=mode)
    load(lake, warehouse, on_conflict=mode)
    expected = simulate_sequential_load(records, mode)
    assert collect_inventory(warehouse) == expected
    assert 20 < len(expected) < sum(map(len, records.values()))
    commit_number = warehouse.current().number
    assert load(lake, warehouse, on_conflict=mode) == []
    assert warehouse.current().number == commit_number


def test_default_mode_loads_nothing_on_key_violation(small_lake, warehouse, tmp_path):
    with pytest.raises(KeyViolationError, match="b2"):
        load(small_lake, warehouse)
    assert not list(tmp_path.rglob("*.parquet"))
    assert load(small_lake, warehouse, ["b1"]) == ["b1"]
    assert sorted(collect_inventory(warehouse)) == [
        ("channel", "a", None, "b1"),
        ("playlist", "No Playlist Found:a", "a", "b1"),
        ("video", "v1", "No Playlist Found:a", "b1"),
    ]


def test_rejected_batch_logs_violations_and_can_be_loaded_in_skip_mode(
    small_lake, warehouse
):
    assert load(small_lake, warehouse, ["b1"], on_conflict="refuse_batch") == ["b1"]
    assert load(small_lake, warehouse, on_conflict="refuse_batch") == []
    assert sorted(rows(warehouse.batch_log())) == [
        ("b1", 0, 0, True, 3),
        ("b2", 2, 1, False, 0),
    ]
    assert sorted(rows(warehouse.violations())) == [
        ("b2", "channel", "a", 1, 0),
        ("b2", "comment", None, 1, 0),
        ("b2", "video", "gone", 0, 1),
    ]
    assert load(small_lake, warehouse, on_conflict="skip") == ["b2"]
    assert sorted(rows(warehouse.quarantine(), "record_id", "reason")) == [
        (1, "video gone is not loaded"),
        (2, "id is null"),
    ]
    assert sorted(rows(load_tally(warehouse)))[3:] == [
        ("b2", "channel", 0, 1, 0),
        ("b2", "comment", 1, 0, 2),
        ("b2", "video", 1, 0, 0),
    ]


def test_quarantines_rejected_channels_and_records_without_a_channel(
    small_lake, warehouse
):
    load(small_lake, warehouse, on_conflict="refuse_channel")
    assert collect_multiset(warehouse.quarantine(), "entity", "reason") == {
        ("channel", "an earlier batch has loaded one of its ids"): 1,
        ("video", "belongs to no channel record of its batch"): 1,
        ("comment", "belongs to no channel record of its batch"): 3,
    }


def test_interrupted_load_is_atomic_and_recovers_on_rerun(small_lake, warehouse):
    written = []

    def fail_after_videos(entity):
        written.append(entity)
        if entity is VIDEO:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load(
            small_lake,
            warehouse,
            on_conflict="skip",
            on_table_written=fail_after_videos,
        )
    assert written == [CHANNEL, PLAYLIST, VIDEO]
    assert not collect_inventory(warehouse)
    assert load(small_lake, warehouse, on_conflict="skip") == ["b1", "b2"]
    assert list(collect_inventory(warehouse).values()) == [1] * 5
    assert len(warehouse.unused_paths()) == len(written)


@pytest.fixture(scope="module")
def three_channels(spark, tmp_path_factory):
    """One batch in which channels a, b and c each have a playlist, a video and a comment."""
    records = [{entity.key: name for entity in ENTITIES} for name in "abc"]
    return create_lake_tables(
        spark, tmp_path_factory.mktemp("lake"), dict.fromkeys(ENTITIES, records)
    )


def build_expected_inventory(keys):
    return Counter(
        (e.name, key, e.parent and key, "b1") for e in ENTITIES for key in keys
    )


@pytest.mark.parametrize(
    "mode, late",
    [
        ("skip", {VIDEO: "a", COMMENT: "b"}),
        ("refuse_channel", {CHANNEL: "c", VIDEO: "a", COMMENT: "b"}),
        ("error", {VIDEO: "a", COMMENT: "ab"}),
    ],
)
def test_loading_late_arriving_records_matches_full_load(
    three_channels, warehouse, mode, late
):
    def get_on_time_records(entity):
        records = three_channels[entity]
        return records.filter(~records[entity.key].isin(*late.get(entity, "")))

    load(Tables(get_on_time_records), warehouse, on_conflict=mode)
    assert load(three_channels, warehouse, on_conflict=mode) == ["b1"]
    assert load(three_channels, warehouse, on_conflict=mode) == []
    assert collect_inventory(warehouse) == build_expected_inventory("abc")
    assert collect_multiset(
        load_tally(warehouse), "loaded", "skipped", "set_aside"
    ) == {(3, 0, 0): 4}


def test_orphan_stays_quarantined_when_parent_is_in_later_batch(
    spark, tmp_path, warehouse
):
    records = {
        VIDEO: [{"video_id": "v", "batch_id": "b2"}],
        COMMENT: [{"comment_id": "early", "video_id": "v"}],
    }
    load(
        create_lake_tables(spark, tmp_path / "before", records),
        warehouse,
        on_conflict="skip",
    )
    records[CHANNEL] = [{"channel_id": "late"}]
    load(
        create_lake_tables(spark, tmp_path / "after", records),
        warehouse,
        on_conflict="skip",
    )
    assert rows(warehouse.quarantine(), "id") == [("early",)]
    assert {row[1] for row in collect_inventory(warehouse)} == {"late", "v"}


def test_unselected_channels_remain_pending(spark, three_channels, warehouse):
    selected_df = spark.createDataFrame([("a",), ("a",), ("b ",)], "channel_id string")
    for _ in range(2):
        load_selected_channels(three_channels, warehouse, selected_df)
        assert collect_inventory(warehouse) == build_expected_inventory("a")
    assert rows(warehouse.channel_log(), "channel_id", "loaded") == [("a", True)]
    assert rows(warehouse.unknown_channels(), "channel_id") == [("b ",)]
    assert load(three_channels, warehouse) == ["b1"]
    assert collect_inventory(warehouse) == build_expected_inventory("abc")


def test_refresh_after_rejected_batch_preserves_referential_integrity(
    small_lake, warehouse
):
    load(small_lake, warehouse, on_conflict="refuse_batch")
    loaded = collect_inventory(warehouse)
    commit_number = warehouse.current().number
    refresh(small_lake, warehouse)
    assert warehouse.current().number == commit_number + 1
    refresh(small_lake, warehouse, ["b2"])
    assert (
        collect_inventory(warehouse) == loaded
        and rows(find_broken_links(warehouse.tables())) == []
    )


def test_unknown_on_conflict_mode_raises(small_lake, warehouse):
    with pytest.raises(ValueError, match="on_conflict"):
        load(small_lake, warehouse, on_conflict="overwrite")

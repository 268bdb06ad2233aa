"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from channelhouse.functions import text, walltime
from channelhouse.functions.arithmetic import exact_mean, decimal_sum
from channelhouse.functions.normalize import parse_counter, parse_duration, parse_time
from tests.support import create_df, rows


def apply_column_function(spark, function, values, value_type="string"):
    input_df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return [result for (result,) in rows(input_df, function(F.col("value")))]


def assert_function_outputs(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_parse_counter(spark):
    valid = {
        "007": 7,
        " -3 ": -3,
        "+4": 4,
        "3000000000": 3_000_000_000,
        str(-(2**63)): -(2**63),
    }
    malformed = [
        "",
        "1.5",
        "0x1F",
        "1_000",
        "1e3",
        "7\n",
        "\t7",
        "٧",
        "-",
        str(2**63),
        None,
    ]
    assert_function_outputs(spark, parse_counter, {**valid, **dict.fromkeys(malformed)})


def test_parse_time_preserves_wall_clock_time(spark):
    valid = {
        "2022-12-31T23:59:59Z": datetime(2022, 12, 31, 23, 59, 59),
        "2022-03-13T02:30:00Z": datetime(2022, 3, 13, 2, 30),
        "2022-1-2T3:4:5Z": datetime(2022, 1, 2, 3, 4, 5),
    }
    malformed = [
        "2022-01-01T00:00:00.123Z",
        "2022-01-01T00:00:00+05:30",
        "2022-02-30T00:00:00Z",
        "2022-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
        "2022-01-01T00:00:00Z\n",
        "2022-01-01",
        None,
    ]
    assert_function_outputs(spark, parse_time, {**valid, **dict.fromkeys(malformed)})


def test_parse_duration(spark):
    valid = {
        "PT45S": 45,
        "PT90M": 5400,
        "PT1H2M3S": 3723,
        "P0D": 0,
        "PT1.9S": 1,
        "PT2M7,5S": 127,
        "P1DT2H": 93_600,
        "P1W": 604_800,
        f"PT{2**63 - 1}S": 2**63 - 1,
    }
    malformed = [
        "P",
        "PT",
        "P1M",
        "P1Y",
        "-PT5S",
        "PT1.5H",
        "pt1s",
        f"PT1M{2**63 - 1}S",
        None,
    ]
    assert_function_outputs(
        spark, parse_duration, {**valid, **dict.fromkeys(malformed)}
    )


def test_exact_mean_avoids_double_rounding(spark):
    cases = {
        (1, 20_000): Decimal("0.0001"),
        (1, 20_001): Decimal("0.0000"),
        (-1, 20_000): Decimal("-0.0001"),
        (4684, 3): Decimal("1561.3333"),
        (None, 0): None,
    }
    sums_df = create_df(spark, "summed bigint, n bigint", list(cases))
    means = rows(sums_df, "summed", "n", exact_mean(F.col("summed"), F.col("n")))
    assert {(total, n): mean for total, n, mean in means} == cases


def test_exact_mean_does_not_overflow_on_max_bigint(spark):
    values_df = create_df(spark, "n bigint", [(2**63 - 1,), (2**63 - 2,)])
    mean_df = values_df.select(exact_mean(decimal_sum(F.col("n")), F.count("n")))
    assert rows(mean_df) == [(Decimal(2**63 - 2) + Decimal("0.5"),)]


def test_wall_time_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2022, 3, 13, 2, 30, 0, 7)
    expected = {
        walltime.hour_start: datetime(2022, 3, 13, 2),
        walltime.week_start: date(2022, 3, 7),
        walltime.month_start: date(2022, 3, 1),
        walltime.epoch_micros: 1_647_138_600_000_007,
    }
    for function, value in expected.items():
        assert apply_column_function(
            spark, function, [dst_gap_time], "timestamp_ntz"
        ) == [value]


def test_text_normalization(spark):
    assert apply_column_function(spark, text.words, ["Déjà-vu_2 🙂 ДА да"]) == [
        ["déjà", "vu", "2", "да", "да"]
    ]
    assert apply_column_function(
        spark, text.canonical_message, ["\n Hi\t\r THERE! "]
    ) == ["hi there!"]
    tags = [[" B ", "b", "", None, "a  a", "É"], None]
    assert apply_column_function(spark, text.tag_set, tags, "array<string>") == [
        ["a  a", "b", "é"],
        [],
    ]

"""Unit tests for column expressions on individual values. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, explode, lit

from payledger.functions import numbers, parsing, times


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on literals in column `x` and returns {input: result}."""

    def evaluate_expression(expression, inputs, to_literal=lit):
        column = explode(array(*map(to_literal, inputs))).alias("x")
        return dict(
            spark.range(1).select(column).select("x", expression(col("x"))).collect()
        )

    return evaluate_expression


def test_whole_number_accepts_only_ascii_digits(evaluate):
    malformed = dict.fromkeys(
        [None, "", " 1", "1\n", "+1", "-1", "1.0", "1e3", "１", "1" * 19]
    )
    expected = {"0": 0, "007": 7, "9" * 18: 10**18 - 1, **malformed}
    assert evaluate(parsing.whole_number, expected) == expected


def test_hex_number_requires_prefix_and_rejects_long_overflow(evaluate):
    malformed = dict.fromkeys(
        [None, "0x", "0X1f", "1f", "0xg", "0x1\n", "0x" + "f" * 16]
    )
    expected = {
        "0x1e8480": 2_000_000,
        "0xFf": 255,
        "0x" + "f" * 15: 16**15 - 1,
        **malformed,
    }
    assert evaluate(parsing.hex_number, expected) == expected


def test_get_string_field_requires_string_value_in_single_valid_json_object(evaluate):
    invalid_inputs = [
        None,
        "",
        '{"a":1}',
        '{"a":["b"]}',
        '{"A":"b"}',
        "{'a':'b'}",
        '{"a":"b"',
        '{"a":"b"} c',
        '{"a":"b"}]',
        '{"a":"b"},0]',
        '{"a":"b"},{"a":"b"}',
        '[{"a":"b"}]',
        '{"a":"b","z":[tru]}',
        '{"a":"b","z":[NaN]}',
        '{"a":"b","y":"\n"}',
    ]
    expected = {' {"a":"b"}\n': "b", '{"a":"\\u0031"}': "1", '{"a":"b","a":"c"}': "c"}
    expected |= dict.fromkeys(invalid_inputs)

    def extract_field(json_col):
        return parsing.get_string_field(
            parsing.parse_json_strict(json_col, "a variant, z array<string>"), "a"
        )

    assert evaluate(extract_field, expected) == expected


def test_token_amount_preserves_digits_beyond_double_precision(evaluate):
    expected = {
        "1": Decimal("0.000001"),
        "9007199254740993": Decimal("9007199254.740993"),
        "9" * 20: Decimal("99999999999999.999999"),
    }
    assert evaluate(numbers.token_amount, expected) == expected


def test_floor_divide_is_exact_and_rounds_down(evaluate):
    expected = {n: n // 100 for n in (-101, -100, -1, 0, 99, 100, 2**63 - 1)}
    assert evaluate(lambda x: numbers.floor_divide(x, 100), expected) == expected


def test_timestamps_ignore_dst_start_in_session_timezone(evaluate):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert evaluate(times.from_epoch_seconds, [1741487400]) == {
        1741487400: dst_gap_time
    }

    def elapsed_seconds(x):
        return times.seconds_between(times.timestamp(dst_gap_time), x)

    offsets = {-0.5: -1, 0.999999: 0, 86_400: 86_400, -86_400: -86_400}
    expected = {
        dst_gap_time + timedelta(seconds=s): floored for s, floored in offsets.items()
    }
    assert evaluate(elapsed_seconds, expected, times.timestamp) == expected


def test_weeks_start_on_monday_in_utc(evaluate):
    expected = {
        datetime(2025, 3, 9, 23, 59): date(2025, 3, 3),
        datetime(2025, 3, 10): date(2025, 3, 10),
    }
    assert evaluate(lambda x: times.week_of("x"), expected, times.timestamp) == expected


def test_as_utc_converts_timezone_aware_datetime():
    paris_time = datetime(2025, 5, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.as_utc(paris_time) == datetime(2025, 5, 1)

import math
import re
import sys
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DoubleType, TimestampNTZType

from demandcast import weeks
from demandcast.functions import dates, numbers, parsing

VALUE = "value"

# Exclude four control characters that Python treats as whitespace but Unicode does not.
WHITESPACE_CHARS = re.sub(
    r"[\x1c-\x1f]", "", "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
)


@pytest.fixture(scope="session")
def apply(frame):
    def evaluate(column_fn, values, data_type="string"):
        df = frame([(value,) for value in values], f"{VALUE} {data_type}")
        return [result for (result,) in df.select(column_fn(col(VALUE))).collect()]

    return evaluate


def plain_day(text):
    match = re.fullmatch(
        r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?",
        text.strip(WHITESPACE_CHARS),
        re.DOTALL,
    )
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def plain_quantity(text):
    text = text.strip(WHITESPACE_CHARS)
    try:
        number = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def single_edit_variants(texts, characters):
    """Corrupt each string with every single-character insertion, substitution and deletion."""
    return [
        text[:position] + character + text[position + n_replaced :]
        for text in texts
        for position in range(len(text) + 1)
        for character in [*characters, ""]
        for n_replaced in (0, 1)
    ]


def test_whitespace_matches_unicode_definition():
    assert parsing.WHITE_SPACE == WHITESPACE_CHARS


@settings(max_examples=10)
@given(
    st.lists(
        st.text(WHITESPACE_CHARS + "\0\37!~\177a0é", max_size=6),
        min_size=50,
        max_size=50,
    )
)
def test_trim_matches_python_strip(apply, texts):
    assert apply(parsing.trim, texts) == [
        text.strip(WHITESPACE_CHARS) for text in texts
    ]


def test_parse_day_matches_reference_parser(apply):
    texts = single_edit_variants(
        ["2022-02-28", "0001-10-10", "2024-02-29T23:00"], "09- T+\t\n\0x\u0663"
    )
    texts += single_edit_variants(["2022-2-1", "22-02-01"], "0- T+")
    assert apply(parsing.parse_day, texts) == list(map(plain_day, texts))


def test_parse_quantity_matches_reference_parser(apply):
    texts = single_edit_variants(
        single_edit_variants(["12", "-2.5", "9e99", "0x1p3"], "9.e+- dfx"),
        "1.\0\n,_\u0663",
    )
    texts = sorted({*texts, "NaN", "Infinity", "inf", "1" * 400})
    assert apply(parsing.parse_quantity, texts) == list(map(plain_quantity, texts))


def test_parse_day_ignores_timezone_offset(apply):
    texts = [
        "2023-01-02T23:59:59-12:00",
        "2023-01-02T00:00:00+14:00",
        "2023-01-02 00:00:00Z",
    ]
    assert apply(parsing.parse_day, texts) == [date(2023, 1, 2)] * 3


def test_parsers_accept_typed_columns(apply):
    timestamps = [datetime(2022, 12, 31, 23, 59), None]
    days = apply(
        lambda ts: parsing.parse_day(ts, TimestampNTZType()),
        timestamps,
        "timestamp_ntz",
    )
    assert days == [date(2022, 12, 31), None]
    doubles = [1.5, math.nan, -math.inf]
    quantities = apply(
        lambda value: parsing.parse_quantity(value, DoubleType()), doubles, "double"
    )
    assert quantities == [1.5, None, None]


def test_pushdown_filter_keeps_dates_in_period(apply):
    period = weeks.Period(date(2022, 11, 7), date(2022, 11, 30))
    in_range = [
        pad + day
        for pad in ["", *WHITESPACE_CHARS]
        for day in ("2022-11-07", "2022-11-30T23:59")
    ]
    out_of_range = ["2022-11-06", "2022-12-01"]
    mask = apply(
        lambda text: parsing.date_pushdown_filter(text, period), in_range + out_of_range
    )
    assert mask == [True] * len(in_range) + [False, False]


def test_series_id_splits_on_first_separator(apply):
    ids = ["1|A|x", "1", "|", "é| A"]
    pairs = apply(lambda text: struct(*parsing.split_series_id(text)), ids)
    assert pairs == [("1", "A|x"), ("1", None), ("", ""), ("é", " A")]


def test_to_units_clips_at_zero_and_rounds_half_to_even(apply):
    values = [-0.6, 0.5, 1.5, 2.5, 3.5, None, math.nan, math.inf, -math.inf]
    assert apply(numbers.to_units, values, "double") == [
        0,
        0,
        2,
        2,
        4,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("weekday", range(7))
def test_week_start_supports_any_weekday(apply, weekday):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(30)]
    week_starts = apply(
        lambda day: dates.week_start(day, dates.WEEKDAYS[weekday]), days, "date"
    )
    assert week_starts == [
        day - timedelta(days=(day.weekday() - weekday) % 7) for day in days
    ]


def test_week_start_rejects_unknown_weekday(spark):
    with pytest.raises(ValueError, match="first_day"):
        dates.week_start(col(VALUE), "someday")


def test_windows_align_with_calendar_weeks():
    assert weeks.forecast_window(2022, 2) == (
        date(2022, 12, 26),
        [date(2023, 1, 2), date(2023, 1, 9)],
    )
    assert weeks.backtest_window(2022)[0] == date(2022, 11, 28)
    assert weeks.iso_weeks(2022) == weeks.Period(date(2022, 1, 3), date(2023, 1, 1))
    assert weeks.last_iso_weeks(2020, 8) == weeks.Period(
        date(2020, 11, 9), date(2021, 1, 3)
    )

import random
from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geodemand.functions.padded_times import (
    pack_timestamp_digits,
    timestamp_from_fields,
    unpack_timestamp_fields,
)
from geodemand.functions.times import (
    CALL_TIME_FORMATS,
    TimeFormat,
    calendar_fields,
    parse_time,
    detect_time_format,
)
from geodemand.operators.cleaning import with_call_time
from geodemand.storage import create_small_table

NULL_FIELDS = (None,) * 7
EXPECTED_FIELDS_BY_TEXT = {
    "03/07/2015 12:05:00 AM +0000": (7, 3, 2015, 10, 6, 1, 0),
    "03/08/2015 12:05:00 PM +0000": (8, 3, 2015, 10, 7, 1, 12),
    "12/31/2015 11:30:00 PM -0800": (1, 1, 2016, 53, 5, 0, 7),
    "2014-12-29T08:00:00 +0000": (29, 12, 2014, 1, 1, 0, 8),
    "2016-02-29T23:59:59 +0000": (29, 2, 2016, 9, 1, 0, 23),
    " 3/7/2015 1:5:0 am z (radio) ": (7, 3, 2015, 10, 6, 1, 1),
    "2015-03-07T10:00:00 +1800": (6, 3, 2015, 10, 5, 0, 16),
    "02/30/2015 01:05:00 AM +0000": NULL_FIELDS,
    "13/01/2015 01:05:00 AM +0000": NULL_FIELDS,
    "03/07/2015 00:05:00 AM +0000": NULL_FIELDS,
    "03/07/2015 13:05:00 PM +0000": NULL_FIELDS,
    "003/07/2015 01:05:00 AM +0000": NULL_FIELDS,
    "03/07/15 01:05:00 AM +0000": NULL_FIELDS,
    "03/07/2015 01:05:00 AM": NULL_FIELDS,
    "03/07/2015  01:05:00 AM +0000": NULL_FIELDS,
    "2015-03-07T10:00:60 +0000": NULL_FIELDS,
    "2015-03-07T10:00:00+0000": NULL_FIELDS,
    "2015-03-07T10:00:00 +0060": NULL_FIELDS,
    "2015-03-07T10:00:00 +18:01": NULL_FIELDS,
    "2015-03-07T10:00:00 +2500": NULL_FIELDS,
    "2015-03-07T10:00:00 +0000x": NULL_FIELDS,
    "2015-03-07T10:00:00 +0000\n": NULL_FIELDS,
    "2015-03-07T10:00:00 +0000 est/manual": NULL_FIELDS,
    "20150307": NULL_FIELDS,
    "": NULL_FIELDS,
    None: NULL_FIELDS,
}


def create_text_df(spark, values):
    return create_small_table(spark, [(value,) for value in values], "text string")


def parse_call_times(spark, values, formats=CALL_TIME_FORMATS):
    return with_call_time(
        create_text_df(spark, values).toDF("datetime_text"), formats
    ).toDF("text", "time")


def parse_unix_seconds_by_text(spark, values, formats=CALL_TIME_FORMATS):
    return dict(
        parse_call_times(spark, values, formats)
        .select("text", F.unix_seconds("time"))
        .collect()
    )


def test_calendar_fields_for_valid_and_invalid_timestamps(spark):
    rows = (
        parse_call_times(spark, EXPECTED_FIELDS_BY_TEXT)
        .select("text", *calendar_fields("time").values())
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == EXPECTED_FIELDS_BY_TEXT


def test_padded_and_unpadded_strings_parse_to_same_timestamp(spark):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        tz = timezone(timedelta(minutes=rng.randint(-18 * 60, 18 * 60)))
        timestamp = datetime(1000, 1, 1, tzinfo=tz) + timedelta(
            seconds=rng.randrange(60_000_000_000)
        )
        for fmt in (
            "%m/%d/%Y %I:%M:%S %p %z",
            "%-m/%-d/%Y %-I:%-M:%-S %p %:z",
            "%Y-%m-%dT%H:%M:%S %z",
        ):
            expected[timestamp.strftime(fmt)] = int(timestamp.timestamp())
    assert parse_unix_seconds_by_text(spark, expected) == expected


def test_fast_path_matches_pattern_parser_or_returns_null(spark):
    rng = random.Random(10)
    valid_texts = ["02/29/2020 12:59:09 AM -0730", "1900-02-28T23:00:59 +1700"]
    # Fuzz the input by replacing one to three characters of a valid timestamp string.
    fuzzed_texts = []
    for chars in map(list, valid_texts * 20_000):
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice("00112233456789 \t.+-/:PpeLé")
        fuzzed_texts.append("".join(chars))
    df = create_text_df(spark, [*valid_texts, *fuzzed_texts]).selectExpr(
        "text", "binary(text) AS bytes"
    )
    packed_df = df.withColumn(
        "packed", pack_timestamp_digits("text", "bytes", CALL_TIME_FORMATS)
    )
    unpacked_df = packed_df.withColumns(unpack_timestamp_fields("packed"))
    rows = unpacked_df.select(
        "text",
        F.unix_seconds(timestamp_from_fields()),
        F.unix_seconds(parse_time("text")),
    ).collect()
    assert [
        text for text, fast, reference in rows if fast not in (None, reference)
    ] == []
    assert (
        sum(fast is not None for _, fast, _ in rows)
        > 0.9 * sum(reference is not None for *_, reference in rows)
        > 0
    )


def test_calendar_fields_respect_dst_in_given_timezone(spark):
    tz_name = "America/Los_Angeles"
    boundary_dates = [
        datetime(2015, 3, 8, tzinfo=UTC),
        datetime(2015, 11, 1, tzinfo=UTC),
        datetime(1969, 12, 31, tzinfo=UTC),
    ]
    timestamps = [
        start + timedelta(minutes=30 * step)
        for start in boundary_dates
        for step in range(96)
    ]
    df = create_small_table(spark, enumerate(timestamps), "place int, time timestamp")
    for row in df.withColumns(calendar_fields("time", tz_name)).collect():
        local_time = timestamps[row.place].astimezone(ZoneInfo(tz_name))
        assert (row.call_day, row.hour_of_day, row.week_day) == (
            local_time.day,
            local_time.hour,
            local_time.isoweekday(),
        )


def test_custom_formats_are_selected_by_marker_and_parsed_in_their_timezone(spark):
    dotted_format = TimeFormat("dots", ".", "dd.MM.yyyy HH:mm[:ss]", "Europe/Berlin")
    formats = [dotted_format, TimeFormat("words", " ", "d MMM yyyy")]
    noon = int(datetime(2020, 7, 1, 12, tzinfo=UTC).timestamp())
    expected = {
        "1.07.2020 14:00": noon,
        "01.07.2020 14:00:09": noon + 9,
        "1 Jul 2020": noon - 43_200,
    }
    assert parse_unix_seconds_by_text(spark, [*expected, "1 Jul. 2020"], formats) == {
        **expected,
        "1 Jul. 2020": None,
    }
    assert (
        create_text_df(spark, ["1 Jul. 2020"])
        .select(detect_time_format("text", formats))
        .first()[0]
        == "dots"
    )


def test_strict_parsing_raises_only_when_no_format_marker_matches(spark):
    strict_expr = parse_time("text", strict=True)
    assert (
        create_text_df(spark, [None, "1/2"]).select(strict_expr).dropna().collect()
        == []
    )
    with pytest.raises(PySparkException, match="No time format fits: 20150307"):
        create_text_df(spark, ["20150307"]).select(strict_expr).collect()

"""Mixed-format timestamp parsing and calendar fields, all independent of the session time zone."""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


class TimeFormat(NamedTuple):
    """A Spark datetime `pattern` that applies to strings containing `marker`.

    `zone` is the time zone to assume if the pattern has no offset. It defaults to the job's time zone, or UTC.
    `remarks` controls whether trailing text is allowed after the timestamp.
    """

    name: str
    marker: str
    pattern: str
    zone: str | None = None
    remarks: bool = True

    def tokens(self) -> list[str]:
        """Split the pattern into fields, quoted literals and other single characters."""
        return [
            match.group()
            for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", self.pattern)
        ]


# The two call timestamp formats written by dispatch systems, in order of precedence.
CALL_TIME_FORMATS = (
    TimeFormat("slash", "/", "MM/dd/yyyy hh:mm:ss a Z"),
    TimeFormat("dash", "-", "yyyy-MM-dd'T'HH:mm:ss Z"),
)

# Offset-free and date-only variants of the same formats, written by systems that use local time.
LOCAL_TIME_FORMATS = (
    TimeFormat("local slash", "/", "MM/dd/yyyy hh:mm:ss a", remarks=False),
    TimeFormat("slash date", "/", "MM/dd/yyyy", remarks=False),
    TimeFormat("local dash", "-", "yyyy-MM-dd'T'HH:mm:ss", remarks=False),
    TimeFormat("dash date", "-", "yyyy-MM-dd", remarks=False),
)

# Maps each field to a lenient Spark pattern and a regex for exactly the input it is allowed to parse.
_PATTERN_FIELDS = {
    "yyyy": ("yyyy", r"\d{4}"),
    **{letter * width: (letter, r"\d\d?") for letter in "MdHhms" for width in (1, 2)},
    "a": ("a", "[AP]M"),
    "Z": ("[XXX][X]", r"(?:Z|[+-]\d\d(?::?\d\d)?)"),
}
_ZONE_LETTERS = "OVXZxz"


def select_by_marker(
    text_col: str, formats: Sequence[TimeFormat], values: Sequence[Column]
) -> Column:
    """Return the value corresponding to the first format whose marker occurs in `text_col`."""
    first, *rest = [
        (F.contains(text_col, F.lit(fmt.marker)), value)
        for fmt, value in zip(formats, values)
    ]
    return functools.reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def detect_time_format(
    text_col: str, formats: Sequence[TimeFormat] = CALL_TIME_FORMATS
) -> Column:
    """Return the name of the first format whose marker occurs in `text_col`."""
    return select_by_marker(text_col, formats, [F.lit(fmt.name) for fmt in formats])


def parse_time(
    text_col: str,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    strict: bool = False,
) -> Column:
    """Parse `text_col` as a timestamp, returning null if it cannot be parsed.

    Only formats with the first matching marker are tried, in order. Two-digit fields also accept one digit, and
    `Z` matches Z, [+-]hh, [+-]hhmm or [+-]hh:mm. Case, surrounding spaces and trailing remarks after a space
    are ignored. With `strict`, a non-null string that contains no marker fails the job.
    """
    one_per_marker = list({fmt.marker: fmt for fmt in formats}.values())
    attempts_by_marker = [
        [_read(text_col, fmt) for fmt in formats if fmt.marker == marker_fmt.marker]
        for marker_fmt in one_per_marker
    ]
    parsed = select_by_marker(
        text_col,
        one_per_marker,
        [F.coalesce(*attempts) for attempts in attempts_by_marker],
    )
    if strict:
        return parsed.when(
            F.isnotnull(text_col),
            F.raise_error(F.concat(F.lit("No time format fits: "), text_col)),
        )
    return parsed


def calendar_date(instant: str, zone: str = "UTC") -> Column:
    """Return the date of timestamp column `instant` in time zone `zone`."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(instant, zone) / SECONDS_PER_DAY).cast("int")
    )


def calendar_fields(instant: str, zone: str = "UTC") -> dict[str, Column]:
    """Return the seven calendar fields of column `instant` in time zone `zone`. Weeks and weekdays follow ISO 8601."""
    return dict(_calendar_fields(instant, zone))


def _local_epoch_seconds(instant: str, zone: str) -> Column:
    return F.unix_seconds(
        instant if zone == "UTC" else F.from_utc_timestamp(instant, zone)
    )


@functools.cache
def _calendar_fields(instant: str, zone: str) -> dict[str, Column]:
    date = calendar_date(instant, zone)
    return {
        "call_day": F.dayofmonth(date),
        "call_month": F.month(date),
        "call_year": F.year(date),
        "week_num": F.weekofyear(date),
        "week_day": F.weekday(date) + 1,
        "weekend": (F.weekday(date) >= 5).cast("int"),
        "hour_of_day": (
            F.pmod(_local_epoch_seconds(instant, zone), SECONDS_PER_DAY)
            / SECONDS_PER_HOUR
        ).cast("int"),
    }


def _read(text_col: str, fmt: TimeFormat) -> Column:
    pattern, regex = (
        "".join(parts) for parts in zip(*map(_token_to_pattern_and_regex, fmt.tokens()))
    )
    regex = rf"(?i)\A *({regex})" + (r"(?: |\z)" if fmt.remarks else r" *\z")
    extracted = F.regexp_extract(text_col, regex, 1)
    if not any(token[0] in _ZONE_LETTERS for token in fmt.tokens()):
        extracted = F.concat(extracted, F.lit(f" {fmt.zone or 'UTC'}"))
        pattern = f"{pattern} VV"
    return F.when(
        F.regexp_like(text_col, F.lit(regex)),
        F.try_to_timestamp(extracted, F.lit(pattern)),
    )


def _token_to_pattern_and_regex(token: str) -> tuple[str, str]:
    if token in _PATTERN_FIELDS:
        return _PATTERN_FIELDS[token]
    if token in "[]":
        return token, "(?:" if token == "[" else ")?"
    if token.isascii() and token.isalpha():
        return token, r"\S+?"
    return token, re.escape(token.strip("'") or "'")

"""Fast path for parsing fixed-width, zero-padded timestamp strings, which make up nearly all input.

Parsing dominates the cost of most jobs. This module extracts the digits by position and casts them to a single
integer, which is several times faster than a regular expression plus Spark's pattern parser. Input that the
fast path cannot parse with certainty yields null and falls back to `times.parse_time`.

The packed layout is [+-]CyyyyMMddhhmmssOOOO: offset sign, clock type (24-hour, AM or PM), fields, and UTC offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from geodemand.functions.times import SECONDS_PER_DAY, TimeFormat, select_by_marker
from geodemand.functions.values import quoted

_FIELD_WIDTHS = {
    "yyyy": 4,
    "MM": 2,
    "dd": 2,
    "HH": 2,
    "hh": 2,
    "mm": 2,
    "ss": 2,
    "a": 2,
    "Z": 5,
}
_FIELDS_24_HOUR = ["yyyy", "MM", "dd", "HH", "mm", "ss", "Z"]
_FIELDS_12_HOUR = ["a", "yyyy", "MM", "dd", "hh", "mm", "ss", "Z"]
_24_HOURS, _AM, _PM = 1, 2, 3
# The (divisor, modulus) that extracts each field from the packed integer.
_PACKED_FIELD_LAYOUT = {
    "_clock": (10**18, 10),
    "_year": (10**14, 10_000),
    "_month": (10**12, 100),
    "_day": (10**10, 100),
    "_hour": (10**8, 100),
    "_minute": (10**6, 100),
    "_second": (10**4, 100),
    "_offset": (1, 10_000),
}


def pack_timestamp_digits(
    text_col: str, bytes_col: str, formats: Sequence[TimeFormat]
) -> Column:
    """Pack `text_col` into an integer if its bytes in `bytes_col` exactly match the format selected by marker."""
    return select_by_marker(
        text_col,
        formats,
        [F.expr(_build_packing_sql(quoted(bytes_col), fmt)) for fmt in formats],
    )


def unpack_timestamp_fields(packed_col: str) -> dict[str, Column]:
    """Extract the fields of `packed_col`, keyed by the column names that `timestamp_from_fields` expects."""
    fields = {
        name: f"int(abs({quoted(packed_col)}) div {divisor} % {modulus})"
        for name, (divisor, modulus) in _PACKED_FIELD_LAYOUT.items()
    }
    return {
        name: F.expr(sql)
        for name, sql in {**fields, "_west": f"{quoted(packed_col)} < 0"}.items()
    }


def timestamp_from_fields() -> Column:
    """Build a timestamp from the unpacked fields, or return null if any field is out of range."""
    in_range = f"""
        _month >= 1 AND _month <= 12 AND _day >= 1 AND greatest(_minute, _second, _offset % 100) < 60 AND _offset < 1800
        AND if(_clock = {_24_HOURS}, _hour < 24, _clock > 0 AND _hour >= 1 AND _hour <= 12)
    """
    is_valid_date = "_day <= 28 OR _day <= day(last_day(make_date(_year, _month, 1)))"
    hour = f"if(_clock = {_24_HOURS}, _hour, _hour % 12 + if(_clock = {_PM}, 12, 0))"
    offset_minutes = "if(_west, -1, 1) * (_offset div 100 * 60 + _offset % 100)"
    midnight_epoch = f"unix_date(make_date(_year, _month, _day)) * {SECONDS_PER_DAY}L"
    timestamp = f"timestamp_seconds({midnight_epoch} + ({hour} * 60 + _minute - {offset_minutes}) * 60 + _second)"
    return F.expr(f"if({in_range}, if({is_valid_date}, {timestamp}, NULL), NULL)")


def _build_packing_sql(bytes_col: str, fmt: TimeFormat) -> str:
    """Build SQL that validates the separators in `bytes_col` and packs its digits into a bigint."""
    checks, field_exprs, position = [], {}, 1
    for token in fmt.tokens():
        literal = (token.strip("'") or "'").encode()
        width = _FIELD_WIDTHS.get(token, len(literal))
        substring = f"substr({bytes_col}, {position}, {width})"
        if token in field_exprs or (
            token not in _FIELD_WIDTHS and (token.isalpha() or token in "[]")
        ):
            return "bigint(NULL)"
        if token == "Z":
            sign, field_exprs[token] = (
                f"substr({bytes_col}, {position}, 1)",
                f"substr({bytes_col}, {position + 1}, 4)",
            )
            checks.append(f"({sign} = binary('+') OR {sign} = binary('-'))")
        elif token == "a":
            field_exprs[token] = (
                f"binary(CASE {substring} WHEN binary('AM') THEN '{_AM}' WHEN binary('PM') THEN '{_PM}' END)"
            )
        elif token in _FIELD_WIDTHS:
            field_exprs[token] = substring
        else:
            checks.append(f"{substring} = X'{literal.hex()}'")
        position += width

    if field_exprs.keys() == set(_FIELDS_24_HOUR):
        parts = [f"binary('{_24_HOURS}')", *map(field_exprs.get, _FIELDS_24_HOUR)]
    elif field_exprs.keys() == set(_FIELDS_12_HOUR):
        parts = map(field_exprs.get, _FIELDS_12_HOUR)
    else:
        return "bigint(NULL)"
    matches_format = " AND ".join([f"length({bytes_col}) = {position - 1}", *checks])
    return f"if({matches_format}, try_cast(string(concat({sign}, {', '.join(parts)})) AS bigint), NULL)"

"""Field conversions of network records: LTE cell ids and compact local timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corvid.functions.text import DIGITS

# Largest unsigned 64-bit value; longer digit strings are clamped to it.
_U64_MAX = "18446744073709551615"

# Zone the compact timestamps are recorded in unless told otherwise.
DEFAULT_ZONE = "Asia/Kolkata"


def _hex8(cell_id: Column) -> Column:
    """Eight hex digits of a decimal cell id, read the way the classic converter reads it.

    Leading spaces are skipped, an optional minus sign is taken, then digits up
    to the first other character ('12a' is 12, 'abc' and '+7' are 0). Negative
    values wrap as 64-bit two's complement and values above 2^64-1 are clamped,
    so the conversion never overflows. The hex text is left-padded to 8 digits,
    or cut to its first 8 digits when longer.
    """
    body = F.ltrim(cell_id)
    sign = F.when(body.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.ltrim(F.regexp_extract(body, r"^-?([0-9]*)", 1), F.lit("0"))
    too_big = (F.length(digits) > 20) | ((F.length(digits) == 20) & (digits > F.lit(_U64_MAX)))
    clamped = F.when(too_big, F.lit(_U64_MAX)).when(digits == "", F.lit("0")).otherwise(digits)
    hex_text = F.conv(F.concat(sign, clamped), 10, 16)
    return F.substring(F.lpad(hex_text, 8, "0"), 1, 8)


def decode_cell_id(cell_id: Column) -> Column:
    """'<eNodeB>-<cell>' from the first six and last two of the eight hex digits.

    NULL, empty or all-space input gives ''. No input fails.
    """
    h = _hex8(cell_id)
    converted = F.concat(F.conv(F.substring(h, 1, 6), 16, 10), F.lit("-"),
                         F.conv(F.substring(h, 7, 2), 16, 10))
    return F.when(cell_id.isNull() | (F.trim(cell_id) == ""), F.lit("")).otherwise(converted)


def decode_cell_id_strict(cell_id: Column) -> Column:
    """floor(n/256) '-' n mod 256 for 1 to 10 ASCII digits below 2^32; NULL for anything else."""
    only_digits = F.length(cell_id).between(1, 10) & (F.translate(cell_id, DIGITS, "") == "")
    n = F.when(only_digits, cell_id.cast("bigint"))
    valid = n.isNotNull() & (n < F.lit(1 << 32))
    return F.when(valid, F.concat(F.floor(n / 256).cast("string"), F.lit("-"),
                                  (n % 256).cast("string")))


def compact_time_to_epoch(text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds of a ``yyyyMMddHHmmss`` local time in ``zone``.

    Exactly 14 ASCII digits forming a real date and time are accepted; anything
    else (trailing text, 30 February, hour 24, dashed forms) gives NULL. The zone
    is part of the parsed text, so the session time zone plays no part.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" " + zone)),
                                F.lit("yyyyMMddHHmmss VV"))
    fourteen_digits = (F.length(text) == 14) & (F.translate(text, DIGITS, "") == "")
    return F.when(fourteen_digits, F.unix_seconds(parsed))

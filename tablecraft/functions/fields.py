"""Splitting delimited lines into fields and cleaning them, as column expressions.

The quote rule is deliberately simpler than RFC 4180: scanning left to right, every
double quote toggles an in-quote state, even in the middle of a field, and an unclosed
quote runs to the end of the line. Spark's CSV reader cannot stand in for it (it pads or
cuts rows of the wrong width and treats a quote after a space as text), so the split is
one ``regexp_extract_all`` per line, which stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020 (space, tab and control characters).
_C0 = "".join(map(chr, range(0x21)))


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    # One separator, then any run of plain characters or quoted sections; a quoted
    # section may lack its closing quote and then runs to the end of the line.
    return f'{s}((?:[^{s}"]++|"[^"]*+"?)*+)'


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields of ``line`` as an array of text, quotes and spaces kept.

    Empty fields are kept and an empty line gives one empty field, so joining the
    fields with ``sep`` gives the line back. A line without any quote is simply cut at
    its separators, which is many times faster.
    """
    line = F.col(line) if isinstance(line, str) else line
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), F.lit(1))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, re.escape(sep), -1))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields under the same quote rule as :func:`split_fields`."""
    return F.size(split_fields(line, sep))


def trim_c0(c: Column) -> Column:
    """Trim every leading and trailing code point from U+0000 to U+0020."""
    return F.btrim(c, F.lit(_C0))


def clean_field(c: Column, keep_commas: bool = False) -> Column:
    """Trim; if the result is wrapped in double quotes, unwrap it, turn commas into
    semicolons (unless ``keep_commas``) and trim again. Inner doubled quotes stay as they are."""
    t = trim_c0(c)
    wrapped = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    body = t.substr(F.lit(2), F.length(t) - F.lit(2))
    return F.when(wrapped, trim_c0(body if keep_commas else F.translate(body, ",", ";"))).otherwise(t)


def clean_fields(fields: Column | str) -> Column:
    """Apply :func:`clean_field` to every element of an array of fields."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.transform(fields, lambda f: clean_field(f))


def field_at(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of an array of fields, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (Java regex), not just a substring."""
    return c.rlike(rf"\A(?:{pattern})\z")


def normalize_flag(c: Column) -> Column:
    """``Y`` or ``y`` becomes ``Y``; anything else, null included, becomes ``N``."""
    return F.when(F.upper(c) == "Y", F.lit("Y")).otherwise(F.lit("N"))


def digits_to_int(c: Column) -> Column:
    """Integer value of text made only of digits; blank, other text or overflow is null."""
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def digits_to_long(c: Column) -> Column:
    """Long value of text made only of digits; anything else is null."""
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def composite_key(*cols: Column, sep: str = ",") -> Column:
    """Joins key columns into one label for reports; a null becomes empty text."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])

"""Column expressions shared by the operators; all run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender_code(gender: str | Column = "Gender") -> Column:
    """National gender codes as dimension ids: 'M' -> 0, 'F' -> 1, anything else -> 2."""
    g = col_(gender)
    return (F.when(g == "M", F.lit(0)).when(g == "F", F.lit(1)).otherwise(F.lit(2))
            .cast("smallint"))


def year_to_date(year: str | Column = "Year") -> Column:
    """1 January of the year."""
    return F.make_date(col_(year), F.lit(1), F.lit(1))


def date_year(date: str | Column = "Date") -> Column:
    return F.year(col_(date)).cast("int")


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast("bigint")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def folder_of(path: str | Column = "path") -> Column:
    """The part of a path before its last '/'."""
    p = col_(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def file_of(path: str | Column = "path") -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_(path), "/", -1)


def landed_name(path: str | Column = "path") -> Column:
    """The name a landed file unpacks to: its file name without a final '.zip'."""
    return F.regexp_replace(file_of(path), r"\.zip$", "")


def md5_hex(content: str | Column = "content") -> Column:
    """Lower-case hex MD5 of binary content."""
    return F.md5(col_(content))


def contains(text: str | Column, part: str | Column) -> Column:
    """Case-sensitive substring test that is false (not null) on null input."""
    return F.coalesce(F.instr(col_(text), col_(part)) > 0, F.lit(False))

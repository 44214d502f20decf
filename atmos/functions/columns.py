"""Scalar Column helpers used by the cleaners and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  'NaN' is accepted separately.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_BLANKS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text, stripped of surrounding white space, spells a decimal
    number or is exactly ``NaN``; NULL for NULL input."""
    t = F.btrim(_col(c), F.lit(_BLANKS))
    return t.rlike(_NUMBER_PATTERN) | (t == F.lit("NaN"))


def to_number(c: Column | str) -> Column:
    """Text to double; NULL unless the text is a decimal number or ``NaN``.

    Spark's own cast is more lenient (it accepts ``1.5d``, ``inf`` or hex floats),
    so the text is checked first and only then cast."""
    t = F.btrim(_col(c), F.lit(_BLANKS))
    return F.when(is_number_text(c), t.try_cast("double"))


def is_date_text(c: Column | str) -> Column:
    return _col(c).rlike(_DATE_PATTERN) & F.try_to_date(_col(c), "yyyy-MM-dd").isNotNull()


def parse_date(c: Column | str) -> Column:
    """Text to date when it is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    return F.when(_col(c).rlike(_DATE_PATTERN), F.try_to_date(_col(c), "yyyy-MM-dd"))


def season(c: Column | str = "date") -> Column:
    """Meteorological season of a date by month: 3-5 Spring, 6-8 Summer, 9-11 Fall,
    any other month (including a NULL date) Winter."""
    m = F.month(_col(c))
    return (
        F.when(m.between(3, 5), F.lit("Spring"))
        .when(m.between(6, 8), F.lit("Summer"))
        .when(m.between(9, 11), F.lit("Fall"))
        .otherwise(F.lit("Winter"))
    )


def in_annual_range(
    c: Column | str, start: tuple[int, int], end: tuple[int, int]
) -> Column:
    """True when the date's (month, day) lies in the inclusive range ``start``..``end``
    of any year; the range may wrap over New Year.  NULL dates give NULL (not kept)."""
    d = _col(c)
    md = F.month(d) * 100 + F.dayofmonth(d)
    lo = start[0] * 100 + start[1]
    hi = end[0] * 100 + end[1]
    if lo <= hi:
        return (md >= lo) & (md <= hi)
    return (md >= lo) | (md <= hi)


def combined(cols) -> Column:
    """Row-wise sum; NULL when any term is NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def valid_mean(c: Column | str) -> Column:
    """Average that ignores NaN as well as NULL."""
    x = _col(c)
    return F.avg(F.when(~F.isnan(x), x))


def exact_mean(c: Column | str) -> Column:
    """``valid_mean`` summed as decimals of 15 places, so the result does not depend on row order."""
    x = _col(c)
    return F.avg(F.when(~F.isnan(x), x).cast("decimal(30,15)")).cast("double")


def file_name(path: Column | str) -> Column:
    """Last segment of a path or URI."""
    return F.element_at(F.split(_col(path), "/"), -1)


def is_eligible_export(path: Column | str, suffix: str = ".csv") -> Column:
    """A landed export is eligible when its file name ends in ``suffix`` and is not
    hidden (``.``) or reserved (``_``), the rule Spark's file sources also apply."""
    name = file_name(path)
    return (
        name.endswith(suffix) & ~name.startswith(".") & ~name.startswith("_")
    )

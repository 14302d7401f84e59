"""Date text parsing and the three notions of age used by the reports.

The extracts carry dates as text with junk (``unknown``, ``12/31/2022``,
``2023-02-30``, padding).  A value is a date only when, after trimming spaces,
it reads ``yyyy-mm-dd`` and names a real calendar day; everything else is null.
All helpers are built-in column expressions, so they stay inside whole-stage
codegen and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Age-group labels and their right-closed upper edges; the lower edge of the
# first group is 0.  The dash in the labels is an en dash (U+2013).
AGE_GROUPS: tuple[tuple[float, str], ...] = (
    (29.0, "21–29"),
    (39.0, "30–39"),
    (49.0, "40–49"),
    (64.0, "50–64"),
    (200.0, "65+"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Trimmed ``yyyy-mm-dd`` text of a real day as a date, otherwise null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def _day_number(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(birth: Column | str, at: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``at`` (null if either is null).

    Comparing ``yyyymmdd`` numbers means a 29 February birthday completes its
    year on 1 March in non-leap years.
    """
    b, a = _col(birth), _col(at)
    return ((_day_number(a) - _day_number(b)) / 10000).cast("int")


def fractional_age(birth: Column | str, at: Column | str) -> Column:
    """Days from ``birth`` to ``at`` over 365.25, rounded half up to 1 decimal."""
    return F.round(F.datediff(_col(at), _col(birth)) / F.lit(365.25), 1)


def exact_age(birth: Column | str, at: Column | str) -> Column:
    """Unrounded fractional age in years."""
    return F.datediff(_col(at), _col(birth)) / F.lit(365.25)


def age_group(age: Column | str) -> Column:
    """Right-closed age band of an already rounded age; null outside (0, 200]."""
    a = _col(age)
    expr = None
    lower = 0.0
    for upper, label in AGE_GROUPS:
        cond = (a > lower) & (a <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr


def year_month(d: Column | str, missing: str | None = None) -> Column:
    """``yyyy-MM`` text of a date; ``missing`` stands in for a null date."""
    ym = F.date_format(_col(d), "yyyy-MM")
    return ym if missing is None else F.coalesce(ym, F.lit(missing))

"""ISO week codes ``yyyyww``: validation, parts, calendar arithmetic.

A week code is a 6-character string: ISO year (chars 1-4) and ISO week (chars 5-6).
ISO weeks start on Monday and week 1 is the week that holds the year's first
Thursday (equivalently, the week of 4 January).  Calendar arithmetic goes through
the Monday of the week, so year ends and 53-week years come out right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly six ASCII digits; \A and \z anchor the whole string (no trailing newline).
SIX_DIGITS = r"\A[0-9]{6}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_six_digits(yw: Column | str) -> Column:
    """True when the code is exactly six ASCII digits (false for null)."""
    return F.coalesce(_col(yw).rlike(SIX_DIGITS), F.lit(False))


def year_part(yw: Column | str) -> Column:
    """Integer of chars 1-4, null when they are not an integer."""
    return F.substring(_col(yw), 1, 4).try_cast("int")


def week_part(yw: Column | str) -> Column:
    """Integer of chars 5-6, null when they are not an integer."""
    return F.substring(_col(yw), 5, 2).try_cast("int")


def week_string(yw: Column | str) -> Column:
    """The 2-character week of year of a code, as stored."""
    return F.substring(_col(yw), 5, 2)


def week_suffix(yw: Column | str) -> Column:
    """Last two characters (the whole string when shorter)."""
    return F.right(_col(yw), F.lit(2))


def weeks_in_year(year: Column | str) -> Column:
    """52 or 53: the ISO week number of 28 December of that year."""
    return F.weekofyear(F.make_date(_col(year), F.lit(12), F.lit(28)))


def iso_monday(year: Column | str, week: Column | str) -> Column:
    """Date of the Monday of ISO week ``week`` of ISO year ``year``."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    monday_week1 = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    return F.date_add(monday_week1, (_col(week) - 1) * 7)


def monday_of(yw: Column | str) -> Column:
    """Monday of a six-digit week code; null for other codes."""
    yw = _col(yw)
    return F.when(is_six_digits(yw), iso_monday(year_part(yw), week_part(yw)))


def utc_start(yw: Column | str) -> Column:
    """00:00 UTC of the week's Monday, in any session time zone; null for codes that are not six digits."""
    return F.timestamp_seconds(F.unix_date(monday_of(yw)).cast("bigint") * 86400)


def format_week_of(date: Column | str) -> Column:
    """ISO ``yyyyww`` of the week holding ``date``; null for a null date."""
    d = _col(date)
    return F.when(d.isNotNull(), F.format_string("%04d%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)))


def is_existing_week(yw: Column | str) -> Column:
    """Six digits naming a real ISO week: week 01..52, or 53 in a 53-week year."""
    yw = _col(yw)
    week = week_part(yw)
    year = year_part(yw)
    return F.coalesce(
        F.when(
            is_six_digits(yw) & (year >= 1),
            (week >= 1) & (week <= weeks_in_year(year)),
        ),
        F.lit(False),
    )


def shift_week(yw: Column | str, gap: Column | int) -> Column:
    """The week code ``gap`` weeks after ``yw`` (before, for negative gaps)."""
    gap_col = gap if isinstance(gap, Column) else F.lit(gap)
    return format_week_of(F.date_add(monday_of(yw), gap_col * 7))


def post_week(yw: Column | str, gap: Column | int) -> Column:
    """The ISO week ``gap`` weeks after ``yw``."""
    return shift_week(yw, gap)


def pre_week(yw: Column | str, gap: Column | int) -> Column:
    """The ISO week ``gap`` weeks before ``yw``."""
    gap_col = gap if isinstance(gap, Column) else F.lit(gap)
    return shift_week(yw, -gap_col)


def weeks_between(first: Column | str, last: Column | str) -> Column:
    """Number of ISO weeks from ``first`` to ``last`` inclusive."""
    return (F.datediff(monday_of(last), monday_of(first)) / 7).cast("bigint") + 1


def build_yearweek(year: Column | str, week: Column | str) -> Column:
    """``year`` followed by ``week`` padded to 2 digits, when both are integer strings
    with week 1..53; null otherwise."""
    y = _col(year)
    w = _col(week)
    ok = y.rlike(r"\A[0-9]+\z") & w.rlike(r"\A[0-9]+\z")
    wn = w.try_cast("int")
    return F.when(ok & (wn >= 1) & (wn <= 53), F.concat(y, F.lpad(wn.cast("string"), 2, "0")))

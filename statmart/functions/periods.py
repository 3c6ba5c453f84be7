"""Period labels: which ones are months and how they become month-start dates.

Published period labels look like ``2020年1月`` (month), ``2020年1～3月期``
(quarter), ``2020年`` (year) or ``2020年度`` (fiscal year); recent months end
in two spaces and ``p`` while they are provisional.  The rewrite below is
deliberately literal: it never validates, so odd labels stay visible
downstream (``2020年13月`` becomes ``2020-13-01``) instead of vanishing.
All functions are built-in Spark expressions and run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 年, then one or two characters other than a line feed, then 月, anywhere.
MONTHLY_PATTERN = "年[^\n]{1,2}月"
PROVISIONAL_MARK = "  p"
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_monthly(c: Column | str) -> Column:
    """True when the label denotes a single month; NULL for NULL."""
    return _col(c).rlike(MONTHLY_PATTERN)


def strip_provisional(c: Column | str) -> Column:
    """Remove every two-space ``p`` marker from labels that end in ``p``."""
    c = _col(c)
    return F.when(c.endswith("p"), F.replace(c, F.lit(PROVISIONAL_MARK), F.lit(""))).otherwise(c)


def _year_month_rewrite(c: Column) -> Column:
    # 2020年1月 -> 2020-01月 and 2020年10月 -> 2020-10月; anything else stays.
    month = c.endswith("月")
    return (
        F.when(month & (F.substring(c, -3, 1) == "年"), F.replace(c, F.lit("年"), F.lit("-0")))
        .when(month & (F.substring(c, -4, 1) == "年"), F.replace(c, F.lit("年"), F.lit("-")))
        .otherwise(c)
    )


def pad_month(c: Column | str) -> Column:
    """First rule that applies: drop the provisional marker of a label ending
    in ``p``; else rewrite ``年`` so the month gets two digits."""
    c = _col(c)
    return F.when(c.endswith("p"), F.replace(c, F.lit(PROVISIONAL_MARK), F.lit(""))).otherwise(
        _year_month_rewrite(c)
    )


def month_start(c: Column | str, as_date: bool = False) -> Column:
    """Replace every ``月`` by the first-day suffix ``-01``; with ``as_date``,
    the resulting ``YYYY-MM-DD`` text as a date (NULL when it is not one)."""
    text = F.replace(_col(c), F.lit("月"), F.lit("-01"))
    return date_text_to_date(text) if as_date else text


def period_date_text(c: Column | str) -> Column:
    """Month-start text of a monthly label, e.g. ``2020年11月  p`` -> ``2020-11-01``.

    Strip the provisional marker; if the text still ends in ``p`` leave it,
    else pad the month; finally replace ``月`` by ``-01``.
    """
    c = _col(c)
    s = F.replace(c, F.lit(PROVISIONAL_MARK), F.lit(""))
    stripped = F.when(s.endswith("p"), s).otherwise(_year_month_rewrite(s))
    # Most labels have no marker, and Spark would look for it once per use of the text.
    return month_start(F.when(c.endswith("p"), stripped).otherwise(_year_month_rewrite(c)))


def date_text_to_date(c: Column | str) -> Column:
    """The date of ``YYYY-MM-DD`` text that is a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def period_month(c: Column | str) -> Column:
    """Month-start date of a monthly label, NULL when it is not a valid date."""
    return F.when(is_monthly(c), date_text_to_date(period_date_text(c)))


def is_provisional(c: Column | str) -> Column:
    """True when the period label ends in ``p``."""
    return F.coalesce(_col(c).endswith("p"), F.lit(False))

"""From the raw report feed to one net volume per region, product and week.

The feed holds every version of every report: replays (identical rows), restatements
(same report id, later load, new quantity) and split deliveries (several reports for
one region/product/week).  Netting keeps the latest version of each report, drops
reports whose latest version has no quantity, and adds up the rest per week.

Both steps sort or group rows by their key, so the rows are first dealt by that key to
as many tasks as the feed needs: a task's memory doesn't grow with the feed.

Jobs that need only some rows (a product list, one region, one week) pass a row
condition.  A report's versions may differ in any column, so the condition cannot
simply run before the latest-version pick; instead the rows that meet the
condition, which the scan can skip to, are joined to the latest load time of their
report (a partially aggregated max over two narrow columns).  When few rows are
selected, their report ids are broadcast, so only versions of these reports are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonflow.functions.weeks import is_six_digits
from seasonflow.operators.joins import is_small, spread

SERIES_KEYS = ["regionid", "product"]
WEEK_KEYS = ["regionid", "product", "yearweek"]
SELECTED_MAX_ROWS = 1_000_000


def latest_versions(feed: DataFrame, key: str = "report_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in (key, order) are copies, so which copy wins does not matter.
    The ``row_number() = 1`` filter lets Spark keep only the latest row of each key
    within every map task before the shuffle (a partial group limit), so replays
    and a key with very many versions are reduced before they move.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = feed.withColumn("_version_rank", F.row_number().over(w))
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def as_of_filter(feed: DataFrame, as_of: dt.datetime | Column | None) -> DataFrame:
    """Rows loaded at or before ``as_of`` (a timezone-aware datetime or a Column)."""
    if as_of is None:
        return feed
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return feed.filter(F.col("loaded_at") <= bound)


RowSelection = Column | Callable[[DataFrame], DataFrame]


def _select_rows(rows: DataFrame, where: RowSelection) -> DataFrame:
    return rows.filter(where) if isinstance(where, Column) else where(rows)


def latest_load_times(feed: DataFrame, key: str = "report_id", order: str = "loaded_at") -> DataFrame:
    """(key, _latest): the greatest ``order`` per key, from the two columns alone."""
    return feed.select(key, order).groupBy(key).agg(F.max(order).alias("_latest"))


def current_reports(feed: DataFrame, as_of: dt.datetime | Column | None = None,
                    where: RowSelection | None = None, many: bool = False) -> DataFrame:
    """Latest version of each report with a six-digit week code and a quantity.

    ``where`` keeps only the latest versions that meet a row condition: a Column, or
    a function narrowing a DataFrame row by row (for example a semi join with a
    list).  It decides on the latest version's own columns, exactly as a filter
    after netting would.  Pass ``many`` with a Column that a large part of the feed meets:
    all versions then move once, those that don't meet it without their values.
    """
    rows = as_of_filter(feed, as_of).select("report_id", "loaded_at", *WEEK_KEYS, "qty")
    rows = rows.filter(is_six_digits("yearweek"))
    if many:  # the other versions only show whether a selected one is the latest
        rows = rows.select("report_id", "loaded_at", *[F.when(where, F.col(c)).alias(c) for c in (*WEEK_KEYS, "qty")])
    if where is None or many:
        return latest_versions(spread(rows, feed.count(), "report_id")).filter(F.col("qty").isNotNull())
    selected = _select_rows(rows, where)
    selected_ids = selected.select("report_id")
    few = is_small(selected_ids, SELECTED_MAX_ROWS)
    latest = latest_load_times(rows.join(F.broadcast(selected_ids), "report_id", "left_semi") if few else rows)
    # The latest selected version of a report is its latest version overall exactly
    # when the report's latest version meets the condition.  Picking it first keeps
    # copies of a hot report out of the join (a partial group limit before the
    # shuffle), and both join sides arrive partitioned by report_id.
    chosen = latest_versions(selected)
    # _latest is the greatest load time of the report, so ">=" means "equal"; an
    # equality would become a second join key and force both sides to re-shuffle
    at_latest = chosen.join(latest, "report_id").filter(F.col("loaded_at") >= F.col("_latest")).drop("_latest")
    return at_latest.filter(F.col("qty").isNotNull())


def net_weekly(feed: DataFrame, as_of: dt.datetime | Column | None = None, where: RowSelection | None = None,
               many: bool = False, deal_by: Sequence[str] = WEEK_KEYS) -> DataFrame:
    """Net weekly volume: (regionid, product, yearweek, volume, n_reports).

    Restatements replace, split deliveries add.  ``n_reports`` counts the distinct
    reports summed into the week (each report appears once after netting).  With
    ``where``, only weeks of the selected latest versions are built (``many``: see ``current_reports``).
    Reports go to tasks by ``deal_by``, some or all of the week's keys; what follows by the same columns needs
    no further shuffle.
    """
    reports = current_reports(feed, as_of, where, many)
    return sum_weeks(spread(reports, feed.count(), *deal_by) if where is None or many else reports)


def sum_weeks(reports: DataFrame) -> DataFrame:
    """Volume and number of reports per region, product and week."""
    return reports.groupBy(*WEEK_KEYS).agg(F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("n_reports"))


def weekly_volumes(feed: DataFrame, where: RowSelection | None = None) -> DataFrame:
    """Net weekly rows without the report count: (regionid, product, yearweek, volume)."""
    return net_weekly(feed, where=where).select(*WEEK_KEYS, "volume")

"""Levels of weekly series: the weeks in which they shift for good, and forecasts from a level that
every new week updates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.functions.scalars import cap, clamp, floor_nonpositive
from seasonflow.functions.weeks import monday_of, week_part, week_string
from seasonflow.operators.netting import SERIES_KEYS, is_six_digits, net_weekly
from seasonflow.operators.segments import cheapest_cuts
from seasonflow.plans.common import net_volumes, table
from seasonflow.plans.feed import plan_week
from seasonflow.plans.outlook import RECENT_WEEKS, weeks_ahead
from seasonflow.plans.seasonality import MAX_QTY, SCOPE
from seasonflow.session import new_publication
from seasonflow.sources.sinks import publish_and_read

MIN_SEGMENT = 26
SEGMENT_COST = 10.0
LEVEL_GAIN, TREND_GAIN, SEASON_GAIN = 0.1, 0.001, 0.2


def usable_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks 01..52 with volumes repaired and capped."""
    return weekly.filter(week_part("yearweek").between(1, 52)).withColumn("volume", cap(floor_nonpositive("volume"), MAX_QTY))


def level_shifts(spark: SparkSession, data_dir: str, min_weeks: int = MIN_SEGMENT, segment_cost: float = SEGMENT_COST) -> DataFrame:
    """Segments of each weekly series between lasting shifts of its level, with the change at each shift.

    A series is one list of at most one entry per week; Spark gathers the lists and medians, Python only finds the cuts.
    """
    def cut(series: pd.Series) -> pd.Series:
        return series.map(lambda values: cheapest_cuts(values, min_weeks, segment_cost))

    cuts = F.pandas_udf(cut, "array<int>").asNondeterministic()  # else the planner runs it once per mention
    # tasks by the number of reports: by size alone, the few bytes of each series would end up in one task
    series = usable_weeks(net_volumes(spark, data_dir, whole_series=True)).groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("yearweek", "volume"))).alias("rows")
    ).withColumn("ends", cuts(F.transform("rows", lambda r: F.ln(r["volume"]))))
    starts = F.slice(F.concat(F.array(F.lit(0)), "ends"), 1, F.size("ends"))
    pieces = F.zip_with(starts, "ends", lambda start, end: F.slice("rows", start + 1, end - start))
    found = series.withColumn("pieces", pieces).withColumn("levels", F.transform("pieces", lambda p: _median(p["volume"])))
    level = F.get("levels", F.col("at"))
    return found.select(*SERIES_KEYS, "levels", F.posexplode("pieces").alias("at", "own")).select(
        *SERIES_KEYS, (F.col("at") + 1).alias("segment"), F.col("own")[0]["yearweek"].alias("first_week"),
        F.element_at("own", -1)["yearweek"].alias("last_week"), F.size("own").cast("bigint").alias("n"), level.alias("level"),
        (level / F.get("levels", F.col("at") - 1) - 1).alias("change"),  # null for the first segment
    )


def _median(values: Column) -> Column:
    """Median of an array; the mean of the middle two when their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _learn(state: Column, row: Column) -> Column:
    """The state after one more week: (level, trend, seasons)."""
    at = row["week"] - 1
    error = row["log_volume"] - (state["level"] + state["trend"] + F.get(state["seasons"], at))
    return _bind(clamp(error, F.lit(-1.0), F.lit(1.0)), lambda r: F.struct(
        (state["level"] + state["trend"] + LEVEL_GAIN * r).alias("level"), (state["trend"] + TREND_GAIN * r).alias("trend"),
        F.transform(state["seasons"], lambda s, i: F.when(i == at, s + SEASON_GAIN * r).otherwise(s)).alias("seasons"),
    ))


def series_states(weekly: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """State of each series after its weekly rows: (keys, n, last_week, state).

    ``known`` holds states from an earlier run, whose rows ``weekly`` leaves out.  Other series start from the median
    of their first 17 rows and get no state before they have as many.
    """
    row = F.struct("yearweek", week_part("yearweek").alias("week"), F.ln("volume").alias("log_volume"))
    series = weekly.groupBy(*SERIES_KEYS).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    start = F.struct(
        _median(F.slice("rows", 1, SCOPE)["log_volume"]).alias("level"), F.lit(0.0).alias("trend"),
        F.array_repeat(F.lit(0.0), 52).alias("seasons"),
    )
    if known is None:
        found = series.filter(F.size("rows") >= SCOPE).withColumns({"n": F.lit(0), "state": start, "last_week": F.lit(None).cast("string")})
    else:
        found = series.join(known.select(*SERIES_KEYS, "n", "last_week", "state"), [*SERIES_KEYS], "full")
        found = found.filter((F.size("rows") >= SCOPE) | F.col("state").isNotNull()).withColumns({
            "rows": F.coalesce("rows", F.slice(F.array(F.struct(F.lit("").alias("yearweek"), F.lit(0).alias("week"), F.lit(0.0).alias("log_volume"))), 1, 0)),
            "state": F.coalesce("state", start), "n": F.coalesce("n", F.lit(0)),
        })
    return found.select(
        *SERIES_KEYS, (F.col("n") + F.size("rows")).alias("n"),
        F.coalesce(F.try_element_at("rows", F.lit(-1))["yearweek"], "last_week").alias("last_week"),
        F.aggregate("rows", F.col("state"), _learn).alias("state"),
    )


def continued_states(feed: DataFrame, planweek: str, previous: DataFrame) -> DataFrame:
    """States at the planning week, going on from those of an earlier run on the same feed.

    Loads since then tell which series changed in weeks that were already learned; these start anew.  All
    others need only their later weeks, so only those are netted.
    """
    until = previous.agg(F.max("loaded_until")).first()[0]
    restated = feed.filter(F.col("loaded_at") > F.lit(until)).select("report_id").distinct()
    # a restated report may have left a week, so all weeks that its versions named count as changed
    changed = feed.filter(is_six_digits("yearweek")).join(restated, "report_id", "left_semi").groupBy(*SERIES_KEYS).agg(
        F.min("yearweek").alias("changed"))
    kept = previous.join(changed, [*SERIES_KEYS], "left").filter(
        (F.col("last_week") < planweek) & (F.col("changed").isNull() | (F.col("changed") > F.col("last_week")))
    ).select(*SERIES_KEYS, "n", "last_week", "state")

    def later(rows: DataFrame) -> DataFrame:
        own = kept.select(*[F.col(k).alias(f"_{k}") for k in SERIES_KEYS], "last_week")
        same = [rows[k] == own[f"_{k}"] for k in SERIES_KEYS]
        return rows.join(own, [*same, rows["yearweek"] <= own["last_week"]], "left_anti")

    return series_states(usable_weeks(net_weekly(feed, where=later)).filter(F.col("yearweek") < planweek), kept)


def smoothed_forecast(spark: SparkSession, data_dir: str, planweek: str | None = None, previous: str | None = None,
                      states: str | None = None) -> DataFrame:
    """Forecast of the 13 weeks from the planning week on, from a level, a trend and seasons per series.

    The states are written to the folder ``states`` (default: a new one among the published tables).  Given as ``previous``
    to a later run on the grown feed, they spare it the weeks already learned; the forecasts are those of a new start.
    """
    planweek = planweek or plan_week(spark, data_dir).first().plan_week
    feed = table(spark, data_dir, "weekly_sellout")
    if previous is None:
        found = series_states(usable_weeks(net_volumes(spark, data_dir)).filter(F.col("yearweek") < planweek))
    else:
        found = continued_states(feed, planweek, spark.read.parquet(previous))
    until = feed.agg(F.max("loaded_at")).first()[0]
    stored = publish_and_read(
        found.withColumn("loaded_until", F.lit(until).cast("timestamp")), states or new_publication(spark, "series_states")
    )
    start, state = F.lit(planweek).cast("string"), F.col("state")
    recent = F.datediff(monday_of(start), monday_of("last_week")) <= 7 * RECENT_WEEKS
    season = F.coalesce(F.get(state["seasons"], week_string("yearweek").cast("int") - 1), F.lit(0.0))
    return stored.filter(recent).select(start.alias("planweek"), *SERIES_KEYS, "state", F.inline(weeks_ahead(start))).select(
        "planweek", *SERIES_KEYS, "yearweek", "horizon",
        F.exp(state["level"] + F.col("horizon") * state["trend"] + season).alias("forecast"),
    )

"""Level shifts: the days on which a publisher's sentiment changed for good, as opposed to daily noise.

A publisher's days are cut into periods so that articles lie close to their
period's mean score, and every further period costs a penalty. The best of all
cuts is found exactly. Articles are reduced to one row for each publisher and
day first, so a task works on a calendar, however many articles there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.times import utc_date
from inkstream.operators import scoring
from inkstream.plans.gold import _lexicon, _scored

PENALTY = 5.0
# Totals closer than this count as equal.
TOLERANCE = 1e-9


def best_periods(count: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """The first day of each period, from each day's number of values, their sum and their squares' sum.

    Of equally good cuts the one with fewer periods wins, then the one whose first different period starts earlier.
    """
    days = len(count)
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (count, total, squares))
    extra = penalty * max(0.0, q[-1] / n[-1] - (s[-1] / n[-1]) ** 2) * np.log(days)
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    for day in range(days - 1, -1, -1):
        ends = np.arange(day + 1, days + 1)
        spread = np.maximum(0.0, q[ends] - q[day] - (s[ends] - s[day]) ** 2 / (n[ends] - n[day]))
        totals = spread + cost[ends] + np.where(ends < days, extra, 0.0)
        good = ends[totals <= totals.min() + TOLERANCE]
        best = good[np.argmin(periods[good])]
        cost[day], periods[day], following[day] = totals[best - day - 1], periods[best] + 1, best
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(days: pd.DataFrame, penalty: float) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = best_periods(*(days[c].to_numpy(float) for c in ("articles", "total", "squares")), penalty)
    period = np.searchsorted(starts, np.arange(len(days)), side="right")
    found = days.groupby(period).agg(source_system=("source_system", "first"), first_day=("day", "first"), last_day=("day", "last"),
                                     articles=("articles", "sum"), total=("total", "sum"))
    found["mean_score"] = found["total"] / found["articles"]
    found["change"] = found["mean_score"].diff()
    return found.drop(columns="total")


def level_shifts(scores: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of even sentiment from scored articles (source_system, publication_date, score); undated ones don't count."""
    daily = (scores.where(F.col("publication_date").isNotNull())
             .groupBy("source_system", utc_date("publication_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("articles"), F.sum("score").alias("total"), F.sum(F.col("score") ** 2).alias("squares")))
    found = daily.groupBy("source_system").applyInPandas(
        lambda days: _periods(days, penalty),
        "source_system string, first_day date, last_day date, articles long, mean_score double, change double")
    # pandas has no null of its own for numbers.
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def sentiment_shifts(spark: SparkSession, root: str, penalty: float = PENALTY) -> DataFrame:
    """The periods between lasting shifts of each publisher's sentiment."""
    return level_shifts(scoring.sentiment(_scored(spark, root), _lexicon(spark, root), carry=("publication_date",)), penalty)

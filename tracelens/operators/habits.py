"""How users and models behave over the days of a trace: how long users stay, which models they use
together, and when a model's load moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.materialize import materialize
from ..session import send_package
from .clean import unique_requests


def user_retention(requests: DataFrame, lost_after: int = 7) -> DataFrame:
    """How long users stay (Kaplan-Meier): one row per number of days from 0 to the longest stay, with at_risk,
    lost, cut_off and retained, the estimated share of users who stay longer.

    A stay runs from a user's first date to the last. Users silent for the trace's last `lost_after` days or
    more are lost; the others' stays are cut off by its end. Requests without a user are ignored.
    """
    seen = requests.where(nonblank("user_id")).groupBy("user_id").agg(F.to_date(F.min("started_at")).alias("first"), F.to_date(F.max("started_at")).alias("last"))
    seen = materialize(seen.where("last IS NOT NULL"))
    end = seen.agg(F.max("last")).first()[0]
    lost = F.date_diff(F.lit(end).cast("date"), "last") >= lost_after
    stays = seen.groupBy(F.date_diff("last", "first").alias("days")).agg(F.count_if(lost).alias("lost"), F.count_if(~lost).alias("cut_off"))
    every = stays.agg(F.max("days").alias("most")).where("most IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "most")).alias("days"))
    rows = every.join(stays, "days", "left").fillna(0)
    # From here on there is one row per day of the longest stay.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at_risk", F.sum(F.col("lost") + F.col("cut_off")).over(longer))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("days", "at_risk", "lost", "cut_off", F.product(1 - F.col("lost") / F.col("at_risk")).over(shorter).alias("retained"))


def models_used_together(requests: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more models that users call on one day: models (sorted), size, baskets, share and lift.

    A basket holds the models that one user called on one date. Sets in at least `least_share` of all
    baskets are found by FP-growth, which spreads the baskets over tasks by their rarest model. `lift`
    compares the share with what independent models would have. Requests without a user are ignored.
    """
    called = requests.where(nonblank("user_id") & F.col("started_at").isNotNull())
    baskets = materialize(called.groupBy("user_id", F.to_date("started_at").alias("date")).agg(F.collect_set("chute_id").alias("items")).select("items"))
    total = baskets.count()
    # The threshold is rounded here: a product such as 0.07 * 100 may lie just above the whole number.
    least = max(math.ceil(round(least_share * total, 6)), 1)
    found = FPGrowth(minSupport=(least - 0.5) / max(total, 1)).fit(baskets).freqItemsets
    found = materialize(found.select(F.array_sort("items").alias("models"), F.col("freq").alias("baskets")))
    alone = found.where(F.size("models") == 1).select(F.col("models")[0].alias("model"), (F.col("baskets") / total).alias("alone"))
    sets = found.where(F.size("models") > 1)
    chance = sets.select("models", F.explode("models").alias("model")).join(alone, "model").groupBy("models").agg(F.product("alone").alias("chance"))
    share = F.col("baskets") / total
    return sets.join(chance, "models").select("models", F.size("models").alias("size"), "baskets", share.alias("share"), (share / F.col("chance")).alias("lift"))


def cheapest_cut(load: np.ndarray, penalty: float) -> tuple[float, list[int]]:
    """The least sum of squared distances from segment means plus `penalty` per segment, and where the segments start."""
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (load, load**2))
    best, start = np.zeros(len(load) + 1), np.zeros(len(load) + 1, dtype=int)
    for end in range(1, len(load) + 1):
        size = end - np.arange(end)
        costs = best[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size + penalty
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    starts, end = [], len(load)
    while end:
        end = int(start[end])
        starts.append(end)
    return float(best[-1]), starts[::-1]


def load_change_points(requests: DataFrame, weight: float = 3.0) -> DataFrame:
    """The levels of each model's daily load: one row per segment of dates with chute_id, first_date, last_date,
    mean_load, change against the segment before, and cost.

    The dates are cut where the squared distances from the segments' means, plus `weight` times the mean load
    times the logarithm of the number of dates for each segment, are least. Requests are counted by Spark; the
    exact cut is found for each model on one number per date.
    """
    send_package(requests.sparkSession)
    daily = materialize(unique_requests(requests).groupBy("chute_id", F.to_date("started_at").alias("date")).agg(F.count(F.lit(1)).alias("load")))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    schema = "chute_id string, first_date date, last_date date, mean_load double, change double, cost double"
    if first is None:
        return requests.sparkSession.createDataFrame([], schema)
    dates = pd.date_range(first, last).date
    series = daily.groupBy("chute_id").agg(F.collect_list(F.datediff("date", F.lit(first))).alias("day"), F.collect_list("load").alias("load"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for model, days, counts in batch.itertuples(index=False):
                load = np.zeros(len(dates))
                load[days] = counts
                cost, starts = cheapest_cut(load, weight * load.mean() * math.log(len(dates)))
                before = None
                for start, end in zip(starts, [*starts[1:], len(dates)]):
                    mean = float(load[start:end].mean())
                    rows.append((model, dates[start], dates[end - 1], mean, None if before is None else mean - before, cost))
                    before = mean
            yield pd.DataFrame(rows, columns=["chute_id", "first_date", "last_date", "mean_load", "change", "cost"])

    return series.mapInPandas(cut, schema)

"""What others need to study or replay the workload: how heavy the tail of the gaps between requests
is, and a copy of the trace that can be published.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import blank_to_null
from ..functions.joins import join_dimension
from ..functions.stats import cumulative, value_counts
from ..session import send_package
from .arrivals import inter_arrival
from .clean import unique_requests, with_duration

CUTOFFS = [10 ** (k / 10) for k in range(-20, 51)]  # seconds


def gap_tail_fit(requests: DataFrame, least_gaps: int = 50) -> DataFrame:
    """Per model, the power law that fits its long gaps best: where the tail begins (`cutoff`), how many
    gaps it holds, its exponent `alpha` and its largest distance from the gaps' own distribution.

    Each of `CUTOFFS` with at least `least_gaps` gaps at or above it, not all equal to it, gives a
    maximum-likelihood exponent; the cutoff with the smallest distance wins, the smaller one if equal.
    Models without such a cutoff have no row.

    Exponents come from sums per model and interval between cutoffs. Distances take one pass over the
    distinct gaps, whose maximum per cutoff is combined before the shuffle.
    """
    counts = cumulative(value_counts(inter_arrival(requests), ["chute_id"], "iat"), ["chute_id"])
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    at = lambda i: F.get(cutoffs, F.col(i))
    interval = F.size(F.filter(cutoffs, lambda c: c <= F.col("value"))) - 1
    sums = (
        counts.withColumn("interval", interval)
        .where("interval >= 0")
        .groupBy("chute_id", "interval")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.ln(F.col("value") / at("interval"))).alias("logs"), F.first("samples").alias("gaps"))
    )
    tails = (
        sums.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("interval"))))
        .groupBy("chute_id", "first")
        .agg(
            F.sum("n").alias("tail_gaps"),
            F.sum(F.col("logs") + F.col("n") * F.ln(at("interval") / at("first"))).alias("logs"),
            F.first("gaps").alias("gaps"),
        )
        .where((F.col("tail_gaps") >= least_gaps) & (F.col("logs") > 0))
    )
    fit = F.struct(at("first").alias("cutoff"), "tail_gaps", (1 + F.col("tail_gaps") / F.col("logs")).alias("alpha"), "gaps")
    fits = tails.groupBy("chute_id").agg(F.collect_list(fit).alias("fits"))  # at most one per cutoff

    reached = F.filter("fits", lambda f: f["cutoff"] <= F.col("value"))
    compared = join_dimension(counts, fits, ["chute_id"], how="inner").select("chute_id", "value", "n", "n_le", F.explode(reached).alias("fit"))
    upto = (F.col("n_le") - F.col("fit.gaps")) / F.col("fit.tail_gaps") + 1
    law = 1 - F.pow(F.col("value") / F.col("fit.cutoff"), 1 - F.col("fit.alpha"))
    off = F.greatest(F.abs(upto - law), F.abs(upto - F.col("n") / F.col("fit.tail_gaps") - law))
    distances = compared.groupBy("chute_id", "fit").agg(F.max(off).alias("distance"))
    best = distances.groupBy("chute_id").agg(F.min(F.struct("distance", "fit")).alias("best"))
    return best.select("chute_id", "best.fit.gaps", "best.fit.cutoff", "best.fit.tail_gaps", "best.fit.alpha", "best.distance")


def pseudonyms(requests: DataFrame, secret: str) -> DataFrame:
    """One row per model and user id: kind ('model' or 'user'), id and alias.

    The alias is a keyed hash (HMAC-SHA256, 128 bits) of kind and id, so one secret always gives an
    id the same alias, and nobody can compute it without the secret. It is made in Python tasks
    because a secret in a Spark expression would show in query plans and event logs.
    """
    send_package(requests.sparkSession)
    key = secret.encode()

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["kind"] + ":" + batch["id"]
            yield batch.assign(alias=[hmac.digest(key, t.encode(), "sha256").hex()[:32] for t in text])

    of = lambda kind, column: requests.select(F.lit(kind).alias("kind"), column.alias("id"))
    ids = of("model", F.col("chute_id")).unionAll(of("user", blank_to_null("user_id")))
    return ids.where("id is not null").distinct().mapInPandas(named, "kind string, id string, alias string")


def release_trace(requests: DataFrame, secret: str, path: str, private_path: str) -> DataFrame:
    """Writes the trace for publication to `path` and returns it as stored.

    Each distinct request becomes a row without its id. Models and users have pseudonyms; a null or empty
    user has none. Starts are seconds since the midnight (UTC) before the trace's first request, so hours
    of the day survive. The pseudonyms and their ids go to `private_path`, which must stay private.
    """
    spark = requests.sparkSession
    pseudonyms(requests, secret).write.parquet(private_path)
    known = spark.read.parquet(private_path)
    alias = lambda kind, column: known.where(F.col("kind") == kind).select(F.col("id").alias(column), F.col("alias").alias(f"{kind}_alias"))
    midnight = requests.agg(F.unix_micros(F.date_trunc("day", F.min("started_at")))).first()[0]
    rows = with_duration(unique_requests(requests))
    rows = join_dimension(join_dimension(rows, alias("model", "chute_id"), ["chute_id"]), alias("user", "user_id"), ["user_id"])
    start = ((F.unix_micros("started_at") - F.lit(midnight)) / 1e6).alias("start_seconds")
    rows.select("model_alias", "user_alias", "function_name", start, "duration", "input_tokens", "output_tokens", "ttft").write.parquet(path)
    return spark.read.parquet(path)

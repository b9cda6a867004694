"""Per-model operators: naming requests from the catalog, model statistics and rankings, chat
classification, size tiers and catalog coverage.

Aggregations group by model after one de-duplication of request ids; Spark combines partial
aggregates on the map side, so a model holding a large share of the trace still spreads its
rows over all tasks until the final, per-model merge of a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import nonblank
from ..functions.joins import join_dimension
from .clean import unique_requests

TRACE_COLUMNS = [
    "invocation_id",
    "chute_id",
    "function_name",
    "user_id",
    "started_at",
    "completed_at",
    "input_tokens",
    "output_tokens",
    "ttft",
]


def attach_model_name(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds model_name after chute_id: the catalog name, else the id itself. Rows are kept
    one for one."""
    named = join_dimension(requests, catalog.select("chute_id", F.col("name").alias("_name")), ["chute_id"])
    cols = [c for c in requests.columns if c != "model_name"]
    at = cols.index("chute_id") + 1
    named = named.withColumn("model_name", F.coalesce("_name", "chute_id"))
    return named.select(*cols[:at], "model_name", *cols[at:])


def replace_model_ids(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """The trace with model_name in the position of chute_id, which is dropped."""
    named = attach_model_name(requests, catalog)
    return named.select([c for c in named.columns if c != "chute_id"])


def unmapped_model_ids(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Model ids the catalog cannot name (absent, or named with the id itself), with their
    request counts (repeats included) and share of all rows."""
    per_model = requests.groupBy("chute_id").agg(F.count(F.lit(1)).alias("requests"))
    named = join_dimension(per_model, catalog.select("chute_id", "name"), ["chute_id"])
    total = F.sum("requests").over(Window.partitionBy())
    return (
        named.withColumn("share", F.col("requests") / total)
        .where(F.col("name").isNull() | (F.col("name") == F.col("chute_id")))
        .select("chute_id", "requests", "share")
    )


def unique_short_names(catalog: DataFrame) -> DataFrame:
    """A unique short label per catalog model: the text after the last '/', with -2, -3, ...
    for later ids (ascending) sharing it, and '-' + id appended where a generated label still
    collides with another label."""
    base = F.substring_index("name", "/", -1)
    d = catalog.withColumn("_base", base)
    d = d.withColumn("_k", F.row_number().over(Window.partitionBy("_base").orderBy("chute_id")))
    d = d.withColumn(
        "_label",
        F.when(F.col("_k") == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("-"), F.col("_k").cast("string"))),
    )
    clash = F.count(F.lit(1)).over(Window.partitionBy("_label")) > 1
    d = d.withColumn(
        "label",
        F.when(clash & (F.col("_k") > 1), F.concat(F.col("_label"), F.lit("-"), F.col("chute_id"))).otherwise(F.col("_label")),
    )
    return d.select("chute_id", "name", "label")


def model_stats(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model: requests, input and output token sums taken independently (null adds 0, -1
    adds -1) and distinct non-empty users, named from the catalog."""
    d = unique_requests(requests)
    stats = d.groupBy("chute_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum("output_tokens"), F.lit(0)).cast("long").alias("output_tokens"),
        F.count_distinct(F.when(nonblank("user_id"), F.col("user_id"))).alias("users"),
    )
    named = join_dimension(stats, catalog.select("chute_id", "name"), ["chute_id"])
    return named.select(
        "chute_id",
        F.coalesce("name", "chute_id").alias("model_name"),
        "requests",
        "input_tokens",
        "output_tokens",
        "users",
    )


SORT_KEYS = {
    "tokens": lambda: F.col("input_tokens") + F.col("output_tokens"),
    "requests": lambda: F.col("requests"),
    "users": lambda: F.col("users"),
}


def top_models(stats: DataFrame, sort_by: str = "tokens", top_n: int = 20) -> DataFrame:
    """model_stats ranked by tokens, requests or users (descending, ties by chute_id), keeping
    ranks 1..top_n (0 keeps all)."""
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {sorted(SORT_KEYS)}")
    key = SORT_KEYS[sort_by]()
    ordered = stats.withColumn("_key", key)
    if top_n > 0:
        ordered = ordered.orderBy(F.desc("_key"), F.asc("chute_id")).limit(top_n)
    w = Window.orderBy(F.desc("_key"), F.asc("chute_id"))
    return ordered.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "chute_id",
        "model_name",
        "requests",
        "input_tokens",
        "output_tokens",
        "users",
    )


def classify_models(requests: DataFrame) -> DataFrame:
    """Chat or non-chat per model. A chat row has function_name exactly 'chat' or 'chat_stream'
    and a non-null input_tokens. A non-chat model is labelled with its most frequent non-empty
    endpoint (ties to the smaller name)."""
    d = unique_requests(requests)
    chat_row = F.col("function_name").isin("chat", "chat_stream") & F.col("input_tokens").isNotNull()
    per_fn = d.groupBy("chute_id", "function_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(chat_row).alias("chat_rows")
    )
    top_fn = F.min_by(
        F.when(nonblank("function_name"), F.col("function_name")),
        F.when(nonblank("function_name"), F.struct((-F.col("rows")).alias("r"), F.col("function_name").alias("f"))),
    )
    per_model = per_fn.groupBy("chute_id").agg(
        F.sum("rows").alias("rows"), F.sum("chat_rows").alias("chat_rows"), top_fn.alias("_top")
    )
    is_chat = F.col("chat_rows") > 0
    return per_model.select(
        "chute_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("chat_rows").cast("long").alias("chat_rows"),
        is_chat.alias("is_chat"),
        F.when(is_chat, F.lit("chat")).otherwise(F.col("_top")).alias("label"),
    )


def classification_summary(classes: DataFrame) -> DataFrame:
    """One row: models, non_chat, kept, total_rows, chat_rows and chat_pct truncated to two
    decimal places."""
    agg = classes.agg(
        F.count(F.lit(1)).alias("models"),
        F.count_if(~F.col("is_chat")).alias("non_chat"),
        F.count_if(F.col("is_chat")).alias("kept"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("chat_rows"), F.lit(0)).cast("long").alias("chat_rows"),
    )
    pct = F.coalesce(F.floor(F.try_divide(F.col("chat_rows") * F.lit(10000), F.col("total_rows"))) / F.lit(100.0), F.lit(0.0))
    return agg.withColumn("chat_pct", pct.cast("double"))


TIERS = [(1_000, "1k"), (10_000, "10k"), (100_000, "100k"), (1_000_000, "1000k")]


def tier_of(requests_col) -> F.Column:
    """Size tier by request count; each name is an exclusive upper bound, 'large' beyond."""
    expr = None
    for bound, name in TIERS:
        expr = F.when(requests_col < bound, F.lit(name)) if expr is None else expr.when(requests_col < bound, F.lit(name))
    return expr.otherwise(F.lit("large"))


def size_tiers(requests: DataFrame) -> DataFrame:
    """Each model (kind 'model') and each non-empty user (kind 'user') with its request count
    and size tier."""
    d = unique_requests(requests)
    models = d.groupBy(F.col("chute_id").alias("entity")).agg(F.count(F.lit(1)).alias("requests")).withColumn(
        "kind", F.lit("model")
    )
    users = (
        d.where(nonblank("user_id"))
        .groupBy(F.col("user_id").alias("entity"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("kind", F.lit("user"))
    )
    both = models.unionByName(users)
    return both.select("kind", "entity", "requests", tier_of(F.col("requests")).alias("tier"))


def relabel_model_traces(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model id in the trace: its unique short label (or the id when the catalog does not
    know it), whether it is known, and its row count (repeats kept)."""
    labels = unique_short_names(catalog).select("chute_id", "label")
    per_model = requests.groupBy("chute_id").agg(F.count(F.lit(1)).alias("requests"))
    named = join_dimension(per_model, labels, ["chute_id"])
    return named.select(
        "chute_id",
        F.coalesce("label", "chute_id").alias("label"),
        F.col("label").isNotNull().alias("known"),
        "requests",
    )

"""Chat formatting of preference pairs: one prompt and two completions with loss masks.

Everything is computed within the row that holds the pair, by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lets import let


def _shared_turns(chosen: Column, rejected: Column) -> Column:
    """Length of the longest common prefix of two conversations."""
    equal = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(equal, F.lit(False))
    return F.when(first_difference == 0, F.least(F.size(chosen), F.size(rejected))).otherwise(first_difference - 1).cast("int")


def _plain(text: Column) -> Column:
    """Text in which nothing reads as the mark of a turn."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _render(turns: Column) -> Column:
    """Each turn as a header line with its role, its text and a closing line."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), F.coalesce(t["text"], F.lit("")), F.lit("\n<|end|>\n"))), "")


def _learned_spans(turns: Column, trained_role: str) -> Column:
    """Character ranges (start, end) of a rendered completion on which loss is taken: the texts of
    the trained role with their closing marks."""
    head, body = lambda t: F.length(_header(t)), lambda t: F.length(F.coalesce(t["text"], F.lit(""))) + len("\n<|end|>\n")
    empty = F.array().cast("array<struct<start:int,end:int>>")
    walked = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + head(t) + body(t)).alias("at"),
            F.when(
                t["role"] == trained_role,
                F.concat(s["spans"], F.array(F.struct((s["at"] + head(t)).alias("start"), (s["at"] + head(t) + body(t)).alias("end")))),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
    )
    return walked["spans"]


def format_preferences(
    pairs: DataFrame, id_column: str = "pair_id", chosen_column: str = "chosen", rejected_column: str = "rejected", trained_role: str = "assistant"
) -> DataFrame:
    """One row per preference pair: id, prompt_turns, prompt, and for each side a completion and
    the character ranges of it on which loss is taken.

    `chosen` and `rejected` are arrays of structs with role and text. Their longest common prefix
    of turns is rendered once, as the prompt; what follows is the completion. The prompt carries no
    loss. A null conversation counts as empty; equal conversations leave two empty completions
    without spans. `<|` inside a text or role is written `<\\|`, so no text can forge a turn. A null
    role is written as `unknown`, a null text as empty. Repeated rows are formatted each; other columns
    are not read.
    """
    turns = lambda c: F.coalesce(
        F.transform(F.col(c), lambda t: F.struct(_plain(t["role"]).alias("role"), _plain(t["text"]).alias("text"))),
        F.array().cast("array<struct<role:string,text:string>>"),
    )
    read = pairs.select(F.col(id_column).alias("_id"), turns(chosen_column).alias("_chosen"), turns(rejected_column).alias("_rejected"))
    after = lambda c, n: F.slice(c, n + 1, F.size(c))

    def formatted(n: Column) -> Column:
        side = lambda c, name: let(
            after(F.col(c), n),
            lambda rest: F.struct(_render(rest).alias("completion"), _learned_spans(rest, trained_role).alias("learned")),
        ).alias(name)
        return F.struct(
            n.alias("prompt_turns"), _render(F.slice("_chosen", F.lit(1), n)).alias("prompt"), side("_chosen", "c"), side("_rejected", "r")
        )

    done = read.select("_id", let(_shared_turns(F.col("_chosen"), F.col("_rejected")), formatted).alias("_f"))
    return done.select(
        F.col("_id").alias(id_column),
        "_f.prompt_turns",
        "_f.prompt",
        F.col("_f.c.completion").alias("chosen_completion"),
        F.col("_f.c.learned").alias("chosen_learned"),
        F.col("_f.r.completion").alias("rejected_completion"),
        F.col("_f.r.learned").alias("rejected_learned"),
    )

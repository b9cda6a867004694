"""Document quality rules: one table of thresholds, compiled into one projection.

Every measure and every verdict is a built-in Spark expression over the text of the same row,
so the whole check is a single scan without a shuffle, however large or skewed the corpus is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lets import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish, as written inside a sentence.
STOP_WORDS = (
    "the of and to in is that for was with as by on are from "
    "der die das und ist nicht von den mit auf für dem sich "
    "le la les de des un une et est que qui dans pour par sur "
    "el los las en es por con para una del se"
).split()


LEAST_STOP_WORDS = 0.02


class Rule(NamedTuple):
    """A measure (a name from `measures`) and the range a good document keeps to."""

    measure: str
    least: float | None
    most: float | None


# Symbols, repeated lines, bullets and ellipses mark menus, tables, markup and spam. The limits
# are wide: a document goes only when a measure is far outside running prose.
RULES = (
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_ratio", LEAST_STOP_WORDS, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window whose words occur again, in order, in the same text."""

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = lambda p, j: F.coalesce(F.get(s, j)["h"] == p["h"], F.lit(False))
            return F.filter(s, lambda p, j: same(p, j - 1) | same(p, j + 1))

        starts = let(placed, twins)
        covered = F.flatten(F.transform(starts, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))
        # Most texts repeat no window; comparing two counts spares them the sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(covered)))

    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3))
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.coalesce(let(windows, repeats), F.lit(0))


def _stop_words(words: Column) -> Column:
    """Number of stop words. Where hardly any listed one occurs, the text may be in a language without a
    list; short words that the text repeats then count, as function words of every language do."""

    def own(short: Column) -> Column:
        same = lambda w, j: F.coalesce(F.get(short, j) == w, F.lit(False))
        return F.size(F.filter(short, lambda w, j: same(w, j - 1) | same(w, j + 1)))

    short = F.array_sort(F.filter(words, lambda w: w.rlike(r"^\p{L}{1,4}$")))
    listed = F.size(F.filter(words, lambda w: w.isin(STOP_WORDS)))
    return let(listed, lambda n: F.when(n >= LEAST_STOP_WORDS * F.size(words), n).otherwise(F.greatest(n, let(short, own))))


def _counts(text: Column) -> Column:
    """Counts over one non-null text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def of_words(words: Column) -> Column:
        def of_lines(rows: Column) -> Column:
            share = lambda pattern: F.size(F.filter(rows, lambda x: x.rlike(pattern)))
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                _stop_words(words).alias("n_stop_words"),
                F.size(rows).alias("n_lines"),
                share(r"^\s*[-*•]").alias("n_bullet_lines"),
                share(r"(\.\.\.|…)\s*$").alias("n_ellipsis_lines"),
            )

        return let(lines, of_lines)

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words)


def measures(counts: Column) -> dict[str, Column]:
    """The ratios that rules refer to; each is null where its denominator is zero."""
    per = lambda part, whole: counts[part] / F.nullif(counts[whole], F.lit(0))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "bullet_line_ratio": per("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": per("n_ellipsis_lines", "n_lines"),
    }


def quality(text: Column, rules: tuple[Rule, ...] = RULES, least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """Counts and verdict for a text, as one struct column.

    `base_failed` marks texts under `least_words` words, or with more than the share
    `most_repeated` of their words in repeated three-word windows. `failed_rules` names every
    measure outside its range. `kept` is true when nothing failed. A null text counts as empty;
    an empty text has zero counts and fails the base test.
    """

    def judged(c: Column) -> Column:
        values = measures(c)
        base = (c["n_words"] < least_words) | (c["n_repeat_words"] > most_repeated * c["n_words"])
        outside = [
            F.when(
                (F.lit(False) if r.least is None else values[r.measure] < r.least)
                | (F.lit(False) if r.most is None else values[r.measure] > r.most),
                F.lit(r.measure),
            )
            for r in rules
        ]
        counts = [c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return let(
            F.array_compact(F.array(*outside)),
            lambda failed: F.struct(
                *counts, base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules")
            ),
        )

    return let(_counts(F.coalesce(text, F.lit(""))), judged)


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """One row per document: its id, its counts and whether the rules keep it.

    Other columns of `docs` are not read. Repeated rows and null ids are judged like any other.
    """
    judged = docs.select(F.col(id_column), quality(F.col(text_column), **limits).alias("_q"))
    return judged.select(id_column, "_q.*")


def keep_good(docs: DataFrame, text_column: str = "text", **limits) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""
    return docs.where(quality(F.col(text_column), **limits)["kept"])

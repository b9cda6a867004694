"""Language identification by compression.

Text compresses best with a dictionary of its own language. For every language a Zstandard
raw-content dictionary is joined from excerpts of labelled documents. A text, reduced to its words in
lower case, is cut into blocks, each block is encoded with every dictionary, and the language whose
blocks take the fewest bytes in all wins. Blocks keep a long text from becoming its own dictionary,
so all of it counts.

Excerpts are picked by one aggregation whose result is bounded for each language; texts are judged
where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..session import send_package

EXCERPTS = 512
EXCERPT_CHARS = 1 << 10
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 12
LEVEL = 6
LEAST_MARGIN = 0.01
UNKNOWN = "und"


def only_words(text: Column) -> Column:
    """Letters in lower case, with one space for anything between them."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def learn_excerpts(
    labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS
) -> DataFrame:
    """For each language at most `excerpts` pieces of text (lang, slot, excerpt), of `chars` characters each.

    Texts are dealt into as many slots as excerpts wanted; each slot keeps the text with the smallest
    hash, so a language holding most of the rows is aggregated before anything is shuffled. The piece
    starts at a place in the text that the hash picks. Rows without a text or a language are left out.
    """
    text, rank = F.col("_words"), F.xxhash64("_words")
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    cut = F.substring(text, (F.pmod(rank, room) + 1).cast("int"), F.lit(chars))
    known = labelled.select(F.col(lang_column).alias("lang"), only_words(F.col(text_column)).alias("_words"))
    known = known.where("lang is not null and trim(_words) != ''")
    slots = known.select("lang", F.pmod(rank, F.lit(excerpts)).alias("slot"), rank.alias("rank"), cut.alias("excerpt"))
    return slots.groupBy("lang", "slot").agg(F.min(F.struct("rank", "excerpt")).alias("first")).select("lang", "slot", "first.excerpt")


class LanguageModel:
    """One dictionary per language, made from its sample of words."""

    def __init__(self, samples: dict[str, bytes], level: int = LEVEL) -> None:
        self.languages = sorted(samples)
        self.encoders = []
        for language in self.languages:
            words = zstandard.ZstdCompressionDict(samples[language][:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.encoders.append(zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        """Bytes that the whole text takes with each language's dictionary."""
        data = memoryview(text.encode("utf-8", "replace"))
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(encoder.compress(b)) for b in blocks) for encoder in self.encoders]

    def best(self, text: str) -> tuple[str, float]:
        """The language with the smallest encoding (of equal ones the first by name), and the margin:
        the share of bytes it saves against the next."""
        sizes = self.sizes(text)
        winner = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != winner), default=0)
        return self.languages[winner], 1 - sizes[winner] / second if second else 1.0


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    least_margin: float = LEAST_MARGIN,
) -> DataFrame:
    """One row per document: id, language, score (0 to 1) and accepted.

    `language` is the closest of the languages in `labelled`. `score` is the margin by which it won;
    `accepted` is false where that is under `least_margin`, so the text may as well be in the next
    language, in a mix of both or in none of those learned. Null texts, texts without any letter, and
    all texts when nothing could be learned, get 'und', 0 and false. Repeated rows are judged alike;
    other columns of `docs` are not read.
    """
    send_package(docs.sparkSession)
    found = materialize(learn_excerpts(labelled, text_column, lang_column)).toPandas()
    samples = {lang: " ".join(rows["excerpt"]).encode() for lang, rows in found.sort_values(["lang", "slot"]).groupby("lang")}
    sent = docs.sparkSession.sparkContext.broadcast(samples)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(sent.value)
        for batch in batches:
            best = [model.best(t) if t is not None else (UNKNOWN, 0.0) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "language": [b[0] for b in best], "score": [b[1] for b in best]})

    readable = F.when(F.col(text_column).rlike(r"\p{L}") & F.lit(bool(samples)), only_words(F.col(text_column)))
    read = docs.select(F.col(id_column).alias("id"), readable.alias("text"))
    done = read.mapInPandas(judged, f"id {read.schema['id'].dataType.simpleString()}, language string, score double")
    return done.select(
        F.col("id").alias(id_column), "language", "score", ((F.col("language") != UNKNOWN) & (F.col("score") >= least_margin)).alias("accepted")
    )

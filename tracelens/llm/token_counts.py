"""Exact token counts of whole texts, huge ones included, in bounded memory.

A text up to `CHUNK` characters is cut at single spaces between words, where no token of a
byte-level vocabulary can cross, and each different piece is encoded once per worker. A longer
text is encoded in overlapping chunks with offsets. Neighbouring chunks are spliced at a word
boundary that both report: splitting into words runs from left to right and looks ahead a few
characters only, so from a boundary that both share they agree with the whole text. Where an
overlap holds no common boundary, it is widened until there is one or the text ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import send_package

CHUNK = 1 << 16
OVERLAP = 1 << 9
# Characters before a chunk's end whose word boundaries a longer text could still move: the
# longest look-ahead of the split pattern, or a special token cut by the chunk's end.
UNSURE = 32
KNOWN_PIECES = 400_000

# A space with a character on both sides that every splitter takes for neither space nor control.
_SOLID = r"[^\s\x00-\x20\x7f-\xa0\u180e\u200b\ufeff]"
_CUT = re.compile(f"(?<={_SOLID}) (?={_SOLID})")

# A word of ASCII letters and what may end a clause after it are always split apart, and their bytes
# stand for themselves in a byte-level vocabulary, in which Ġ stands for a space.
_PLAIN = re.compile(r"([A-Za-z]+)([.,!]*)")


class TokenCounter:
    """Counts tokens with a tokenizer file of the `tokenizers` library (byte-level BPE), without
    truncation, padding or added special tokens. Special strings in a text count as one token, as
    the library has it by default."""

    def __init__(self, path: str | None = None, definition: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition) if definition else Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) or self.tokenizer.normalizer:
            raise ValueError("counting in pieces needs a byte-level tokenizer without a normalizer")
        self.chunk, self.overlap = chunk, max(overlap, 2 * UNSURE)
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}

    def _learn(self, known: dict[str, int], pieces: set[str], lead: str) -> None:
        new = [p for p in pieces if p not in known]
        if len(known) + len(new) > KNOWN_PIECES:
            known.clear()
            new = list(pieces)
        rest, split, mark = [], self.tokenizer.model.tokenize, "Ġ" if lead else ""
        for piece in new:
            if plain := _PLAIN.fullmatch(piece):
                known[piece] = len(split(mark + plain[1])) + (len(split(plain[2])) if plain[2] else 0)
            else:
                rest.append(piece)
        for at in range(0, len(rest), 4096):
            part = rest[at : at + 4096]
            for piece, e in zip(part, self.tokenizer.encode_batch_fast([lead + p for p in part], add_special_tokens=False)):
                known[piece] = len(e)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        cut = [_CUT.split(t) if len(t) <= self.chunk else None for t in texts]
        self._learn(self.first, {c[0] for c in cut if c}, "")
        self._learn(self.later, {p for c in cut if c for p in c[1:]}, " ")
        first, later = self.first, self.later
        return [self.count_long(t) if c is None else first[c[0]] + sum(map(later.__getitem__, c[1:])) for t, c in zip(texts, cut)]

    def _ends(self, text: str, start: int, end: int) -> dict[int, int]:
        """For text[start:end]: tokens up to each word boundary, keyed by its offset in the text."""
        e = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        words, offsets = e.word_ids, e.offsets
        ends = {start + offsets[i][1]: i + 1 for i in range(len(words) - 1) if words[i] != words[i + 1]}
        return ends | {end: len(words)}

    def count_long(self, text: str) -> int:
        """Number of tokens of a text, encoded in overlapping chunks."""
        size = len(text)
        end = min(self.chunk, size)
        here, counted, since = self._ends(text, 0, end), 0, 0
        while end < size:
            overlap = self.overlap
            while True:
                # Widening reaches back to the last splice and forward to the end of the text.
                start, stop = max(since, end - overlap), min(end - overlap + max(self.chunk, 2 * overlap), size)
                there = self._ends(text, start, stop)
                common = [p for p in here if max(start, since) < p <= end - UNSURE and p in there]
                if common:
                    break
                if start == since:
                    here, end = self._ends(text, since, stop), stop
                    if end == size:
                        return counted + here[end]
                    overlap = self.overlap
                else:
                    overlap *= 2
            splice = max(common)
            counted += here[splice] - here.get(since, 0)
            here, since, end = there, splice, stop
        return counted + here[end] - here.get(since, 0)


def count_tokens(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    `tokenizer` is the path of a tokenizer file, read once by Spark's driver and sent with the
    tasks. Null texts count as empty. Repeated rows are counted each; other columns are not read.
    """
    send_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(definition=definition.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": counter.count(list(part["text"]))})

    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = read.schema["id"].dataType.simpleString()
    done = read.mapInPandas(counted, f"id {kind}, n_bytes long, n_tokens long")
    return done.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

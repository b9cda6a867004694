"""Finding benchmark passages in documents, also when they were lightly edited.

If a text holds a passage of m characters with at most k edits, the two share at least
m - q + 1 - k*q character q-grams whose diagonals (text position minus passage position) differ
by at most k. Shared q-grams are therefore counted in diagonal bands that overlap by half; only
bands that reach the bound are aligned, within the band. Case, punctuation and spacing don't
count.

Documents stay where they are: each block of benchmark passages, of bounded size, is sent to
all tasks, so no key, however frequent, gathers rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import send_package
from .textarrays import folded, groups_of, span_hashes

GRAM = 10
EDITS = 0.07
LONGEST = 400  # longer passages are cut into pieces of this length at most
BLOCK_CHARS = 1 << 22
FILTER_BITS = 22


def _squeezed(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded codes with every run of other characters reduced to one space (code 1), the position
    of each kept code in the joined texts, and where each text starts among the kept codes. `gap`
    zeros part the texts."""
    codes, starts = folded(texts, gap)
    inside = np.ones(len(codes), dtype=bool)
    inside[(starts[1:, None] - 1 - np.arange(gap)).ravel()] = False
    letter = codes > 0
    space = inside & ~letter & np.concatenate(([False], letter[:-1]))
    kept = np.flatnonzero(letter | space | ~inside)
    return np.where(space, np.uint32(1), codes)[kept], kept, np.searchsorted(kept, starts)


class PassageIndex:
    """The q-grams of a block of passages, and the search for edited copies of them."""

    def __init__(self, ids: list, texts: list[str], gram: int = GRAM, edits: float = EDITS) -> None:
        self.gram, pieces, self.owner = gram, [], []
        codes, _, starts = _squeezed(texts, 1)
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            item = codes[a : b - 1]
            item = item[:-1] if len(item) and item[-1] == 1 else item
            if len(item) >= gram:
                parts = np.array_split(item, -(-len(item) // LONGEST))
                pieces += parts
                self.owner += [ids[i]] * len(parts)
        self.size = np.array([len(p) for p in pieces], dtype=np.int64)
        # The budget stays small enough for the bound below to ask for one shared q-gram at least.
        self.budget = np.minimum((self.size * edits).astype(np.int64), (self.size - gram) // gram)
        self.needed = self.size - gram + 1 - self.budget * gram
        self.step = int(self.budget.max(initial=0)) + 1
        width = int(self.size.max(initial=0))
        self.items = np.zeros((len(pieces), width), dtype=np.uint32)
        for i, p in enumerate(pieces):
            self.items[i, : len(p)] = p
        flat = np.concatenate([*pieces, np.zeros(0, dtype=np.uint32)])
        first = np.concatenate(([0], np.cumsum(self.size)))[:-1]
        grams = self.size - gram + 1
        piece = np.repeat(np.arange(len(pieces)), grams)
        place = np.arange(len(piece)) - np.repeat(np.concatenate(([0], np.cumsum(grams)))[:-1], grams)
        at = first[piece] + place
        hashes = span_hashes(flat, at, at + gram)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.piece, self.place = hashes[order], piece[order], place[order]
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def _bands(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, piece, first diagonal) of every band with enough shared q-grams. Bands are laid out
        from the start of each text, so what is found in a text doesn't depend on its neighbours."""
        at = np.arange(max(len(codes) - self.gram + 1, 0))
        hashes = span_hashes(codes, at, at + self.gram)
        hit = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[hit], "left")
        times = np.searchsorted(self.hashes, hashes[hit], "right") - low
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(times)))[:-1], times) + np.arange(times.sum())
        width = self.items.shape[1]
        text = np.searchsorted(starts, hit, "right") - 1
        first = np.concatenate(([0], np.cumsum((np.diff(starts) + width) // self.step + 2)))
        piece, diagonal = self.piece[entry], np.repeat(hit - starts[text], times) - self.place[entry]
        band = np.repeat(first[text], times) + (diagonal + width) // self.step + 1  # shifted, so never negative
        keys = np.concatenate((band, band - 1)) * len(self.size) + np.concatenate((piece, piece))
        keys, counts = np.unique(keys, return_counts=True)
        keys = keys[counts >= self.needed[keys % len(self.size)]]
        band = keys // len(self.size)
        text = np.searchsorted(first, band, "right") - 1
        return text, keys % len(self.size), starts[text] + (band - first[text] - 1) * self.step - width

    def _align(self, codes: np.ndarray, piece: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each diagonal of the band on which a match can end: the least edits between the piece and
        the text up to there, and the diagonal on which that match starts, the last one if several do."""
        offsets = np.arange(2 * self.step, dtype=np.int32)
        edit = np.int32(len(offsets))  # a cost is edits * edit + how far the start is from the last diagonal
        cost = np.tile(offsets[::-1], (len(piece), 1))
        ends = np.zeros_like(cost)
        for i in range(self.items.shape[1]):
            at = diagonal[:, None] + offsets + i
            text = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], 0)
            kept = cost + (text != self.items[piece, i][:, None]) * edit
            kept[:, :-1] = np.minimum(kept[:, :-1], cost[:, 1:] + edit)
            cost = np.minimum.accumulate(kept - offsets * edit, axis=1) + offsets * edit
            done = self.size[piece] == i + 1
            ends[done] = cost[done]
        return ends // edit, len(offsets) - 1 - ends % edit

    def search(self, texts: list[str]) -> list[tuple[int, object, int, int, int]]:
        """(text number, passage id, start, end, edits) of every passage found; characters of the
        text. Of matches of one passage that overlap, the one with the fewest edits counts."""
        if not len(self.size):
            return []
        codes, kept, starts = _squeezed(texts, self.step)
        bands = self._bands(codes, starts)
        matches = [np.zeros((0, 5), dtype=np.int64)]
        for at in range(0, len(bands[0]), 512):
            text, piece, diagonal = (b[at : at + 512] for b in bands)
            edits, begin = self._align(codes, piece, diagonal)
            good = edits <= self.budget[piece][:, None]
            # A band can hold several copies of a short passage: each has its own lowest point.
            good[:, 1:] &= edits[:, 1:] <= edits[:, :-1]
            good[:, :-1] &= edits[:, :-1] <= edits[:, 1:]
            row, last = np.nonzero(good)
            text, piece, diagonal = text[row], piece[row], diagonal[row]
            start = np.maximum(diagonal + begin[row, last], starts[text])
            end = np.minimum(diagonal + last + self.size[piece], starts[text + 1] - self.step)
            match = np.column_stack((edits[row, last], end, -start, text, piece))
            matches.append(match[start < end])  # the others lie in a neighbouring text
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for edits, end, start, text, piece in np.unique(np.concatenate(matches), axis=0).tolist():
            spans = found[text, piece]  # apart from each other and in order
            i = bisect_left(spans, (end,))
            if i == 0 or spans[i - 1][1] <= -start:
                spans.insert(i, (-start, end, edits))
        base = np.concatenate(([0], np.cumsum([len(t) + self.step for t in texts])))
        return [
            (text, self.owner[piece], int(kept[a] - base[text]), int(kept[b - 1] + 1 - base[text]), edits)
            for (text, piece), spans in found.items()
            for a, b, edits in spans
        ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    gram: int = GRAM,
    edits: float = EDITS,
) -> DataFrame:
    """One row per copy of a benchmark passage in a document: document id, item_id, start, end, edits.

    `start` and `end` are characters of the document's text. A passage is found when letters and
    digits agree but for a share `edits` of insertions, deletions and replacements. A passage over
    `LONGEST` characters counts piece by piece, so long quotes from it are found too. Null texts
    count as empty; passages with fewer than `gram` letters and digits are too short to tell and
    find nothing. Repeated documents and passages are reported each, and so is every copy within a
    document; of copies that overlap, the one with the fewest edits counts. No match gives no row.
    """
    send_package(docs.sparkSession)
    items = benchmark.select(F.col(item_column).alias("item"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    read = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kinds = [f.dataType.simpleString() for f in (read.schema["id"], items.schema["item"])]
    schema = f"id {kinds[0]}, item {kinds[1]}, start long, end long, edits int"

    def in_block(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(([r.item for r in rows], [r.text for r in rows]))

        def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(*sent.value, gram=gram, edits=edits)
            for batch in batches:
                ids, texts = list(batch["id"]), list(batch["text"])
                for part in groups_of(texts):
                    rows = [(ids[part][t], *rest) for t, *rest in index.search(texts[part])]
                    yield pd.DataFrame(rows, columns=["id", "item", "start", "end", "edits"])

        return read.mapInPandas(searched, schema)

    found = reduce(DataFrame.unionAll, [in_block(b) for b in range(blocks)])
    return found.withColumnsRenamed({"id": id_column, "item": "item_id"})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **columns) -> DataFrame:
    """The rows of `docs` in which no benchmark passage was found, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_column, **columns).select(F.col(id_column).alias("_leak")).distinct()
    return docs.join(leaks, docs[id_column].eqNullSafe(F.col("_leak")), "left_anti")

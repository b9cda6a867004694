"""Alignment of two tokenizers' tokens over the same text.

Tokens of A and B are cut into groups at the byte offsets where tokens of both end; tokens of one
group are linked.

1. Texts are cut at single spaces and line feeds between words, where both vocabularies always start
   a token. Equal pieces of a block of documents are tokenized and aligned once.
2. Pieces are merged in lockstep: one vector holds the position in A and one that in B for all
   pieces. Each step moves them past the token that ends first, or past both where they end together,
   emits these cuts with their links, and drops the pieces that are done.
3. How many documents hold a pair of ids linked is counted within each block, then summed by Spark
   over all blocks, and the sums go back to the blocks that hold the pair. A block's documents then
   need nothing but their pieces.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..session import send_package
from .textarrays import groups_of
from .textids import id_text, id_value

BLOCK_CHARS = 1 << 22
PAIR = 1 << 32  # a pair of ids is one number: A id * PAIR + B id

# The splitter that byte-level vocabularies use, as a tokenizer file names it and as a pattern.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A character that no splitter takes for a space, a control or the mark that stands for a space.
_SOLID = r"[^\s\x00-\x20\x7f-\xa0᠎​▁﻿]"
_LATIN = re.compile("[\n -~\u00a1-\u024f]*")
_CUT = re.compile(f"(?<={_SOLID})(?=[ \n]{_SOLID})")
_PIECE = re.compile(f"[ \n]{_SOLID}(?:.*{_SOLID})?", re.DOTALL)


class Tokens(NamedTuple):
    """Ids of all pieces' tokens, one piece after the other; piece i has those from bounds[i] on."""

    ids: np.ndarray
    bounds: np.ndarray


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for
    themselves, the others for 256 and up in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A: byte-level BPE of the `tokenizers` library, B: a `sentencepiece` model with byte fallback that
    puts a space before a text. Special strings inside texts are plain text.

    Where A's ids follow the order of its merges, `tiktoken` gives the same tokens several times faster.
    It is used for Latin text only, on which all versions of Unicode agree.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        of, rules = byte_level_bytes(), json.loads(definition)
        added = {t["id"] for t in rules.get("added_tokens", [])}
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [names[i].encode() if i in added else bytes(map(of.get, names.get(i, ""))) for i in range(max(names) + 1)]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in known], dtype=np.int64) for known in (self.a_bytes, self.b_bytes))

        vocabulary = rules["model"]["vocab"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in rules["model"]["merges"]]
        self.fast = None
        if rules["pre_tokenizer"] == BYTE_LEVEL and all(vocabulary[m] == 256 + i for i, m in enumerate(merged)):
            ranks = {self.a_bytes[i]: i for i in vocabulary.values() if i not in added}
            self.fast = Encoding("same", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, text: str) -> list[int]:
        return self.a.encode(text, add_special_tokens=False).ids

    def encode_b(self, text: str) -> list[int]:
        """Tokens of a text that starts with a space or a line feed."""
        return self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def _together(self, pieces: list[str]) -> tuple[Tokens, Tokens] | None:
        """Tokens of pieces that start and end a word, tokenized as one text; None if bytes got lost."""
        text, out = "".join(pieces), []
        data = text.encode()
        ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), dtype=np.int64, count=len(pieces)))
        encode = self.fast.encode_ordinary if self.fast and _LATIN.fullmatch(text) else self.encode_a
        for ids, known, sizes in ((encode(text), self.a_bytes, self.a_sizes), (self.encode_b(text), self.b_bytes, self.b_sizes)):
            if b"".join(map(known.__getitem__, ids)) != data:
                return None
            found = np.array(ids, dtype=np.int64)
            stops = np.cumsum(sizes[found])
            last = np.searchsorted(stops, ends)
            if (stops[last] != ends).any():
                return None
            out.append(Tokens(found, np.append(0, last + 1)))
        return out[0], out[1]

    def _alone(self, piece: str) -> tuple[list[int], list[int]] | None:
        a, b = self.encode_a(piece), self.encode_b(piece)
        same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == piece.encode()
        return (a, b) if same else None

    def tokenize(self, pieces: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """The place of each piece in the token lists, or -1 where the bytes of A or B differ from it."""
        place, parts, held = np.full(len(pieces), -1), [], 0
        plain = [i for i, p in enumerate(pieces) if _PIECE.fullmatch(p)]
        latin = [bool(_LATIN.fullmatch(pieces[i])) for i in plain]
        rest = set(range(len(pieces))).difference(plain)
        for kind in (True, False):
            same = [i for i, is_latin in zip(plain, latin) if is_latin == kind]
            for run in (same[at : at + 8192] for at in range(0, len(same), 8192)):
                if found := self._together([pieces[i] for i in run]):
                    place[run] = np.arange(held, held + len(run))
                    held += len(run)
                    parts.append(found)
                else:
                    rest.update(run)
        for i in sorted(rest):
            if found := self._alone(pieces[i]):
                place[i], held = held, held + 1
                parts.append(tuple(Tokens(np.array(ids, dtype=np.int64), np.array([0, len(ids)])) for ids in found))
        return place, _joined([a for a, _ in parts]), _joined([b for _, b in parts])


@functools.lru_cache(maxsize=1)
def worker_tokenizers(definition: str, model: bytes) -> TokenizerPair:
    """The tokenizers of a Python worker, which serves many tasks one after the other."""
    return TokenizerPair(definition, model)


def _joined(parts: list[Tokens]) -> Tokens:
    sizes = [np.diff(p.bounds) for p in parts]
    bounds = np.cumsum(np.concatenate([np.zeros(1, dtype=np.int64), *sizes]))
    return Tokens(np.concatenate([np.zeros(0, dtype=np.int64), *[p.ids for p in parts]]), bounds)


class Alignment(NamedTuple):
    """Groups, in no order: their piece and the ranges of their A and B tokens; links: piece and pair."""

    piece: np.ndarray
    ranges: np.ndarray
    link_piece: np.ndarray
    link_pair: np.ndarray


def merge_in_lockstep(a: Tokens, b: Tokens, a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Aligns all pieces at once; `a_ends` and `b_ends` are the byte offsets where tokens end, counted from
    the first piece on."""
    lane = np.flatnonzero(np.diff(a.bounds))
    at_a, at_b, stop = a.bounds[lane], b.bounds[lane], a.bounds[lane + 1]
    from_a, from_b = at_a.copy(), at_b.copy()
    cuts, links = [], []
    while len(lane):
        end_a, end_b = a_ends[at_a], b_ends[at_b]
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        cut = np.flatnonzero(end_a == end_b)
        ranges = np.column_stack((from_a[cut], at_a[cut], from_b[cut], at_b[cut]))
        cuts.append((lane[cut], ranges))
        wide = ranges[:, 3] - ranges[:, 2]
        many = (ranges[:, 1] - ranges[:, 0]) * wide
        group = np.repeat(np.arange(len(cut)), many)
        place = np.arange(len(group)) - np.repeat(np.cumsum(many) - many, many)
        link_a, link_b = ranges[group, 0] + place // wide[group], ranges[group, 2] + place % wide[group]
        links.append((lane[cut][group], a.ids[link_a] * PAIR + b.ids[link_b]))
        from_a[cut], from_b[cut] = at_a[cut], at_b[cut]
        if (done := at_a == stop).any():
            lane, at_a, at_b, stop, from_a, from_b = (x[~done] for x in (lane, at_a, at_b, stop, from_a, from_b))
    none = np.zeros(0, dtype=np.int64)
    joined = lambda parts, empty: np.concatenate([*parts, empty])
    return Alignment(
        joined([c[0] for c in cuts], none), joined([c[1] for c in cuts], none.reshape(0, 4)), joined([x[0] for x in links], none), joined([x[1] for x in links], none)
    )


class _Numbers(dict):
    """Numbers keys from 0 on, in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1])))
    return values[first], np.diff(np.append(first, len(values)))


def _unpacked(pieces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's different pieces and how often it holds each."""
    steps, times = np.frombuffer(zstandard.decompress(pieces), dtype=np.uint32).astype(np.int64).reshape(2, -1)
    return np.cumsum(steps), times


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at `starts`, one range after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _spelled(a: Tokens, b: Tokens, ranges: np.ndarray) -> list[str]:
    """The groups of each piece as text: A ids, a bar, B ids and a semicolon. `ranges` is in order."""
    words = np.empty(len(a.ids) + len(b.ids), dtype=object)
    for tokens, start, stop, before, end in ((a.ids, 0, 1, ranges[:, 2], "|"), (b.ids, 2, 3, ranges[:, 1], ";")):
        known, name = np.unique(tokens, return_inverse=True)
        inside, last = (np.array([f"{i}{mark}" for i in known.tolist()] + [""], dtype=object) for mark in (",", end))
        spelled = inside[name]
        spelled[ranges[:, stop] - 1] = last[name[ranges[:, stop] - 1]]
        words[np.arange(len(tokens)) + np.repeat(before, ranges[:, stop] - ranges[:, start])] = spelled
    words, bounds = words.tolist(), (a.bounds + b.bounds).tolist()
    return ["".join(words[x:y]) for x, y in zip(bounds[:-1], bounds[1:])]


def align_block(tokenizers: TokenizerPair, texts: list[str | None]) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Counts, digest and pieces of each text, and the block's tables: `pairs` with the number of `texts`
    that hold each, and the numbers of the pairs linked in each piece (`links`, from `starts` on)."""
    known, codes = _Numbers(), []
    for text in texts:
        cut = _CUT.split(" " + text) if text else []
        codes.append(np.fromiter(map(known.__getitem__, cut), dtype=np.int64, count=len(cut)))
    place, a, b = tokenizers.tokenize(list(known))
    codes = [place[c] for c in codes]
    codes = [c if len(c) and c.min() >= 0 else c[:0] for c in codes]
    found = merge_in_lockstep(a, b, np.cumsum(tokenizers.a_sizes[a.ids]), np.cumsum(tokenizers.b_sizes[b.ids]))

    order, size = np.argsort(found.ranges[:, 0]), len(a.bounds) - 1
    names = _spelled(a, b, found.ranges[order])
    per_piece = {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.bincount(found.piece, minlength=size),
        "n_links": np.bincount(found.link_piece, minlength=size),
    }
    out = {name: [int(count[c].sum()) for c in codes] for name, count in per_piece.items()}
    spelled = ("".join(map(names.__getitem__, c.tolist()))[:-1] for c in codes)
    out["groups_sha256"] = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled]

    held = [_distinct(c) for c in codes]
    pack = zstandard.ZstdCompressor(level=1).compress
    out["pieces"] = [pack(np.concatenate((np.diff(piece, prepend=0), times)).astype(np.uint32).tobytes()) for piece, times in held]
    order = np.argsort(found.link_piece, kind="stable")
    pairs, number = np.unique(found.link_pair[order], return_inverse=True)
    starts = np.searchsorted(found.link_piece[order], np.arange(size + 1))
    in_texts = np.zeros(len(pairs), dtype=np.int64)
    for piece, _ in held:
        seen = np.zeros(len(pairs), dtype=bool)
        seen[number[_spread(starts[piece], starts[piece + 1] - starts[piece])]] = True
        in_texts += seen
    return pd.DataFrame(out), {"pairs": pairs, "texts": in_texts, "starts": starts, "links": number}


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DIGEST = "groups_sha256"


def align_tokens(docs: DataFrame, tokenizer: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    `tokenizer` and `model` are the paths of A's and B's files, read once by Spark's driver. The count of a
    pair of ids is the number of documents that hold it linked, equal documents included. `count_sum` adds
    up the counts of a document's links; `n_best` counts the links whose count is the highest of their A
    id. The digest is that of the groups as text, `a1,a2|b1;a3|b2,b3`, in lower-case hex. Null and empty
    texts, and those whose bytes either tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows and null ids are kept; other columns are not read.
    """
    spark = docs.sparkSession
    send_package(spark)
    with open(tokenizer, encoding="utf-8") as a, open(model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, block = worker_tokenizers(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = list(batch["text"])
            for part in groups_of(texts, BLOCK_CHARS):
                found, table = align_block(tokenizers, texts[part])
                packed = {name: [values.astype(np.int64).tobytes()] for name, values in table.items()}
                rows = pd.concat([pd.DataFrame(packed), found.assign(id=batch["id"].iloc[part].to_numpy())])
                yield rows.assign(block=block)[[*columns]]
                block += 1

    columns = {"block": "long", "id": "string"} | dict.fromkeys(COUNTS, "double") | {DIGEST: "string"}
    columns |= dict.fromkeys(["pieces", "pairs", "texts", "starts", "links"], "binary")
    read = docs.select(id_text(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    stored = materialize(read.mapInPandas(aligned, ", ".join(f"{c} {t}" for c, t in columns.items())))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs, texts = (np.frombuffer(x, dtype=np.int64) for x in (row.pairs, row.texts))
                yield pd.DataFrame({"block": row.block, "place": np.arange(len(pairs)), "pair": pairs, "texts": texts})

    tables = stored.where("pairs is not null")
    pairs = tables.select("block", "pairs", "texts").mapInPandas(listed, "block long, place long, pair long, texts long")
    # An A id has at most as many pairs as B has ids.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    totals = pairs.groupBy("pair").agg(F.sum("texts").alias("total")).withColumn("best", F.col("total") == F.max("total").over(of_a))
    values = pairs.join(totals, "pair").select("block", F.lit(1).alias("step"), "place", "total", "best")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[["block", "step"]].to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
            for rows in (batch.iloc[x:y] for x, y in zip(bounds[:-1], bounds[1:])):
                step = rows["step"].iloc[0]
                if step == 0:
                    starts, links = (np.frombuffer(rows[c].iloc[0], dtype=np.int64) for c in ("starts", "links"))
                    of_pair, of_piece = np.zeros((links.max(initial=-1) + 1, 2), dtype=np.int64), None
                elif step == 1:
                    of_pair[rows["place"].to_numpy(dtype=np.int64)] = rows[["best", "total"]].to_numpy(dtype=np.int64)
                else:
                    if of_piece is None:
                        sums = np.concatenate((np.zeros((1, 2), dtype=np.int64), np.cumsum(of_pair[links], axis=0)))
                        of_piece = sums[starts[1:]] - sums[starts[:-1]]
                    sums = np.array([times @ of_piece[piece] for piece, times in map(_unpacked, rows["pieces"])])
                    yield rows[["id", *COUNTS, DIGEST]].assign(n_best=sums[:, 0], count_sum=sums[:, 1])

    documents = stored.where("pairs is null").select("block", F.lit(2).alias("step"), "id", *COUNTS, DIGEST, "pieces")
    rows = tables.select("block", F.lit(0).alias("step"), "starts", "links")
    rows = rows.unionByName(values, allowMissingColumns=True).unionByName(documents, allowMissingColumns=True)
    placed = rows.repartition("block").sortWithinPartitions("block", "step")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    done = placed.mapInPandas(scored, f"id string, {counts}, {DIGEST} string, n_best long, count_sum long")
    return done.select(id_value("id", dict(docs.dtypes)[id_column]).alias(id_column), *COUNTS, "n_best", "count_sum", DIGEST)

"""Document quality classifier: a factorisation machine over hashed words, structure and metadata.

The score is linear in the features plus the interactions of all their pairs, whose weights are
dot products of short factor vectors. For each factor, the sum over pairs equals half of the
squared sum of the weighted features minus the sum of their squares, so a text is scored in time
proportional to its features.

The machine learns from a bounded number of labelled documents; every document is scored where it
lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..session import send_package
from .textarrays import code_points, folded, groups_of, kinds_of, span_hashes

BUCKETS = 1 << 12
FACTORS = 8
MOST_LABELLED = 20_000


def _runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate(([False], inside, [False])).view(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _distinct(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct values of each text; `owner` ascends."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return np.bincount(owner[new], minlength=texts)


def text_features(texts: list[str], metadata: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each text the buckets of its words, and its structure with the metadata, as numbers
    between 0 and about 1."""
    n = len(texts)
    codes, raw = folded(texts)[0], code_points(texts)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    begin, end = _runs(codes > 0)
    words, owner = span_hashes(codes, begin, end), np.searchsorted(starts, begin, "right") - 1
    pairs = np.unique(owner * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))
    buckets = np.split(pairs % BUCKETS, np.searchsorted(pairs, np.arange(1, n) * BUCKETS)) if n else []
    line_begin, line_end = _runs(raw != 10)
    lines, line_owner = span_hashes(raw, line_begin, line_end), np.searchsorted(starts, line_begin, "right") - 1

    kinds, text_of = kinds_of(raw), np.repeat(np.arange(n), np.diff(starts))
    count = np.bincount(text_of * 6 + kinds, minlength=6 * n).reshape(n, 6).astype(np.float64)
    chars = np.diff(starts) - 1
    per = lambda a, b: a / np.maximum(b, 1)
    scaled = lambda x: np.clip(np.log1p(np.maximum(np.nan_to_num(x.astype(np.float64)), 0)) / 14, 0, 1)
    word_count, line_count = np.bincount(owner, minlength=n), np.bincount(line_owner, minlength=n)
    marks = count[:, 4] + count[:, 5]
    structure = [
        scaled(chars),
        scaled(word_count),
        np.clip(per(chars, word_count) / 20, 0, 1),
        per(_distinct(owner, words, n), word_count),
        per(_distinct(line_owner, lines, n), line_count),
        per(count[:, 2], chars),
        per(count[:, 3], chars),
        per(count[:, 4], chars),
        per(count[:, 5], chars),
        np.clip(per(marks, word_count) / 2, 0, 1),
        np.clip(per(line_count, word_count), 0, 1),
    ]
    return buckets, np.column_stack([*structure, *[scaled(m) for m in metadata.T]]).astype(np.float32)


def _matrix(buckets: list[np.ndarray], structure: np.ndarray) -> np.ndarray:
    """Feature rows: words share a length of 1, whatever the size of the text."""
    x = np.zeros((len(buckets), BUCKETS + structure.shape[1]), dtype=np.float32)
    x[:, BUCKETS:] = structure
    for row, b in zip(x, buckets):
        row[b] = 1 / np.sqrt(max(len(b), 1))
    return x


class FactorMachine(NamedTuple):
    """Bias, a weight per feature and a factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        summed = x @ self.factors
        pairs = (summed**2 - (x * x) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias[0] + x @ self.weights + pairs

    def scores(self, buckets: list[np.ndarray], structure: np.ndarray) -> np.ndarray:
        parts = [self.margins(_matrix(buckets[i : i + 512], structure[i : i + 512])) for i in range(0, len(buckets), 512)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*parts, np.zeros(0)]), -30, 30)))


def train(buckets: list[np.ndarray], structure: np.ndarray, labels: np.ndarray, steps: int = 800, batch: int = 128, rate: float = 0.03) -> FactorMachine:
    """A machine fitted to 0/1 labels by logistic loss, with Adam steps on random batches."""
    rng = np.random.default_rng(7)
    size = BUCKETS + structure.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))]
    values = [v.astype(np.float32) for v in values]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(labels), min(batch, len(labels)))
        x = _matrix([buckets[r] for r in rows], structure[rows])
        machine = FactorMachine(*values)
        error = (1 / (1 + np.exp(-np.clip(machine.margins(x), -30, 30))) - labels[rows]) / len(rows)
        error = error.astype(np.float32)
        pull = x.T @ (error[:, None] * (x @ machine.factors)) - ((x * x).T @ error)[:, None] * machine.factors
        slopes = [np.array([error.sum()]), x.T @ error + 1e-5 * machine.weights, pull + 1e-5 * machine.factors]
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            value -= rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorMachine(*values)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata_columns: tuple[str, ...] = (),
    most_labelled: int = MOST_LABELLED,
    threshold: float = 0.3,
) -> DataFrame:
    """One row per document: id, score (0 to 1, higher for better documents) and predicted (1 from
    `threshold` on).

    `labels` names documents by id, with `label_column` 0 or 1; rows without a label are left out.
    At most `most_labelled` of them, those with the smallest hash of their id, train the machine.
    Every document is scored on its whole text; a null text counts as empty. `metadata_columns` are
    numeric columns used as features, null counts as 0. Without labels of both kinds every score is
    the labels' mean, or 0.5 without any. Repeated rows are scored alike.
    """
    send_package(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "label").limit(most_labelled)
    read = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata_columns]).cast("array<double>").alias("metadata"),
    )

    def featured(batch: pd.DataFrame) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
        texts = list(batch["text"])
        for part in groups_of(texts):
            metadata = np.array([list(m) for m in batch["metadata"].iloc[part]], dtype=np.float64)
            yield part, *text_features(texts[part], metadata.reshape(part.stop - part.start, len(metadata_columns)))

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, buckets, structure in featured(batch):
                data = [b.astype(np.uint16).tobytes() for b in buckets]
                yield pd.DataFrame({"label": batch["label"].iloc[part], "buckets": data, "structure": list(structure)})

    # Both the ids sent to the tasks and the features that come back are bounded by most_labelled.
    named = read.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("text", "metadata", "label", "id")
    sample = materialize(named.mapInPandas(sampled, "label double, buckets binary, structure array<float>")).toPandas()
    sample = sample.sort_values(["buckets", "label"], kind="stable")  # tasks may end in any order
    target = sample["label"].to_numpy()
    if len(set(target)) < 2:
        only = float(target[0]) if len(target) else 0.5
        scored = read.select("id", F.lit(only).alias("score"))
    else:
        buckets = [np.frombuffer(b, dtype=np.uint16) for b in sample["buckets"]]
        machine = docs.sparkSession.sparkContext.broadcast(train(buckets, np.stack(sample["structure"]), target))

        def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part, *features in featured(batch):
                    yield pd.DataFrame({"id": batch["id"].iloc[part], "score": machine.value.scores(*features)})

        scored = read.mapInPandas(scores, f"id {read.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

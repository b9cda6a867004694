"""N-gram Jaccard self-join of documents with banded MinHash.

1. Each text becomes its set of word shingles and one key per band, here called tree. Texts with equal
   sets form one class; only one of them goes on.
2. In a tree, classes meet in a node when their keys are equal. A key covers the same number of
   MinHash values for all texts: the most with which the trees together reach the target recall at
   the similarity asked for. Longer keys would find only a part of these pairs.
3. The classes in a node are compared exactly, on their whole shingle sets. Nodes with the
   same members in several trees are compared once, and a pair counts in the first tree where it
   meets. A large node is dealt out as pairs of blocks. Pairs never become rows: a comparison
   yields each class's number of links and the group it belongs to.
4. Groups that share a class are joined into connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import fits_broadcast
from ..functions.materialize import materialize
from ..session import send_package
from .components import connected
from .textarrays import groups_of, mixed, word_shingles

TREES = 16
LEVELS = 8
RECALL = 0.995
BLOCK_SHINGLES = 400_000
BLOCK_CLASSES = 2_000


def prefix_length(similarity: float, recall: float = RECALL, trees: int = TREES, levels: int = LEVELS) -> int:
    """The longest path prefix at which pairs of this similarity meet in one of the trees with the
    probability `recall`."""
    length = levels
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _nodes(shingles: np.ndarray, starts: np.ndarray, depth: int, trees: int) -> np.ndarray:
    """Node of each non-empty text in each tree: a hash of the smallest values of `depth` hash functions."""
    nodes = np.zeros((len(starts), trees), dtype=np.uint64)
    keys = mixed(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
    for i, key in enumerate(keys):
        value = shingles * key
        value ^= value >> np.uint64(32)
        nodes[:, i // depth] = mixed(nodes[:, i // depth] + np.minimum.reduceat(value, starts))
    return nodes


def _sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and their bounds."""
    shingles, bounds = word_shingles(texts, words)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of these sets have at least this Jaccard similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        common = np.array([[0, shared], [shared, 0]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, column = owner[times[column] > 1], column[times[column] > 1]  # the others are shared by none
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            part = slice(*np.searchsorted(column, (start, start + 4096)))
            held = np.zeros((len(sets), 4096), dtype=np.float32)
            held[owner[part], column[part] - start] = 1
            common += held @ held.T
    # At 0.8, sets of 4 and 5 with 4 in common must pass; hence no division.
    near = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(near, False)
    return near


def _roots(near: np.ndarray) -> np.ndarray:
    """Number of the first member of each member's connected group."""
    labels = np.arange(len(near))
    while True:
        offer = np.where(near, labels, len(near)).min(axis=1)
        new = np.minimum(labels, offer)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = RECALL,
    trees: int = TREES,
) -> DataFrame:
    """One row per document: id, class_id and links.

    Two documents are linked when the Jaccard similarity of their sets of `words`-word shingles is
    at least `similarity`; case, punctuation and spacing don't count. `class_id` is the smallest id
    among all documents connected by links, `links` the number of other documents linked to this
    one, equal copies included. Shorter texts have one shingle, all their words. Texts without any
    word, null ones included, are linked to nothing. Ids are integers or strings; rows with a null
    id are returned unlinked, and rows that repeat an id are documents of their own. Other columns are
    not read.

    The number of comparisons grows with the number of links, so a group of n different texts that
    are all alike costs n * n / 2 of them, spread over tasks by blocks.
    """
    joined = _joined(docs, id_column, text_column, words, similarity, recall, trees)
    return joined.select(F.col("id").alias(id_column), F.coalesce("kept.id", "id").alias("class_id"), "links")


def _joined(
    docs: DataFrame, id_column: str, text_column: str, words: int, similarity: float, recall: float, trees: int
) -> DataFrame:
    """One row per document: id, mark (a hash of its text), links, and in `kept` the least (id, mark) of all
    documents connected to it; null for texts without words and for null ids.

    Classes go by the hash of their shingles, because ids can repeat.
    """
    send_package(docs.sparkSession)
    depth = prefix_length(similarity, recall, trees)
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    kind = read.schema["id"].dataType.simpleString()

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, marks, texts = batch["id"], batch["mark"], list(batch["text"])
            for part in groups_of(texts):
                sets, bounds = _sets(texts[part], words)
                sizes = np.diff(bounds)
                full, starts = np.flatnonzero(sizes), bounds[:-1][sizes > 0]
                nodes, sums = [None] * len(sizes), np.zeros((len(sizes), 2), dtype=np.uint64)
                if len(full):
                    sums[full, 0] = np.add.reduceat(sets, starts)
                    sums[full, 1] = np.add.reduceat(mixed(sets), starts)
                    for i, row in zip(full, _nodes(sets, starts, depth, trees).view(np.int64)):
                        nodes[i] = row
                one, two = sums.view(np.int64).T
                yield pd.DataFrame({"id": ids.iloc[part], "mark": marks.iloc[part], "size": sizes, "one": one, "two": two, "nodes": nodes})

    every = materialize(read.mapInPandas(signed, f"id {kind}, mark long, size long, one long, two long, nodes array<long>"))
    same = ["size", "one", "two"]
    classes = materialize(
        every.where("size > 0 and id is not null")
        .groupBy(*same)
        .agg(F.min(F.struct("id", "mark")).alias("first"), F.first("nodes").alias("nodes"), F.count("*").alias("copies"))
        .withColumn("class", F.concat(F.hex("one"), F.lit("-"), F.hex("two")))
    )
    member = classes.select("class", "size", F.posexplode("nodes").alias("tree", "node"))
    hashed = F.xxhash64("class").cast("decimal(20,0)")
    met = (
        member.groupBy("tree", "node")
        .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.sum(hashed).alias("who"))
        .where("n > 1")
        .groupBy("n", "shingles", "who")
        .agg(F.min(F.struct("tree", "node")).alias("at"))
    )
    blocks = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("n") / BLOCK_CLASSES)).cast("int")
    met = met.select("at.*", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("class", F.lit(7)), F.col("blocks")).cast("int")
    places = member.join(met, ["tree", "node"]).groupBy("class").agg(
        F.collect_list(F.struct("tree", "node", "blocks", block.alias("block"))).alias("at")
    )
    wanted = places.join(classes, "class").select(
        "class", F.col("first.id").alias("first"), F.col("first.mark").alias("first_mark"), "copies", "nodes", "at"
    )

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("class")  # rows that repeat both id and text
            texts = list(batch["text"])
            for part in groups_of(texts, 1 << 18):
                sets, bounds = _sets(texts[part], words)
                rows = []
                for i, (_, doc) in enumerate(batch.iloc[part].iterrows()):
                    data = sets[bounds[i] : bounds[i + 1]].tobytes()
                    for at in doc["at"]:
                        for other in range(at["blocks"]):
                            pair = sorted((at["block"], other))
                            rows.append((at["tree"], at["node"], *pair, at["block"], doc["class"], doc["copies"], doc["nodes"], data))
                yield pd.DataFrame(rows, columns=["tree", "node", "x", "y", "block", "id", "copies", "nodes", "data"])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in _runs(batches):
            ids, copies = [r.id for r in rows], np.array([r.copies for r in rows])
            near = similar_pairs([np.frombuffer(r.data, dtype=np.uint64) for r in rows], similarity)
            if not near.any():
                continue
            tree, nodes, block = rows[0].tree, np.array([r.nodes for r in rows]), np.array([r.block for r in rows])
            new = near.copy()
            if rows[0].x != rows[0].y:  # pairs within one block are counted where it meets itself
                new &= block[:, None] != block
            for earlier in range(tree):
                new &= nodes[:, None, earlier] != nodes[None, :, earlier]
            linked = near.any(axis=1)
            root = _roots(near)
            out = pd.DataFrame({"id": ids, "root": [ids[r] for r in root], "links": new @ copies})
            yield out[linked]

    rows = read.join(wanted, (read["id"] == wanted["first"]) & (read["mark"] == wanted["first_mark"]))
    rows = rows.select("class", "copies", "nodes", "at", "text").mapInPandas(
        dealt, "tree int, node long, x int, y int, block int, id string, copies long, nodes array<long>, data binary"
    )
    key = ["tree", "node", "x", "y"]
    found = materialize(
        rows.repartition(*key).sortWithinPartitions(*key, "id").mapInPandas(compared, "id string, root string, links long")
    )
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    grouped = groups.withColumnRenamed("id", "class").join(classes.select("class", "first"), "class")
    kept = grouped.groupBy("label").agg(F.min("first").alias("kept"))
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("other"))
    known = materialize(
        classes.join(grouped.select("class", "label").join(kept, "label"), "class", "left")
        .join(links, "class", "left")
        .select(
            *same,
            F.coalesce("kept", "first").alias("kept"),
            (F.coalesce("other", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    own = F.col("id").isNotNull()
    return every.join(known, same, "left").select(
        "id", "mark", F.when(own, F.col("kept")).alias("kept"), F.when(own, F.coalesce("links", F.lit(0))).otherwise(0).alias("links")
    )


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, list]]:
    """Rows of sorted batches in runs of equal (tree, node, x, y), each class once."""
    now, held = None, []
    for batch in batches:
        for row in batch.itertuples(index=False):
            key = (row.tree, row.node, row.x, row.y)
            if key != now and held:
                yield now, held
                held = []
            now = key
            if not held or held[-1].id != row.id:
                held.append(row)
    if held:
        yield now, held


def one_per_class(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = RECALL,
    trees: int = TREES,
) -> DataFrame:
    """The rows of `docs` with one row, that with the smallest id, of each group of linked documents.

    Rows that repeat an id are judged each by its own text; of rows that repeat both, one stays. Texts
    without words and rows with a null id all stay.
    """
    joined = _joined(docs, id_column, text_column, words, similarity, recall, trees)
    chosen = (F.col("id") == F.col("kept.id")) & (F.col("mark") == F.col("kept.mark"))
    # More than one row of the chosen text of an id: all go, and one of them comes back.
    copies = joined.where("kept is not null and links > 0").groupBy("id", "mark").agg(F.first(chosen).alias("chosen"), F.count("*").alias("n"))
    copies = materialize(copies.where("not chosen or n > 1").select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "chosen"))
    is_one = (docs[id_column] == F.col("_id")) & (F.xxhash64(F.coalesce(docs[text_column], F.lit(""))) == F.col("_mark"))
    single = docs.join(F.broadcast(copies) if fits_broadcast(copies) else copies, is_one, "left_anti")
    repeated = copies.where("chosen")
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, is_one).dropDuplicates(["_id", "_mark"])
    return single.unionAll(again.select(*[docs[c] for c in docs.columns]))

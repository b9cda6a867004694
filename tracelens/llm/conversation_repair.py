"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

A sound conversation is empty, or it is an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept (K), given another role (R) or deleted (D), and missing turns are
inserted (I) with an empty text. The letters of the cheapest edits, in order, are the audit of a
conversation; of equally cheap ones the least by ASCII counts.

1. Spark finds each turn's fault. Turns then pass through a task as one byte each, in order.
2. A cost table gives the least cost from every row and state to the end. It is computed by joining
   runs of 1, 2, 4, ... rows, for all conversations of a batch at once.
3. Edits on some cheapest way are arcs between nodes (row, inserts so far, state). Nodes are ranked
   by their least audit of 1, 2, 4, ... letters: two ranks, a node's and that of the node so many
   letters on, make the next. The ranks choose each node's arc, and pointers doubled in the same way
   mark the chosen path.
4. Texts are read in order once more and follow the audit of their conversation.

A task holds one byte for each turn of a conversation, as the audit itself does, and works on blocks
of `BLOCK` rows; texts are streamed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import send_package
from .textids import id_text, id_value

INSERT, REROLE, DELETE, CLOSE = 3, 3, 4, 3  # costs; CLOSE is added for a cut-off turn that stays
BLOCK = 1 << 15
SPACES = " \t\n\x0b\f\r"
LETTERS = b"DIKR"
FAR = 1 << 40

# States: 0 before any turn, then after a system (1), a user (2) or an assistant turn (3). A role that
# starts with s, u or a leads to the state of the same number; WANTED is the turn that comes next.
WANTED = np.array([2, 2, 3, 2])
CLOSING = np.array([0, 2, 1, 0])  # turns to insert at the end
ROLES = ["", "system", "user", "assistant"]


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of D, I, K and R, for each code (4 * role number + fault) and state."""
    cost, head = np.full((16, 4, 4), FAR), np.zeros((16, 4, 4), dtype=np.int64)
    for code in range(16):
        role, fault = divmod(code, 4)
        for state, wanted in enumerate(WANTED):
            cost[code, state, 0], head[code, state, 0] = DELETE, state
            if fault < 2:  # a blank or repeated turn can't stay
                cost[code, state, 3], head[code, state, 3] = REROLE + CLOSE * fault, wanted
                if role == wanted or (role == 1 and state == 0):
                    cost[code, state, 2], head[code, state, 2] = CLOSE * fault, role
    return cost, head


COST, HEAD = _edits()


def _after_row() -> np.ndarray:
    """Least cost from a state before a row to a state after it, with up to two inserts before it."""
    step = np.full((16, 4, 4), FAR)
    for code, state, letter in np.ndindex(COST.shape):
        to = HEAD[code, state, letter]
        step[code, state, to] = min(step[code, state, to], COST[code, state, letter])
    once = np.minimum(step, INSERT + step[:, WANTED])
    return np.minimum(step, INSERT + once[:, WANTED])


STEP = _after_row()


def costs_to_end(codes: np.ndarray, last: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost from each row and state to the end. `last` is the last row of the row's part, `after`
    the cost of each state behind it."""
    reach, rows, span = STEP[codes], np.arange(len(codes)), 1
    while len(joined := np.flatnonzero(rows + span <= last)):
        reach[joined] = (reach[joined][:, :, :, None] + reach[joined + span][:, None]).min(axis=2)
        span *= 2
    return (reach + after[:, None]).min(axis=2)


def _ranks(letters: np.ndarray, heads: np.ndarray, end: int) -> np.ndarray:
    """Order of the nodes by their least audits. From one node each letter leads to one node, so the
    node that many letters on is known when the first ranks are."""
    rank = np.concatenate((letters + 1, np.zeros(len(heads) - end, dtype=np.int64)))
    while (heads[:end] < end).any():
        rank = np.unique(rank * len(rank) + rank[heads], return_inverse=True)[1]
        heads = heads[heads]
    return np.unique(rank * len(rank) + rank[heads], return_inverse=True)[1]


def least_audits(codes: np.ndarray, sizes: np.ndarray, after: np.ndarray, entry: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """For parts of conversations, one after the other in `codes`: the least audit of the cheapest edits,
    the state it ends in and its cost, `after` included. `entry` is the state before each part."""
    n, parts = len(codes), len(sizes)
    part, first = np.repeat(np.arange(parts), sizes), np.cumsum(sizes) - sizes
    last = (first + sizes - 1)[part]
    value = costs_to_end(codes, last, after[part])
    ends = np.arange(n) == last
    later = np.where(ends[:, None], after[part], np.roll(value, -1, axis=0))
    rows = np.arange(n)[:, None, None]

    # Nodes are numbered (row, inserts before it, state); behind them comes each part's end, by state.
    edit, end = COST[codes] + later[rows, HEAD[codes]], 12 * n
    cost = np.repeat(edit[:, None], 3, axis=1)
    left = edit.min(axis=2)
    for inserts in (1, 0):
        cost[:, inserts, :, 1] = INSERT + left[:, WANTED]
        left = cost[:, inserts].min(axis=2)
    head = np.where(ends[:, None, None], end + 4 * part[:, None, None], 12 * (rows + 1)) + HEAD[codes]
    head = np.repeat(head[:, None], 3, axis=1)
    head[..., 1] = 12 * rows + 4 * np.arange(1, 4)[:, None] + WANTED
    cost, head = cost.reshape(end, 4), head.reshape(end, 4)
    cheapest = cost == cost.min(axis=1, keepdims=True)

    letter, stay = cheapest.argmax(axis=1), np.arange(end, end + 4 * parts)
    nodes = np.arange(end)
    rank = _ranks(letter, np.concatenate((head[nodes, letter], stay)), end)
    inside = np.where(cheapest, head, end)
    letter = np.where(cheapest, np.arange(4) * (len(rank) + 1) + rank[inside], FAR).argmin(axis=1)

    jump, chosen = np.concatenate((head[nodes, letter], stay)), np.zeros(end + 4 * parts, dtype=bool)
    chosen[12 * first + entry] = True
    while not chosen[reached := jump[np.flatnonzero(chosen)]].all():
        chosen[reached] = True
        jump = jump[jump]
    path = np.flatnonzero(chosen[:end])
    audit = np.frombuffer(LETTERS, dtype=np.uint8)[letter[path]].tobytes()
    bounds = np.searchsorted(path, 12 * np.append(first, n))
    audits = [audit[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return audits, chosen[end:].reshape(parts, 4).argmax(axis=1), value[first, entry]


def audit_group(group: list[np.ndarray]) -> list[tuple[str, int]]:
    """Audit and cost of each conversation, given as codes. One longer than `BLOCK` is cut into blocks:
    costs are carried from the last to the first, states from the first to the last."""
    closing = INSERT * CLOSING
    if len(group) > 1 or len(group[0]) <= BLOCK:
        sizes = np.array([len(codes) for codes in group])
        audits, states, costs = least_audits(np.concatenate(group), sizes, np.tile(closing, (len(group), 1)), np.zeros(len(group), dtype=np.int64))
    else:
        blocks = [group[0][at : at + BLOCK] for at in range(0, len(group[0]), BLOCK)]
        after = [closing]
        for block in reversed(blocks[1:]):
            after.append(costs_to_end(block, np.full(len(block), len(block) - 1), np.tile(after[-1], (len(block), 1)))[0])
        states, pieces, costs = np.zeros(1, dtype=np.int64), [], []
        for block, behind in zip(blocks, reversed(after)):
            found, states, cost = least_audits(block, np.array([len(block)]), behind[None], states)
            pieces, costs = pieces + found, costs + [cost[0]]
        audits, costs = [b"".join(pieces)], costs[:1]
    return [(a.decode() + "I" * CLOSING[s], int(c)) for a, s, c in zip(audits, states, costs)]


def _prepared(turns: DataFrame, id_column: str) -> DataFrame:
    """Turns with a text `id` that is never null, the order of turns and a 128-bit key of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        id_text(id_column).alias("id"),
        F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn")).alias("at"),
        role.alias("role"),
        text.alias("text"),
        F.struct(F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two")).alias("key"),
    )


ORDER = ["id", "at", "role", "key"]


def audit_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    `turns` has the columns turn, role and text beside the id. Turns go by number, null first; those
    of one number by role, then by a hash. A turn's first fault counts: blank (nothing but white
    space, or null), duplicate (role and text seen earlier in the conversation), truncated (the last
    character that is no white space isn't one of `.!?`). `gaps` counts the numbers missing between
    the lowest and the highest, `illegal` the neighbours that no sound conversation has. Null ids form
    one conversation, null roles fit no turn, other columns are not read. An empty table gives no rows.
    """
    send_package(turns.sparkSession)
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    role = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", 1, "u", 2, "a", 3)]), F.substring("role", 1, 1)), F.lit(0))
    fault = F.when(trimmed == "", 3).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    rows = _prepared(turns, id_column).select(*ORDER, (4 * role + fault).alias("code"))
    # Equal turns are counted before the shuffle; only texts that come back under another number are joined.
    rows = rows.groupBy(*ORDER, "code").agg(F.count("*").alias("copies"))
    again = rows.groupBy("id", "key").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    rows = rows.join(again, ["id", "key"], "left").select(
        "id", "at.known", "at.turn", "role", "key", "code", "copies", (F.col("at") > F.coalesce("first", "at")).alias("seen")
    )
    placed = rows.repartition("id").sortWithinPartitions("id", "known", "turn", "role", "key").drop("role", "key")

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = [], 0
        for one in _conversations(batches):
            if group and held + len(one[1]) > BLOCK:
                yield _report(group)
                group, held = [], 0
            group.append(one)
            held += len(one[1])
        if group:
            yield _report(group)

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    done = placed.mapInPandas(audited, f"id string, {counts}, audit string")
    return done.select(id_value("id", dict(turns.dtypes)[id_column]).alias(id_column), *done.columns[1:])


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, int]]:
    """Id, codes and gaps of each conversation, from rows in order."""
    now, codes, low, high, numbers = None, [], None, None, 0
    for batch in batches:
        ids = batch["id"].to_numpy()
        code, copies, seen = (batch[c].to_numpy() for c in ("code", "copies", "seen"))
        known, turn = batch["known"].to_numpy(), batch["turn"].to_numpy()
        again = np.where(code % 4 == 3, code, code - code % 4 + 2)  # a repeated turn, unless it is blank
        bounds = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1], [True]))) if len(ids) else []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if ids[start] != now:
                if codes:
                    yield now, np.concatenate(codes), high - low + 1 - numbers if numbers else 0
                now, codes, low, high, numbers = ids[start], [], None, None, 0
            part = slice(start, stop)
            spread = np.repeat(again[part], copies[part]).astype(np.uint8)
            fresh = np.cumsum(copies[part]) - copies[part]
            spread[fresh] = np.where(seen[part], again[part], code[part])
            codes.append(spread)
            if len(turns := turn[part][known[part]]):
                numbers += 1 + int((turns[1:] != turns[:-1]).sum()) - (high == turns[0])
                low, high = int(turns[0]) if low is None else low, int(turns[-1])
    if codes:
        yield now, np.concatenate(codes), high - low + 1 - numbers if numbers else 0


def _report(group: list[tuple[str, np.ndarray, int]]) -> pd.DataFrame:
    rows = []
    for (key, codes, gaps), (audit, cost) in zip(group, audit_group([codes for _, codes, _ in group])):
        fault, role = np.bincount(codes % 4, minlength=4), codes // 4
        sound = (role[:-1] > 0) & (role[1:] == WANTED[role[:-1]])
        rows.append((key, gaps, fault[3], fault[2], fault[1], int((~sound).sum()), cost, audit))
    return pd.DataFrame(rows, columns=["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def repaired_turns(turns: DataFrame, audits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns of every conversation after its edits: id, turn (numbered from 0), role and text.

    `audits` comes from `audit_conversations` over the same turns. A conversation of which nothing is
    left has no rows. Those of one conversation lie together and in order.
    """
    send_package(turns.sparkSession)
    kind = dict(turns.dtypes)[id_column]
    rows = _prepared(turns, id_column)
    # The audit goes before the turns of its conversation.
    leads = _prepared(audits.select(id_column, F.lit(None).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")), id_column)
    both = leads.withColumn("is_turn", F.lit(False)).unionByName(rows.withColumn("is_turn", F.lit(True)))
    placed = both.repartition("id").sortWithinPartitions("id", "is_turn", *ORDER[1:]).select("id", "is_turn", "role", "text")

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, audit, at, state, turn = "", "", 0, 0, 0
        for batch in batches:
            out = []

            def inserted() -> None:
                nonlocal at, state, turn
                while audit[at : at + 1] == "I":
                    state, at = WANTED[state], at + 1
                    out.append((key, turn, ROLES[state], ""))
                    turn += 1

            for name, is_turn, role, text in zip(batch["id"], batch["is_turn"], batch["role"], batch["text"]):
                if not is_turn:
                    key, audit, at, state, turn = name, text, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = WANTED[state] if edit == "R" else ROLES.index({"s": "system", "u": "user", "a": "assistant"}[role[0]])
                        out.append((name, turn, ROLES[state] if edit == "R" else role, text))
                        turn += 1
                inserted()
            yield pd.DataFrame(out, columns=["id", "turn", "role", "text"])

    done = placed.mapInPandas(edited, "id string, turn long, role string, text string")
    return done.select(id_value("id", kind).alias(id_column), "turn", "role", "text")


def transcript_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation, written as `role:text` lines: id and sha256, in lower-case hex.

    Takes turns that lie together and in order, as `repaired_turns` returns them, and streams them.
    """
    kind = dict(turns.dtypes)[id_column]
    keyed = turns.select(id_text(id_column).alias("id"), F.concat("role", F.lit(":"), "text").alias("line"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            out = []
            for key, line in zip(batch["id"], batch["line"]):
                if key != now:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield pd.DataFrame(out, columns=["id", "sha256"])
        if digest:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["id", "sha256"])

    return keyed.mapInPandas(hashed, "id string, sha256 string").select(id_value("id", kind).alias(id_column), "sha256")

"""Conversation repair against a search over all edits."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import conversation_repair as repair

SPACE = " \t\n\x0b\f\r"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(turns):
    """Cost, audit and repaired turns, by trying every edit."""
    faults, follows = _faults(turns), {"": "u", "s": "u", "u": "a", "a": "u"}
    name = {"u": "user", "a": "assistant"}

    @functools.cache
    def best(i, last, inserts):
        if i == len(turns):
            ways = [(0, "", ())] if last in ("", "a") else []
        else:
            cost, audit, rest = best(i + 1, last, 0)
            ways = [(cost + 4, "D" + audit, rest)]
            if faults[i] in (None, "truncated"):
                role, text = turns[i]
                extra, to = 3 * (faults[i] == "truncated"), role[:1]
                if to == follows[last] or (to == "s" and not last):
                    cost, audit, rest = best(i + 1, to, 0)
                    ways.append((cost + extra, "K" + audit, ((role, text), *rest)))
                to = follows[last]
                cost, audit, rest = best(i + 1, to, 0)
                ways.append((cost + extra + 3, "R" + audit, ((name[to], text), *rest)))
        if inserts < 3:
            to = follows[last]
            cost, audit, rest = best(i, to, inserts + 1)
            ways.append((cost + 3, "I" + audit, ((name[to], ""), *rest)))
        return min(ways) if ways else (10**9, "", ())

    return best(0, "", 0)


def _talks(rng, n):
    """Turns made up for the test, many of them faulty."""
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "a. ", "é.", "x" * 3000 + "."]
    return {i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(n)}


@pytest.mark.parametrize("block", [repair.BLOCK, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    talks = _talks(random.Random(block), 150)
    rows = [(i, 2 * t, role, text, "own") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").orderBy(F.rand(1))
    audits = repair.audit_conversations(frame).cache()
    found = {r.conv_id: r for r in audits.collect()}
    repaired = repair.repaired_turns(frame, audits)
    kept, digests = repaired.collect(), dict(repair.transcript_digests(repaired).collect())
    assert len(found) == len(talks)
    for i, turns in talks.items():
        faults, (cost, audit, rest), r = _faults(turns), _cheapest(turns), found[i]
        assert (r.cost, r.audit, r.gaps) == (cost, audit, len(turns) - 1)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        starts = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
        assert [(t.role, t.text) for t in kept if t.conv_id == i] == list(rest)
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in rest).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in rest))


def test_a_long_conversation_in_blocks_equals_one_block(monkeypatch):
    codes = np.random.default_rng(5).integers(0, 16, 3000).astype(np.uint8)
    whole = repair.audit_group([codes])
    monkeypatch.setattr(repair, "BLOCK", 64)
    assert repair.audit_group([codes]) == whole


def test_odd_conversations(spark):
    kind = "conv_id long, turn long, role string, text string"
    # Turns made up for the test: null ids, numbers, roles and texts, and equal rows.
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (2**60 + 1, 1, "user", "Hi."), (2**60 + 1, 1, "user", "Hi."), (2**60 + 1, 9, "assistant", "Yes."), (5, None, "user", "Hi.")]
    frame = spark.createDataFrame(rows, kind)
    audits = repair.audit_conversations(frame)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in audits.collect()}
    assert found == {None: (0, 1, 0, "DKI"), 2**60 + 1: (7, 0, 1, "KDK"), 5: (0, 0, 0, "KI")}
    assert {r.conv_id for r in repair.repaired_turns(frame, audits).collect()} == {None, 2**60 + 1, 5}
    empty = spark.createDataFrame([], kind)
    assert repair.repaired_turns(empty, repair.audit_conversations(empty)).count() == 0

"""Trace files on storage: alias normalisation, typed CSV and Parquet reads, folder reads with
stems or labels, conversion to Parquet, and the group-size filter."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from tracelens.operators.clean import eligible_groups

# Made-up exported traces for the test: alias headers, a byte-order mark, a quoted comma,
# Latin-1 bytes, bad values and a file lacking a required column.
FILE_A = (
    "\ufefftimestamp,end_time,prompt_tokens,completion_tokens,model_id,id,ttft,region\n"
    "2025-03-01 00:00:00,2025-03-01 00:00:02.5,10,20,m1,x,0.5,eu\n"
    '2025-03-01T00:00:01Z,,12.0,-1,m1,y,oops,"a,b"\n'
).encode("utf-8")
FILE_B = (
    "start,end,input,output,chute_id,tps,duration\n"
    "2025-03-01 00:00:00,not-a-time,3,5,m\xe9,,4.0\n"
    "2025-03-01 00:00:00,2025-03-01 00:00:01,1,1,m\xe9,7.5,\n"
).encode("latin-1")
FILE_BAD = b"start,chute_id,input\n2025-03-01 00:00:00,m1,3\n"


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="traces-")
    for name, data in [("a.csv", FILE_A), ("b.csv", FILE_B), ("bad.csv", FILE_BAD), ("notes.txt", b"hello\n")]:
        with open(os.path.join(d, name), "wb") as f:
            f.write(data)
    return d


def test_eligible_groups_matches_brute_force(spark):
    rows = [("g1", i % 3) for i in range(5)] + [("g2", 0)] * 2 + [("g3", i) for i in range(4)] + [(None, 1)] * 4
    df = spark.createDataFrame(rows, "g string, v int")
    p = pd.DataFrame(rows, columns=["g", "v"])
    got = sorted(r["g"] for r in eligible_groups(df, ["g"], 4).select("g").distinct().collect())
    sizes = p.groupby("g").size()
    assert got == sorted(sizes[sizes >= 4].index)
    got_d = sorted(r["g"] for r in eligible_groups(df, ["g"], 3, distinct="v").select("g").distinct().collect())
    nun = p.groupby("g")["v"].nunique()
    assert got_d == sorted(nun[nun >= 3].index)

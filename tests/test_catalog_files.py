"""Saved catalog files, read from a folder."""

from __future__ import annotations

import datetime as dt
import json

from tracelens.sources import catalog_files as files
from tracelens.sources.catalog import catalog_history

GOOD = {"chute_id": "m1", "name": "org/a", "public": True, "created_at": "2025-01-22T13:00:00Z"}
# Catalog files made up for the test: whole, cut off, and other things saved in place of a catalog.
CONTENTS = {
    "chutes_0314T05.json": json.dumps({"total": 1, "items": [GOOD | {"name": "org/old"}, GOOD, {"chute_id": "m2", "name": ""}, {"chute_id": 5, "name": "x"}, 7]}, indent=2),
    "chutes_0314T06.json": json.dumps({"version": 2, "items": [{"name": "ü", "chute_id": "m2", "public": "yes"}]}, ensure_ascii=False) + "\n",
    "chutes_0314T07.json": '{"items": [',
    "chutes_0314T08.json": '{"items": []} {"items": []}',
    "chutes_0314T09.json": "<html>busy</html>",
    "chutes_0314T10.json": "",
    "chutes_0314T11.json": '{"detail": "busy"}',
    "chutes_0314T12.json": "[]",
    "chutes_0314T13.json": b'{"items": [], "x": "\xe9"}',
    "chutes_0314T14.json": '{"items": []}',
    "chutes_0314T15.json.partial": '{"items": []}',
    "chutes_1399T05.json": '{"items": []}',
}
REASONS = [None, None, "json", "json", "json", "json", "items", "items", "encoding", None, "name", "name"]


def test_broken_files_are_skipped_with_a_reason(spark, tmp_path):
    for name, content in CONTENTS.items():
        (tmp_path / name).write_bytes(content if isinstance(content, bytes) else content.encode())
    checked = files.check_catalog_files(files.read_catalog_folder(spark, str(tmp_path)))
    assert {r.file_name: r.reason for r in checked.select("file_name", "reason").collect()} == dict(zip(CONTENTS, REASONS))
    entries = files.catalog_entries(checked)
    five, six = dt.datetime(2025, 3, 14, 5), dt.datetime(2025, 3, 14, 6)
    created = dt.datetime(2025, 1, 22, 13)
    assert {tuple(r) for r in entries.collect()} == {(five, "m1", "org/a", True, created), (six, "m2", "ü", None, None)}
    assert [tuple(r) for r in files.latest_catalog(entries).collect()] == [("m2", "ü")]


def test_files_give_the_same_history_as_the_table(spark, small_dir):
    history = catalog_history(spark.read.parquet(f"{small_dir}/catalog_snapshots.parquet"))
    found = files.catalog_entries(files.check_catalog_files(spark.read.parquet(f"{small_dir}/catalog_files.parquet")))
    found = found.join(history.select("snapshot_at").distinct(), "snapshot_at", "left_semi").select(history.columns)
    assert found.exceptAll(history).isEmpty() and history.exceptAll(found).isEmpty()

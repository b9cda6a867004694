"""Leak search, near-duplicates, token counts, archives, shards and the quality model."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracelens.llm import decontamination, jaccard_join, quality_model, shard_ring, token_counts, warc
from tracelens.llm.components import connected

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "ne") for b in ("r", "st", "nd", "v") for c in ("a", "em", "io", "us")]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_leaks_survive_edits_and_spare_clean_texts(spark):
    rng = random.Random(1)
    items = [_prose(rng, 30) for _ in range(8)] + ["", None, "tiny"]
    docs = [(i, _prose(rng, 300)) for i in range(20)] + [(90, None), (91, ""), (92, _prose(rng, 60_000))]
    for i in range(8):
        item = list(items[i])
        for _ in range(len(item) * 5 // 100):  # copies damaged for the test, one edit at a time
            item[rng.randrange(len(item))] = rng.choice(["", "q"])
        docs.append((100 + i, _prose(rng, 50) + "\n" + "".join(item).upper() + "! " + _prose(rng, 50)))
    docs.append(docs[-1])
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter([(100 + i, i) for i in range(8)] + [(107, 7)])
    begin = {r.doc_id: r.start for r in found}
    text = {r.doc_id: r.text for r in docs.collect()}
    assert all(abs(begin[d] - text[d].index("\n") - 1) <= 15 for d in begin)
    assert decontamination.without_leaks(docs, benchmark).count() == 23
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_copy_of_a_passage_in_a_document_is_found():
    rng = random.Random(4)
    items = ["Karem lostio.", _prose(rng, 6), _prose(rng, 25), _prose(rng, 50)]
    index = decontamination.PassageIndex(list(range(4)), items)
    for item, passage in enumerate(items):
        damaged = passage[:-4] + "q" + passage[-3:] if item else passage  # an edit made for the test
        text, spans = "", []
        for i in range(40):
            copy = damaged if i % 3 == 1 else passage
            spans.append((item, len(text), len(text) + len(copy.rstrip(".")), int(copy != passage)))
            text += copy + " "
        assert sorted(index.search([text])) == [(0, *s) for s in spans]
        for before in (_prose(rng, 37), passage, ""):  # other texts of the same batch change nothing
            found = index.search([before, text, passage])
            assert sorted(f for f in found if f[0] == 1) == [(1, *s) for s in spans]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_jaccard_join_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", "", "one two", "one  TWO", "a b c d e"]
    for _ in range(12):
        base = _prose(rng, 80).split()
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts.append(_prose(rng, 30_000))
    sets, n = [_shingles(t) for t in texts], len(texts)
    near = {(a, b) for a in range(n) for b in range(n) if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    group = list(range(n))
    for _ in range(n):
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([*enumerate(texts), (None, "one two")], "doc_id long, text string").withColumn("links", F.lit("own"))
    for size in (jaccard_join.BLOCK_CLASSES, 2):  # the second deals every node out as blocks
        monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", size)
        rows = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.jaccard_join(docs, trees=40).collect()}
        assert rows.pop(None) == (None, 0)
        assert rows == {i: (group[i], sum(a == i for a, _ in near)) for i in range(n)}
    assert jaccard_join.jaccard_join(docs.limit(0)).count() == 0


def test_keys_are_as_long_as_the_recall_allows():
    length = jaccard_join.prefix_length(0.8)
    assert 1 - (1 - 0.8**length) ** jaccard_join.TREES >= jaccard_join.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** jaccard_join.TREES


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    rng = random.Random(5)
    a, b, c = (_prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (2, c), (3, b + " changed"), (4, ""), (4, None), (None, a), (5, c), (5, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"mark": F.lit("own"), "chosen": F.lit("own"), "id": F.lit("own")})
    kept = Counter((r.doc_id, r.text) for r in jaccard_join.one_per_class(docs).collect())
    assert kept == Counter([(1, a), (1, b), (2, c), (4, ""), (4, None), (None, a)])
    joined = Counter(tuple(r) for r in jaccard_join.jaccard_join(docs).collect())
    assert joined == Counter([(1, 1, 2)] * 2 + [(1, 1, 1), (2, 1, 2), (2, 2, 2), (3, 1, 1), (None, None, 0)] + [(4, 4, 0)] * 2 + [(5, 2, 2)] * 2)


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.id: r.label for r in connected(links).collect()} == {i: 0 for i in range(41)} | {99: 99, 100: 99}


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 512), (256, 64)])
def test_token_counts_equal_the_library(chunk, overlap):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(3)
    parts = ["a", " ", "  ", "\n", "'re", "'s ", "word ", "Stop. ", "<|endoftext|>", "é", "9", "###", "x" * 90, "日本", "\t", "\u00a0"]
    texts = ["", " ", "a" * 3000 + " b" * 900, " " * 2500 + "x", "日本語" * 900]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(10, 700))) for _ in range(150)]
    counter = token_counts.TokenCounter(path, chunk=chunk, overlap=overlap)
    assert counter.count(texts) == [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_count_job_handles_nulls_and_bytes(spark):
    docs = spark.createDataFrame([(1, None), (None, "é"), (2, "a b " * 400)], "doc_id long, text string").withColumn("n_tokens", F.lit("own"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = {r.doc_id: (r.n_bytes, r.n_tokens > 0, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()}
    assert rows == {1: (0, False, False), None: (2, True, False), 2: (1600, True, True)}


def test_archives_round_trip(spark):
    rng = random.Random(4)
    pages = [(i, f"http://host/{i}", "<p>" + _prose(rng, 60)) for i in range(60)]
    pages += [(100 + i, "http://copy/", pages[i][2]) for i in range(5)] + [(-7, None, pages[9][2]), (200, "a\r\nb", None), (201, "", "short"), (202, "", "short"), (2**60 + 1, "", "é" * 80)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("own"))
    rows = {r.page_id: r for r in warc.archive_pages(frame, archive_bytes=4000).collect()}
    assert len(rows) == len(pages)
    html = {i: h or "" for i, _, h in pages}
    first = {}
    for i in sorted(html):
        first.setdefault(html[i], i)
    for i, r in rows.items():
        original = first[html[i]] if len(html[i].encode()) >= 100 else i
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload == (html[i] if original == i else None) and r.payload_bytes == len(html[i].encode())
    assert warc.archive_pages(frame.limit(0)).count() == 0


def test_pages_without_an_id_are_archived(spark):
    long, alone = "x" * 200, "y" * 200
    pages = [(None, "a", long), (None, "b", alone), (None, "b", alone), (2**60 + 1, "c", long), (None, None, None)]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    key, one = 2**60 + 1, [(None, "b", "response", None, alone)]
    expected = [(None, "a", "revisit", key, None), (key, "c", "response", None, long), (None, None, "response", None, "")] + one * 2
    assert Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload) for r in found) == Counter(expected)


def test_an_archive_starts_with_its_dictionary():
    rng = random.Random(5)
    records = [warc.encode_record(i, "http://host/", _prose(rng, 100).encode(), 9, "00", None, "2025-01-01T00:00:00Z") for i in range(400)]
    frames = list(warc.archive_frames(iter(records)))
    assert frames[0][:4] == warc.DICTIONARY_MAGIC.to_bytes(4, "little") and len(frames) == 401
    read = list(warc.decode_records(warc.EMPTY_FRAME.encode().join(frames)))
    assert [warc.record_key(h["WARC-Record-ID"]) for h, _, _ in read] == list(range(400))
    assert all(warc.record_key(warc.record_uri(k)) == k for k in (0, -1, 2**63 - 1, -(2**63)))


def test_shards_are_balanced_gapless_and_mostly_stable(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 400), "own") for i in range(4000)] + [(None, 5, "own"), (1, 7, "own"), (1, 7, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, size long, slot string")
    shard = {}
    for n in (8, 9):
        out = shard_ring.assign_shards(docs, n, "size", ["doc_id"]).collect()
        load = Counter()
        for r in out:
            load[r.shard] += r["size"]
        assert len(out) == len(rows) and len(load) == n and max(load.values()) - min(load.values()) < 0.06 * sum(load.values()) / n
        for s in range(n):
            slots = sorted(r.slot for r in out if r.shard == s)
            assert slots == list(range(len(slots)))
        shard[n] = {r.doc_id: r.shard for r in out}
    assert sum(shard[8][i] != shard[9][i] for i in shard[8]) < 0.35 * len(shard[8])
    assert shard_ring.assign_shards(docs.limit(0), 8, "size", ["doc_id"]).count() == 0


def test_overflow_continues_clockwise():
    pieces = dict(shard_ring.fill_ring({5: 1000}, shards=4))
    assert [s for s, _ in pieces[5]] == sorted(s for s, _ in pieces[5]) and len({s for _, s in pieces[5]}) == 4


def test_quality_model_tells_held_out_documents_apart(spark):
    rng = random.Random(7)
    spoilt = lambda t: " ".join(w + "###" for w in t.split())
    texts = [(i, _prose(rng, 60) if i % 4 else spoilt(_prose(rng, 60)), None if i % 5 else 60) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None, None), (1001, "", 0)], "doc_id long, text string, n_chars int").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_model.score_quality(docs, labels, metadata_columns=("n_chars",)).collect()}
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    assert all(rows[i].predicted == (i % 4 > 0) for i in range(300, 400))
    only = quality_model.score_quality(docs, labels.where("quality = 1")).select("score").distinct().collect()
    assert [r.score for r in only] == [1.0]
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_pair_identity_equals_the_sum_over_pairs():
    import numpy as np

    rng = np.random.default_rng(0)
    x, v = rng.random((1, 6)), rng.random((6, 3))
    pairs = sum(x[0, i] * x[0, j] * v[i] @ v[j] for i in range(6) for j in range(i))
    assert quality_model.FactorMachine(np.zeros(1), np.zeros(6), v).margins(x)[0] == pytest.approx(pairs)

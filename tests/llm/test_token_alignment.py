"""Token alignment against the two libraries and a plain merge of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tracelens.llm import token_alignment
from tracelens.llm.textids import id_text, id_value


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _groups(a, b, text):
    """Groups of tokens between the offsets where tokens of both end; None if bytes differ."""
    of = token_alignment.byte_level_bytes()
    sides = [[(i, bytes(of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]]
    name = b.id_to_piece
    sides.append([(i, bytes([int(name(i)[3:5], 16)]) if b.is_byte(i) else name(i).replace("▁", " ").encode()) for i in b.encode(text)])
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return None
    ends = []
    for side in sides:
        at, found = 0, []
        for i, t in side:
            at += len(t)
            found.append((at, i))
        ends.append(found)
    shared = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [[[i for e, i in side if low < e <= high] for side in ends] for low, high in zip([0, *shared], shared)]


def test_alignment_equals_a_plain_merge_of_whole_texts(spark, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 2000)  # many blocks
    rng = random.Random(1)
    parts = ["the ", "cat", " ", "  ", "\n", "'re ", "don't ", "stop. ", "<|endoftext|>", "</s>", "é", "ü ", "42 ", "###", "x" * 70, "日本語", "при вет ", "\t", " ", "word\nnext ", "́", "🙂 "]
    texts = [None, "", " ", "\n", "a", " a", "a ", "a▁b", "▁", "日本語" * 40, "word " * 300, "\n\n a\n b"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(120)] + ["the cat stop."] * 3
    tokenizer = Tokenizer.from_file(_files()[0])
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=_files()[1])
    groups = [_groups(tokenizer, model, t or "") for t in texts]
    links = [Counter((a, b) for g in found or [] for a in g[0] for b in g[1]) for found in groups]
    held = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)

    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").withColumn("links", F.lit("own"))
    rows = {r.doc_id: r for r in token_alignment.align_tokens(docs, *_files()).collect()}
    assert len(rows) == len(texts) + 1 and rows[None].n_a == 0
    ids = lambda side: ",".join(map(str, side))
    for i, found in enumerate(groups):
        r, spelled = rows[i], ";".join(f"{ids(a)}|{ids(b)}" for a, b in found or [])
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in found or []), sum(len(b) for _, b in found or []), len(found or [])), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if found else "")
        assert r.n_links == sum(links[i].values()) and r.count_sum == sum(n * held[p] for p, n in links[i].items())
        assert r.n_best == sum(n for p, n in links[i].items() if held[p] == highest[p[0]])
    assert token_alignment.align_tokens(docs.limit(0), *_files()).count() == 0


def test_ids_survive_as_text(spark):
    ids = [2**60 + 1, -5, None]
    back = spark.createDataFrame([(i,) for i in ids], "a long").select(id_text("a").alias("t")).select(id_value("t", "bigint"))
    assert [r[0] for r in back.collect()] == ids

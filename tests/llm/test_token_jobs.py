"""Resampling, token alignment and token files against plain versions, on a warehouse of documents and on odd rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from salescope.llm import jobs, token_alignment, token_files
from salescope.llm.importance import composed, resample

#: Made up for these tests: nulls, empties, repeated rows and ids, special strings, long texts without spaces and characters that
#: tokenizers treat in their own ways.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "one two  three\n\nfour"), (4, "one two  three\n\nfour"), (4, "other text"), (5, "x" * 30_000), (6, "<|endoftext|> and <s> </s>"),
    (7, "a▁b stands for a space"), (8, "日本語 é   \x1c \t end "), (9, "Don't  STOP, it's 12.5% off!"), (10, "word " * 9000), (11, "\0 <0x41> \r\n"), (12, "é" * 700 + " tail"),
] + [(k, " ".join(f"w{k * j % 37}" for j in range(30))) for k in range(20, 60)]
ODD_TARGET = [(1, "w1 w2 w3 w4 two THREE"), (2, None), (3, ""), (4, "w1 w2")]


@pytest.fixture(scope="module", params=["documents", "odd"])
def corpus(request, spark, data_root):
    """Documents, their rows, and the texts of a target."""
    if request.param == "odd":
        docs = spark.createDataFrame([(i, t, f"made up {i}", "links") for i, t in ODD], "doc_id long, text string, row string, score string").repartition(3)
        target = spark.createDataFrame(ODD_TARGET, "item_id long, text string")
    else:
        docs, target = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")) for name in ("documents", "benchmark"))
    return docs, [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()], target


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_composed_checksums():
    for first, second in [(b"", b"a"), (b"one ", b"two"), (b"x", b"y" * 70_001)]:
        got = composed(np.array([zlib.crc32(first)], np.uint32), np.array([zlib.crc32(second)], np.uint32), np.array([len(second)]))
        assert got.tolist() == [zlib.crc32(first + second)]


def test_resampling(corpus):
    docs, texts, target = corpus
    words_of = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text: str) -> tuple[int, list[int]]:
        words = words_of.findall(text.encode().lower())
        return len(words), [zlib.crc32(run) % 10_000 for run in [*words, *map(b" ".join, zip(words, words[1:], strict=False))]]

    own = [features(text) for _, text in texts]
    s, t = Counter(b for _, found in own for b in found), Counter(b for r in target.collect() for b in features(r.text or "")[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want, ranks = [], {}
    for (doc_id, _), (n, found) in zip(texts, own, strict=True):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n))
    order = sorted((-row[3], row[0], k) for k, row in enumerate(want) if row[4] >= 20)
    ranks = {k: place for place, (_, _, k) in enumerate(order[: len(order) * 25 // 100], 1)}
    assert [r[:4] for r in rows(resample(docs, target))] == sorted(r[:4] for r in want)
    got = {(r.doc_id, r.rank) for r in resample(docs, target).collect() if r["rank"]}
    assert got == {(want[k][0], place) for k, place in ranks.items()} and len(got) == len(ranks)


def plain_alignment(texts: list[tuple[int, str]]) -> list[tuple]:
    """Byte by byte: which token of either side covers it."""
    one = Tokenizer.from_str(jobs.byte_tokenizer().decode())
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    byte_of = token_alignment._byte_of_character()
    found, counts = [], Counter()
    for doc_id, text in texts:
        a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
        first = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        second = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(first) == b"".join(second) == b" " + text.encode():
            found.append((doc_id, [], [], [], ""))
            continue
        ends = [set(np.cumsum([len(x) for x in side]).tolist()) for side in (first, second)]
        covers = [[k for k, x in enumerate(side) for _ in x] for side in (first, second)]
        links = sorted(set(zip(*covers, strict=True)))
        counts.update((a[i], b[j]) for i, j in links)
        groups = defaultdict(lambda: ([], []))
        shared = sorted(ends[0] & ends[1])
        for side, ids, pieces in ((0, a, first), (1, b, second)):
            for i, end in zip(ids, np.cumsum([len(x) for x in pieces]).tolist(), strict=True):
                groups[int(np.searchsorted(shared, end))][side].append(str(i))
        written = ";".join("|".join(map(",".join, groups[k])) for k in sorted(groups))
        found.append((doc_id, a, b, [(a[i], b[j]) for i, j in links], written))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted(
        (doc_id, len(a), len(b), written.count("|"), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), written)
        for doc_id, a, b, links, written in found
    )


@pytest.mark.parametrize("frequent", [1 << 19, 40])
def test_alignment(corpus, monkeypatch, frequent):
    """Also when few pairs travel to the tasks and the counts of all others are joined."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    docs, texts, _ = corpus
    aligned = token_alignment.align_documents(docs, jobs.byte_tokenizer(), jobs.piece_model())
    scores = token_alignment.score_links(aligned, token_alignment.count_pairs(aligned))
    found = aligned.drop("links").join(scores, "row", "left").join(token_alignment.write_groups(aligned), "row").drop("row").fillna(0)
    assert rows(found) == plain_alignment(texts)


def test_texts_are_aligned_in_small_slices():
    batch = pa.record_batch({"doc_id": range(1000), "text": ["x" * 1000] * 999 + [None]})
    slices = list(token_alignment._text_batches(iter([batch])))
    assert [i for ids, _ in slices for i in ids.to_pylist()] == list(range(1000))
    assert max(sum(map(len, texts)) for _, texts in slices) <= 1 << 17


def test_token_files(corpus, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 5000)
    docs, texts, _ = corpus
    library = Tokenizer.from_str(jobs.byte_tokenizer().decode())
    folder = f"{scratch}/token-files-{len(texts)}"
    files = token_files.write_token_files(docs, jobs.byte_tokenizer(), folder)
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    coded = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(coded) == sorted((i, [*library.encode(t, add_special_tokens=False).ids, 0]) for i, t in texts)
    assert [i for i, _ in coded] == sorted(i for i, _ in texts)
    assert [r.start for r in found] == np.cumsum([0, *(len(ids) for _, ids in coded)]).tolist()[:-1]
    assert files.count() > 2


def test_any_token_is_read_alone():
    draw = random.Random(5)
    ids = np.array([draw.choice([0, 255, 256, 50_000, 65_536, 2**32 - 1, draw.randrange(300)]) for _ in range(3000)], np.uint32)
    found = token_files.TokenFile(token_files.pack_tokens(np.array([3, 8]), np.array([0, 1000, 3000]), ids))
    assert [found.token(k) for k in range(3000)] == ids.tolist() == found.tokens(0, 3000).tolist()
    assert all((found.tokens(a, b) == ids[a:b]).all() for a, b in [(0, 0), (511, 513), (512, 1024), (7, 2999), (3000, 3000)])
    assert found.document(1).tolist() == ids[1000:].tolist() and found.doc_ids.tolist() == [3, 8]
    assert token_files.TokenFile(token_files.pack_tokens(np.zeros(0), np.zeros(1), ids[:0])).size == 0


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, rank string")
    aligned = token_alignment.align_documents(docs, jobs.byte_tokenizer(), jobs.piece_model())
    files = token_files.write_token_files(docs, jobs.byte_tokenizer(), f"{scratch}/no-tokens")
    results = [resample(docs, docs), token_alignment.score_links(aligned, token_alignment.count_pairs(aligned)), token_files.read_token_files(files, f"{scratch}/no-tokens")]
    assert [df.count() for df in results] == [0, 0, 0]

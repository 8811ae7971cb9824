"""Every corpus operator against a brute-force version, on a warehouse of documents and on odd rows made up here."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import defaultdict
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from salescope.llm import jobs, near_dedup, suffix_dedup
from salescope.llm.decontaminate import find_leaks
from salescope.llm.exact_dedup import golomb_decode, golomb_encode, group_exact_copies
from salescope.llm.line_dedup import drop_common_lines
from salescope.llm.main_text import cut_text, extract_main_text, infer_article
from salescope.llm.merges import LITERAL, MergeModel
from salescope.llm.near_dedup import link_near_copies
from salescope.llm.phrase_dedup import drop_repeated_phrases
from salescope.llm.rows import stored
from salescope.llm.suffix_dedup import drop_repeated_bytes
from salescope.llm.token_counts import count_tokens
from salescope.llm.toxicity import score_documents, train_classifier
from salescope.llm.varied_pieces import Draws, VariedCodes, decode_documents, encode_documents, numbered

SPACES = " \t\n\v\f\r"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PHRASE = " ".join(f"w{k}" for k in range(90))

#: Made up for these tests: nulls, empties, repeated rows and ids, ties, overlapping repeats and a text that repeats itself.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, PHRASE), (5, PHRASE + " end"), (5, "another text under the same id"), (6, PHRASE), (6, PHRASE),
    (7, "ha " * 400), (8, "x " + PHRASE[50:470] + " y"), (9, "A common line of many documents\n" + "a" * 399), (10, "a common LINE of many documents \nb"),
    (11, "A common line of many documents\nA common line of many documents\r"), (12, "é" * 500 + "▁ ▁"), (13, "one two"), (14, "one two"), (15, "\0 <s> </s> 日本"),
]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["documents", "odd"])
def corpus(request, spark, data_root):
    if request.param == "odd":
        rows = [(i, t, f"made up {i}") for i, t in ODD]
        docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    else:
        docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    return docs, [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_exact_copies(corpus):
    docs, texts = corpus
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub("[\x20\x09-\x0D]", "", t)].append((-len(t), i))
    want = sorted((i, min(own)[1], len(own), min(own)[1] == i, sha(bare)) for bare, own in groups.items() for _, i in own)
    assert rows(group_exact_copies(docs, list_size=20)) == want


def test_golomb_codes_round_trip():
    import numpy as np

    gaps = np.array([0, 1, 2**40, 77, 2**20], np.uint64)
    for low_bits in (18, 36):
        assert (golomb_decode(*golomb_encode(gaps, low_bits), len(gaps), low_bits) == gaps).all()


def test_token_counts_and_round_trip(corpus):
    docs, texts = corpus
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert rows(count_tokens(docs, model)) == sorted((i, len(t.encode()), n := len(library.encode(t)), n > 4096) for i, t in texts)
    varied = encode_documents(docs, model, seed=3)
    assert rows(decode_documents(varied, model).select("doc_id", "text")) == sorted(texts)
    plain = encode_documents(docs, model, dropout=0).collect()
    assert sorted((r.doc_id, r.token_ids) for r in plain if "▁" not in dict(texts)[r.doc_id]) == sorted((i, library.encode(t)) for i, t in texts if "▁" not in dict(texts)[i])
    assert sum(len(r.token_ids) for r in varied.collect()) > sum(len(r.token_ids) for r in plain)


def test_words_are_cut_anew_wherever_they_stand(spark):
    """A word that stands in many places is cut in all its likely ways, and alike when asked again."""
    docs = spark.createDataFrame([(i, " ".join(["international"] * 500)) for i in range(8)], "doc_id long, text string")
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = rows(encode_documents(docs, model))
    words = ["▁" + w for _, ids in coded for w in " ".join(map(library.id_to_piece, ids)).split("▁")[1:]]
    assert len(words) == 4000 and len(set(words)) > 20
    assert len({tuple(ids) for _, ids in coded}) == 8 and coded == rows(encode_documents(docs.repartition(5), model))


def test_parts_merge_side_by_side_as_they_do_alone():
    """Made-up words and odd characters, cut under many draws; the longest one merges alone in any case."""
    model = MergeModel(jobs.piece_model())
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("aeinorst"), size)) for size in random.integers(1, 12, 3000)]
    text = " ".join([*words, "né▁ 日本  \0", "tion" * 40])
    parts = model.parts("▁" + text.replace("▁", LITERAL).replace(" ", "▁"))
    for dropout in (0, 0.1, 0.6):
        codes = VariedCodes(model, 3, dropout)
        keys = numbered(numbered(codes.seed ^ np.uint64(8), np.array([1])), np.arange(1, len(parts) + 1))
        draws, want = Draws(keys, dropout), []
        for k, part in enumerate(parts):
            at = 0
            for size in filter(None, model.symbols(part, draws.of(k, 3 * len(part)))):
                piece, at = part[at : at + size], at + size
                want += [model.ids[piece]] if piece in model.ids else [model.byte_ids[b] for b in piece.replace(LITERAL, "▁").encode()]
        ids, bounds = codes.of([None, text, ""], np.array([7, 8, 9]))
        assert ids.tolist() == want and bounds.tolist() == [0, 0, len(want), len(want)]


def test_new_words_do_not_merge_one_by_one(monkeypatch):
    """Words that never come again cost no heap each."""
    codes = VariedCodes(MergeModel(jobs.piece_model()), 0, 0.1)
    monkeypatch.setattr(MergeModel, "symbols", lambda *_: pytest.fail("merged alone"))
    ids, _ = codes.of([" ".join(f"word{k:x}" for k in range(5000))], np.array([1]))
    assert len(ids) > 5000


def test_common_lines(corpus):
    docs, texts = corpus
    held = defaultdict(list)
    for i, t in texts:
        for key in {line.strip(SPACES).encode().lower() for line in t.split("\n") if len(line.strip(SPACES)) >= 20}:
            held[key].append(i)

    def stays(i: int, line: str) -> bool:
        own = held.get(line.strip(SPACES).encode().lower(), [])
        return len(own) < 3 or max(own) == i

    want = []
    for i, t in texts:
        left = [line for line in t.split("\n") if stays(i, line)]
        want.append((i, "\n".join(left), t.count("\n") + 1, t.count("\n") + 1 - len(left)))
    assert rows(drop_common_lines(docs, batches=6)) == sorted(want)


@pytest.mark.parametrize("block", [(50_000, 2_000_000), (20, 1500)])
def test_near_copies(corpus, monkeypatch, block):
    """Also when buckets and groups are larger than what a task compares at a time."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block[0])
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block[1])
    docs, texts = corpus
    sets = []
    for _, t in texts:
        words = WORD.findall(t.encode().lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = {i: i for i, _ in texts}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    seen = defaultdict(list)
    for k, own in enumerate(sets):
        # Two sets that share three quarters of their union share one of these.
        telling = sorted(own)[: len(own) - ceil(0.75 * len(own)) + 1]
        for other in {o for shingle in telling for o in seen[shingle]}:
            shared = len(own & sets[other])
            if 100 * shared >= 75 * (len(own) + len(sets[other]) - shared):
                a, b = sorted((find(texts[k][0]), find(texts[other][0])))
                root[b] = a
        for shingle in telling:
            seen[shingle].append(k)
    assert rows(link_near_copies(docs)) == sorted((i, len(own), find(i), find(i) == i) for (i, _), own in zip(texts, sets, strict=True))


def test_only_texts_that_may_have_near_copies_are_shuffled(spark):
    docs = spark.range(20_000).select(F.xxhash64("id").alias("row"), "id")
    wanted = docs.where("id % 100 = 7")
    left = {r.id for r in near_dedup.sift(docs, wanted).collect()}
    assert {k for k in range(20_000) if k % 100 == 7} <= left and len(left) < 400


def test_sketches_of_a_large_bucket_are_compared_in_little_memory():
    n = 20_000
    sketch = np.arange(near_dedup.REGISTERS, dtype=np.uint16).tobytes()
    rows = pa.table({"bucket": np.zeros(n, np.int64), "id": np.arange(n), "n_shingles": np.full(n, 50), "sketch": [sketch] * n})
    tracemalloc.start()
    links = near_dedup._link_buckets(0.5)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.num_rows == n - 1 and set(links["b"].to_pylist()) == {0}
    assert peak < 40e6


def test_repeated_phrases(corpus):
    docs, texts = corpus
    seen, left = set(), {}
    for i, t in sorted(set(texts)):
        words = WORD.findall(t.encode())
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        left[i, t] = (i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))
    assert rows(drop_repeated_phrases(docs)) == sorted(left[doc] for doc in texts)


def test_repeated_bytes(corpus):
    docs, texts = corpus
    length, places = 400, defaultdict(int)
    for _, t in texts:
        for k in range(len(t.encode()) - length + 1):
            places[hash(t.encode()[k : k + length])] += 1
    want = []
    for i, t in texts:
        data, gone, upto, runs = t.encode(), 0, 0, 0
        left = []
        for k in range(len(data) - length + 1):
            if places[hash(data[k : k + length])] > 1:
                if k > upto or not runs:
                    left.append(data[upto:k])
                    runs += 1
                gone += k + length - max(k, upto)
                upto = k + length
        want.append((i, b"".join([*left, data[upto:]]), len(data), gone, runs))
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in drop_repeated_bytes(docs).collect()) == sorted(want)


def test_passages_around_a_frequent_anchor_are_compared_in_little_memory():
    """All runs have one anchor in random surroundings; two of them share their first 700 bytes."""
    n, make = 6_000, np.random.default_rng(1).bytes
    anchor = make(64)
    content = [make(336) + anchor + make(336) for _ in range(n)]
    content[-1] = content[0][:700] + make(36)
    runs = {"row": np.arange(n), "start": np.full(n, 5), "n": np.full(n, 337), "lead": np.full(n, 336), "anchor": np.full(n, 9), "content": pa.array(content, pa.binary())}
    tracemalloc.start()
    found = suffix_dedup._sort_suffixes(400)(pa.table(runs))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(map(tuple, zip(*found.to_pydict().values(), strict=True))) == [(0, 5, 301), (n - 1, 5, 301)]
    assert peak < 100e6


def test_workers_get_large_rows_in_small_batches(spark):
    def weigh(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes]), "rows": pa.array([batch.num_rows])})

    large = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 50_000).alias("text"))
    sizes = stored(large.mapInArrow(weigh, "bytes long, rows long"), "sizes").collect()
    assert sum(r.rows for r in sizes) == 400 and max(r.bytes for r in sizes) < 5e6


def test_toxic_documents_are_found(spark):
    """Held-out accuracy on made-up texts in which one word marks the toxic ones."""
    texts = [(i, " ".join(f"word{i * k % 97}" for k in range(1, 60)) + (f" vile{'ness' * (i % 3)}" if i % 7 == 0 else "")) for i in range(1400)]
    docs = spark.createDataFrame([*texts, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(700)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_documents(docs, train_classifier(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 7 == 0) for i in range(700, 1400))
    assert right >= 690 and 0 <= scores[5000] == scores[5001] < 0.5
    assert {r.score for r in score_documents(docs, train_classifier(docs, labels.limit(0))).collect()} == {0.0}


def test_questions_leak_with_other_values(spark):
    question = "Tom buys 5 kg of apples and Ann sells 3 kg of them to Tom for 9 dollars."
    texts = [
        (1, f"Well. {question} Yes"), (2, "Bob buys 7 lb of apples and Eve sells 2 lb of them to Bob for 8 euros."), (4, None), (5, ""),
        (3, "Bob buys 7 lb of apples and Eve sells 2 lb of them to Eve for 8 euros."), (6, "Nothing of the kind is asked here, whatever Tom and Ann may buy."),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "Too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_changed > 0) for r in find_leaks(docs, benchmark).orderBy("doc_id").collect()] == [(1, 1, False), (2, 1, True)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_changed_questions_leak(spark):
    """Made-up questions with words added, written apart or quoted in part, and with numbers that are equal by chance."""
    twenty = "every morning the old baker walks slowly to market where Tom sells him fresh eggs and butter for his cakes"
    long = " ".join(f"word{'abcdefghij'[k // 10]}{'abcdefghij'[k % 10]}" for k in range(59))
    fruit = "there are 3 apples and 3 pears in the basket so how many fruits are left"
    weight = "the farmer carries a sack of 5 kg wheat up the hill to his mill"
    words = long.split()
    texts = [
        (1, twenty.replace("Tom", "Mary Ann")), (2, " ".join([*words[:30], "more", *words[30:]])), (3, " ".join(words[:28])), (4, fruit.replace("3 a", "4 a").replace("3 p", "5 p")),
        (5, weight.replace("5 kg", "7kg")), (6, " ".join(words[:9]) + " and nothing else of it"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate([twenty, long, fruit, weight])), "item_id long, text string")
    assert rows(find_leaks(docs, benchmark).select("doc_id", "item_id")) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]


def test_short_questions_leave_clean_documents(spark, scratch):
    """Made-up items of few words, or of names and numbers only, beside texts that hold other ones."""
    names = "Ann Bob Eve Tom Sue Max Kim Joe Lea"
    items = [(0, "42"), (1, "Paris"), (2, "Who wrote Hamlet?"), (3, names)]
    texts = [(1, "In 1999 Rome had 17 kings."), (2, "He saw Paris in 1980"), (3, "Who wrote Faust?"), (4, "Tell me: who wrote Hamlet? Now."), (5, names.replace("Ann", "Ian").replace("Kim", "Tim")), (6, f"So {names}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows(find_leaks(docs, benchmark).select("doc_id", "item_id")) == [(2, 1), (4, 2), (6, 3)]
    benchmark.write.parquet(f"{scratch}/short-items/benchmark.parquet")
    assert [i for i, _ in rows(drop_benchmark_leaks(spark, docs, f"{scratch}/short-items"))] == [1, 2, 3, 5]


def test_short_questions_are_found_in_quotation_marks(spark):
    """Made-up items that end in white space, and quotes of them."""
    items = spark.createDataFrame([(1, "Who wrote Hamlet?\n"), (2, "\t... ?")], "item_id long, text string")
    texts = [(1, 'She asked: "Who wrote Hamlet?"'), (2, "(who wrote Hamlet)"), (3, "Who wrote\nFaust? Hamlet?"), (4, "\nWho wrote Hamlet?")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert rows(found.select("doc_id", "item_id", "n_changed")) == [(1, 1, 0), (2, 1, 0), (4, 1, 0)]


def test_benchmark_leaks_match_search(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    want = {(d.doc_id, b.item_id) for d in texts for b in items if b.text in d.text}
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()} == want


def test_articles_are_cut_out(spark):
    """Made-up pages of one template without article elements."""
    page = (
        '<html><body><div class="top"><a>Home</a></div><div class="post"><h1>{0} title</h1><p>{0} &amp; one<br>\n two</p><div class="comments"><p>{0} silly</p></div>'
        '<p>{0} three</p><form>Name</form></div><div class="foot">bye</div></body></html>'
    )
    pages = [page.format(" ".join(f"{name}{k}" for k in range(9))) for name in "abcd"]
    article = infer_article(pages)
    a = " ".join(f"a{k}" for k in range(9))
    want = f"{a} title\n{a} & one two\n{a} three"
    assert article == "div post" and cut_text(pages[0], article) == want
    table = [(k, "https://x.example/1", p) for k, p in enumerate(pages)] + [(8, None, None), (9, "bad", ""), (10, "https://y.example", "<p>only <b>text"), (10, "https://y.example", "<p>only <b>text")]
    got = rows(extract_main_text(spark.createDataFrame(table, "page_id long, url string, html string")).select("page_id", "text"))
    assert got[0] == (0, want) and got[4:] == [(8, ""), (9, ""), (10, "only text"), (10, "only text")]


def test_articles_keep_what_is_around_their_inner_container():
    """Made-up pages whose title, lead and last paragraph lie beside the container of the long text."""
    page = '<body><div class="top">Home</div><article><h1>{0} title</h1><p>{0} lead</p><div class="content"><p>{1}</p></div><div class="end"><p>{0} end</p></div></article></body>'
    pages = [page.format(name, " ".join(f"{name}{k}" for k in range(200))) for name in "abcd"]
    text = cut_text(pages[0], infer_article(pages)).split("\n")
    assert [text[0], text[1], text[-1], len(text)] == ["a title", "a lead", "a end", 4]


def test_a_rare_template_of_a_large_host_has_its_own_article(spark):
    """Made-up pages: one in twenty comes from another template, and one page is the only one of its kind."""
    usual = '<body class="id-{0}"><div class="links">Home</div><div class="post" id="post-{0}"><p>{1}</p></div><div class="tail">end</div></body>'
    rare = '<body><div class="tail">Rare</div><div class="recipe"><h1>{0}</h1><div class="steps"><p>{1}</p><p>{1} again</p></div></div><div class="links">Home</div></body>'
    alone = '<body><div class="links">Home</div><div class="box">Box</div><div class="post" id="post-{0}"><p>{1}</p></div></body>'
    pages = [(k, "https://big.example/", (rare if k % 20 == 7 else usual).format(k, f"text {k}")) for k in range(400)] + [(400, "https://big.example/", alone.format(1, "text 400"))]
    want = [(k, f"{k}\ntext {k}\ntext {k} again" if k % 20 == 7 and k < 400 else f"text {k}") for k in range(401)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert rows(extract_main_text(table.repartition(7)).select("page_id", "text")) == want


def test_long_pages_of_many_containers_keep_their_text(spark):
    """Made-up pages with thousands of sections, each with a comment below."""
    page = "<body><main>" + "".join(f'<section><p>{{0}} {k}</p></section><p class="comment">no' for k in range(3000)) + "</main></body>"
    table = spark.createDataFrame([(k, "https://long.example", page.format(name)) for k, name in enumerate("ab")], "page_id long, url string, html string")
    assert rows(extract_main_text(table).select("page_id", "text")) == [(i, "\n".join(f"{name} {k}" for k in range(3000))) for i, name in enumerate("ab")]


def test_left_out_elements_end_without_end_tags():
    """Made-up pages with unclosed adverts, and with ids that are made from titles."""
    pages = {
        '<article><p class="ad">Buy<p>text</p><p>more</p></article>': "text\nmore",
        '<article><ul><li class="ad">Buy <b>now<li>one<li>two</ul><p>end</article>': "one\ntwo\nend",
        '<article><div><p class="promo">Buy</div>text</article><p>foot': "text",
        '<article><table><tr><td class="ad">Buy<table><tr><td>it</table>now<td>cell</table></article>': "cell",
        '<article><div class="ad"><div>Buy</div><p>it</div><h2 id="related-work">Related work</h2><section id="social-impact"><p>Impact</section></article>': "Related work\nImpact",
        '<head><title>Title</title><meta name="x"><body><article><p>no end of the head</article>': "no end of the head",
        '<article><p>before <svg class="share" viewBox="0 0 1 1"/> after<svg><text>icon</text></svg> it</article>': "before after it",
        '<article><p>text<section id="comments"><p>silly</section><div id="site-footer">foot</div></article>': "text",
    }
    assert {page: cut_text(page, "article") for page in pages} == pages


def test_empty_tables(spark):
    docs, model = spark.createDataFrame([], "doc_id long, text string, row string"), jobs.piece_model()
    results = [group_exact_copies(docs), count_tokens(docs, model), decode_documents(encode_documents(docs, model), model), drop_common_lines(docs)]
    results += [link_near_copies(docs), drop_repeated_phrases(docs), drop_repeated_bytes(docs), score_documents(docs, None)]
    results.append(extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")))
    assert reduce(int.__add__, [df.count() for df in results]) == 0

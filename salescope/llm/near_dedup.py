"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each of a sketch's registers holds, on an exponential scale and cut off at both
ends, the minimum over the set of a hash of its own; so the sketch of a union is the maximum of the sketches, and two
sketches agree in a register about as often as the sets are similar.

1. Documents with equal sets are one *class* from here on.
2. Registers are taken in bands. Classes that agree in a whole band meet in a bucket. There the two sketches are compared by
   likelihood: how many registers are larger in one, in the other or equal, given both set sizes, fits one similarity best.
   Links that may be similar enough join classes to candidate groups.
3. The texts of a group's classes come together, and links are confirmed on the full sets of shingles.

Within a bucket or group, members are compared with one pivot after another, and only members of different components are
compared further: a group of thousands of copies costs a few passes over it, yet no link that would join two is missed.

No task holds a large group. All members of a very large bucket count as linked at first. A group with more text than a task should
hold is dealt over parts, and each part is confirmed on its own. Then, round by round, members that are not yet in their group's
largest component are sent to all of its parts and compared with everything there: one of each component at first, then four
times as many each round. For copies of one template a single round joins the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.rolling import BYTE_VALUES, TextSlice, mix, span_hashes, text_slices, window_hashes, word_spans
from salescope.llm.rows import keyed, stored

BANDS, BAND_ROWS = 25, 4
REGISTERS = BANDS * BAND_ROWS
#: Registers count steps of this base, from RATE times the least hash of a set of one; two bytes hold any size of set.
BASE, RATE = 1.001, 20.0
#: Sketches this much less similar than asked for (over four standard errors) are compared in full as well.
MARGIN = 0.25
#: Rows of a task that compares sketches, on average; a bucket with more is not compared at this stage.
BLOCK_ROWS = 50_000
#: Shingles of a task that compares texts (some 30 bytes each with what is worked out from them).
BLOCK_SHINGLES = 2_000_000
#: Pairs of sketches whose likely similarity is worked out at a time (some 3 kB each).
PAIRS_AT_ONCE = 4_000
#: Words of 64 bits that tell which texts are needed. They are sent to every task, so their number does not grow with the corpus.
SIEVE_WORDS = 1 << 18

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in a row, sorted, and where each text's begin (one more at the end)."""
    data = _LOWER[part.data]
    starts, ends = word_spans(data)
    words = span_hashes(BYTE_VALUES[data], starts, ends)
    first = np.searchsorted(starts, np.append(part.starts, len(part.data) + 1))
    counts = np.diff(first)
    windows = window_hashes(words, width)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    inside = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(counts - width + 1, 0)) - np.maximum(counts - width + 1, 0), np.maximum(counts - width + 1, 0))
    shingles = windows[first[:-1][text] + inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = span_hashes(words, first[short], first[short + 1])
        text, shingles = np.concatenate((text, short)), np.concatenate((shingles, whole))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of each non-empty set: its registers as bytes."""
    out = np.empty((len(starts), REGISTERS), np.uint16)
    for k, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((shingles ^ seed) * seed >> np.uint64(11), starts)
        uniform = (least.astype(np.float64) + 0.5) / 2.0**53
        out[:, k] = np.clip(np.floor(1 - np.log(-np.log1p(-uniform) / RATE) / np.log(BASE)), 0, 65535)
    return out


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, first = shingle_sets(part, width)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            sums, mixed, sketches = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64), [None] * len(sizes)
            if len(full):
                sums[full] = np.add.reduceat(shingles, first[full])
                mixed[full] = np.add.reduceat(mix(shingles), first[full])
                for k, own in zip(full.tolist(), registers(shingles, first[full]), strict=True):
                    sketches[k] = own.tobytes()
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id"), "row": part.rows.column("row"), "n_shingles": pa.array(sizes, pa.int64()),
                    "set1": pa.array(sums.view(np.int64)), "set2": pa.array(mixed.view(np.int64)), "sketch": pa.array(sketches, pa.binary()),
                }
            )

    return sketch


def likely_similarity(greater: np.ndarray, less: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The similarity that best explains how many registers are greater and less in sketch a than in b, for given set sizes."""
    grid = np.linspace(0, 1, 41)
    share = (n_a / (n_a + n_b))[..., None]
    # A register is greater in a when the least hash of a union b is one of a's own elements, by a whole step at least.
    only_a = np.clip(share - (1 - share) * grid, 1e-9, 1)
    only_b = np.clip((1 - share) - share * grid, 1e-9, 1)
    p_greater, p_less = (-np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE) for x in (only_a, only_b))
    equal = REGISTERS - greater - less
    fit = greater[..., None] * np.log(p_greater) + less[..., None] * np.log(p_less) + equal[..., None] * np.log(np.clip(1 - p_greater - p_less, 1e-9, 1))
    return grid[fit.argmax(axis=-1)]


def join_similar(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component of each of ``n`` members under the links that ``similar(member, others)`` tells."""
    label = np.full(n, -1)
    done = np.zeros(n, bool)

    def ask(member: int, others: np.ndarray) -> None:
        near = others[similar(member, others)]
        done[member] = True
        for own in np.unique(label[near]).tolist():
            label[near if own < 0 else label == own] = label[member]

    for pivot in range(n):
        if label[pivot] < 0:
            label[pivot] = pivot
            ask(pivot, np.flatnonzero(np.arange(n) != pivot))
    # Members that no pivot has brought together may still be linked with each other; those of the largest component needn't ask.
    while True:
        values, sizes = np.unique(label, return_counts=True)
        asking = np.flatnonzero((label != values[sizes.argmax()]) & ~done)
        if not len(asking):
            return label
        ask(asking[0], np.flatnonzero(label != label[asking[0]]))


def _links(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from every member to the first of its component."""
    _, first, inverse = np.unique(label, return_index=True, return_inverse=True)
    return ids, ids[first[inverse]]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bands = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, BANDS)
            for band in range(BANDS):
                key = mix(bands[:, band] ^ _SEEDS[band])
                yield pa.record_batch({"bucket": pa.array(key.view(np.int64)), "id": batch.column("id")})


def _link_buckets(least: float):
    def link(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"].to_numpy()
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        wide = np.diff(cuts) > 2
        ids, sizes = rows["id"].to_numpy()[order], rows["n_shingles"].to_numpy()[order].astype(np.float64)
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)[order]

        def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            found = np.minimum(sizes[i], sizes[j]) >= least * np.maximum(sizes[i], sizes[j])
            comparable = np.flatnonzero(found)
            for at in range(0, len(comparable), PAIRS_AT_ONCE):
                part = comparable[at : at + PAIRS_AT_ONCE]
                a, b = sketches[i[part]], sketches[j[part]]
                found[part] = likely_similarity((a > b).sum(axis=1), (a < b).sum(axis=1), sizes[i[part]], sizes[j[part]]) >= least
            return found

        pairs = cuts[:-1][np.diff(cuts) == 2]
        pairs = pairs[near(pairs, pairs + 1)]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for start, end in zip(cuts[:-1][wide].tolist(), cuts[1:][wide].tolist(), strict=True):
            def similar(k: int, others: np.ndarray, start=start) -> np.ndarray:
                return near(np.full(len(others), start + k), start + others)

            left, right = _links(ids[start:end], join_similar(end - start, similar))
            a.append(left[left != right])
            b.append(right[left != right])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return link


def _comparer(rows: pa.Table, width: int, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which of some rows are linked with a given one, by their full sets of shingles."""
    sets = [shingle_sets(part, width) for batch in rows.to_batches(max_chunksize=1000) for part in text_slices([batch])]
    sizes = np.concatenate([np.diff(first) for _, first in sets])
    hashes = np.concatenate([own for own, _ in sets])
    del sets
    # Shingles are numbered in the order of their hashes, in place and in few bytes: these arrays are most of what a task holds.
    order = np.argsort(hashes)
    hashes = hashes[order]
    numbers = np.zeros(len(hashes), np.int32)
    np.cumsum(hashes[1:] != hashes[:-1], out=numbers[1:])
    shingles = np.empty_like(numbers)
    shingles[order] = numbers
    held = np.zeros(int(numbers[-1]) + 1, bool)
    del hashes, order, numbers
    first = np.concatenate(([0], np.cumsum(sizes)))

    def similar(k: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return np.zeros(0, bool)
        held[shingles[first[k] : first[k + 1]]] = True
        shared = np.add.reduceat(held[shingles], first[:-1], dtype=np.int64)[others]
        held[shingles[first[k] : first[k + 1]]] = False
        return 100 * shared >= percent * (sizes[others] + sizes[k] - shared)

    return similar


def _confirm(width: int, percent: int):
    """All components of the parts in a task."""

    def confirm(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([("part", "ascending"), ("id", "ascending")])
        part, ids = rows["part"].to_numpy(), rows["id"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        a, b = [ids[:0]], [ids[:0]]
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            left, right = _links(ids[start:end], join_similar(end - start, _comparer(rows.slice(start, end - start), width, percent)))
            a.append(left)
            b.append(right)
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return confirm


def _ask(width: int, percent: int):
    """The links between asking members and those of a part."""

    def ask(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, asking = rows["id"].to_numpy(), np.flatnonzero(rows["asks"].to_numpy())
        similar, everyone = _comparer(rows, width, percent), np.arange(len(ids))
        near = [everyone[similar(k, everyone)] for k in asking.tolist()]
        return pa.table({"a": np.repeat(ids[asking], [len(found) for found in near]), "b": ids[np.concatenate([everyone[:0], *near])]})

    return ask


def sift(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows that ``wanted`` doesn't name in ``row``, so that their texts are not shuffled for a join.

    None that it names is lost. The larger ``wanted``, the more others stay.
    """
    place = {"word": F.pmod("row", F.lit(SIEVE_WORDS)), "bit": F.pmod(F.shiftright("row", 32), F.lit(64)).cast("int")}
    bits = wanted.withColumns(place).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return docs.withColumns(place).join(F.broadcast(bits), "word").where(F.getbit("bits", "bit") == 1).select(docs.columns)


def _join_parts(members: DataFrame, docs: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """``links`` with those between the parts of groups that lie in several ones.

    Ends when nobody is left to ask: each member is in its group's largest component or has been compared with all others.
    """
    split = stored(members.where("parts > 1"), "split-groups")
    if split.isEmpty():
        return links
    texts = stored(sift(docs.select("row", "text"), split).join(split.select("row", "id", "component", "part", F.lit(False).alias("asks")), "row").drop("row"), "split-texts")
    asked = split.select("id").limit(0)
    for turns in (4**k for k in count()):
        now = split.join(connected_components(links).withColumnRenamed("component", "linked"), "id")
        size = now.groupBy("component", "linked").count()
        largest = size.groupBy("component").agg(F.max_by("linked", F.struct("count", "linked")).alias("linked"))
        left = now.join(largest, ["component", "linked"], "left_anti").join(asked, "id", "left_anti")
        turn = F.row_number().over(Window.partitionBy("component", "linked").orderBy("id"))
        upto = F.sum("n_shingles").over(Window.partitionBy("component").orderBy("turn", "id"))
        asking = left.withColumn("turn", turn).where(F.col("turn") <= turns).withColumn("upto", upto)
        asking = asking.where(F.col("upto") - F.col("n_shingles") < BLOCK_SHINGLES)
        asking = stored(asking.select("row", "id", "component", "parts"), "asking")
        if asking.isEmpty():
            return links
        # The own part sees an asking member twice, which adds a link to itself.
        guests = sift(docs.select("row", "text"), asking).join(asking, "row")
        guests = guests.select("text", "id", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"))
        met = texts.join(asking.select("component").distinct(), "component", "left_semi").select(guests.columns).union(guests)
        links = stored(links.union(met.groupBy("component", "part").applyInArrow(_ask(width, percent), "a long, b long").distinct()), "near-links")
        asked = asked.union(asking.select("id"))


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles (A-Z in lower case, words between white space; a shorter
    text is one shingle) share at least ``percent`` of their union. ``component_id`` is the smallest doc_id reachable over
    links, and the document that has it is ``kept``.

    A null or empty text, or one without words, has no shingles and no links. Rows that repeat a doc_id share a component. A
    row with a null doc_id is linked with nothing and kept. Other columns are ignored; an empty table gives an empty result.
    """
    docs = keyed(docs)
    sketches = docs.mapInArrow(_sketch(width), "doc_id long, row long, n_shingles long, set1 long, set2 long, sketch binary")
    sketches = stored(sketches, "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set1", "set2", "n_shingles").agg(F.min(F.struct("doc_id", "row", "sketch")).alias("first"))
    classes = stored(classes.select("set1", "set2", "n_shingles", F.col("first.doc_id").alias("id"), "first.row", "first.sketch"), "classes")
    buckets = classes.select("id", "sketch").mapInArrow(_buckets, "bucket long, id long")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("id").alias("n")).where("least < most")
    met = stored(buckets.join(shared.select("bucket", "least", "n"), "bucket"), "buckets")
    blocks = F.lit(met.count() // BLOCK_ROWS + 1)
    maybe = (
        met.where(F.col("n") <= BLOCK_ROWS)
        .select("bucket", "id")
        .join(classes.select("id", "n_shingles", "sketch"), "id")
        .groupBy(F.pmod("bucket", blocks).alias("block"))
        .applyInArrow(_link_buckets(percent / 100 - MARGIN), "a long, b long")
        .union(met.where(F.col("n") > BLOCK_ROWS).select("id", "least"))
    )
    groups = connected_components(maybe).join(classes.select("id", "row", "n_shingles"), "id")
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    members = stored(members, "groups")
    blocks = F.lit((members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    part = F.xxhash64("component", "part")
    links = sift(docs.select("row", "text"), members).join(members.select("row", "id", part.alias("part")), "row")
    links = stored(links.groupBy(F.pmod("part", blocks).alias("block")).applyInArrow(_confirm(width, percent), "a long, b long"), "near-links")
    links = _join_parts(members, docs, links, width, percent)
    found = connected_components(links).select("id", F.col("component").alias("linked"))
    found = classes.join(found, "id", "left").select("set1", "set2", "n_shingles", F.coalesce("linked", "id").alias("component_id"))
    found = stored(found, "components")
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(found, ["set1", "set2", "n_shingles"], "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))

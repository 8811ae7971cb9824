"""Passages of words that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Stretches of text that may repeat are dealt out in reference blocks by the anchors they share (``salescope.llm.repeats``), so a
document is parsed against every block that can hold a piece of it, and against no other. In a block, stretches are parsed in
the corpus's order. The index knows every passage of the asked length that came before. The parser is greedy: from a known
passage it copies on for as long as the text follows its source, which gives one long factor, and where a factor ends, it
looks up the passages across the boundary too, since they may come from another source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.repeats import Passages, covered, find_repeats
from salescope.llm.rolling import window_hashes
from salescope.llm.rows import keyed


def copied_factors(passages: list[int], index: dict[int, int], place: int) -> Iterator[tuple[int, int]]:
    """Parse one stretch: ``(first, number)`` of successive passages in each factor. New ones enter ``index`` from ``place``."""
    at, n = 0, len(passages)
    while at < n:
        source = index.setdefault(passages[at], place + at)
        end = at + 1
        if source != place + at:
            while end < n and index.get(passages[end]) == source + end - at:
                end += 1
            yield at, end - at
        at = end


def _parse(length: int):
    def parse(stretches: pa.Table) -> pa.Table:
        stretches = stretches.combine_chunks().sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = [np.frombuffer(x, np.uint64) for x in stretches["content"].to_pylist()]
        index: dict[int, int] = {}
        place, rows, starts, numbers = 0, [], [], []
        for row, start, own in zip(stretches["row"].to_pylist(), stretches["start"].to_pylist(), words, strict=True):
            for at, number in copied_factors(window_hashes(own, length).tolist(), index, place):
                rows.append(row)
                starts.append(start + at)
                numbers.append(number)
            place += len(own) + 1
        return pa.table({"row": pa.array(rows, pa.int64()), "start": pa.array(starts, pa.int64()), "n": pa.array(numbers, pa.int64())})

    return parse


def _keep_words(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = text.encode().split()
                gone = covered(spans, len(words), length)
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if spans else words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                }
            )

    return keep


def drop_repeated_phrases(docs: DataFrame, length: int = 20, gram: int = 6) -> DataFrame:
    """``doc_id``, the ``text`` that is left (words joined by single spaces), ``n_words`` (before) and ``n_removed``.

    A word goes when it lies in ``length`` consecutive words that also start earlier: in a smaller doc_id, or further up in the
    same document. Words are what stands between white space, unchanged. Repeats are judged on the input.

    A null or empty text has no words. A null doc_id counts as smaller than any other; rows with the same doc_id and text are
    one document, and both keep what it keeps. Other columns are ignored, and an empty table gives an empty result.
    """
    docs = keyed(docs)
    found = find_repeats(docs, Passages(length, gram, words=True, later_only=True), _parse(length))
    joined = docs.join(found, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_keep_words(length), "doc_id long, text string, n_words long, n_removed long")

"""Long byte strings that occur more than once, by suffix sorting in blocks with a cover sample.

Stretches of text that may repeat are dealt out by the anchors they share (``salescope.llm.repeats``). A task lays its
stretches out in one buffer and sorts their suffixes, one bucket (the suffixes around one anchor, or some small buckets) at a
time, so the memory for sorting doesn't grow with the buffer. The suffixes around a frequent anchor are sorted by parts, each with
those at some distances from it, since equal strings lie at equal distance:

* a bucket is sorted by the first ``PERIOD`` bytes of its suffixes;
* longer ties are resolved without reading on: the *cover sample* holds every ``PERIOD``-th place of the buffer with its rank
  among all of them, worked out beforehand by doubling, and each suffix meets the sample within ``PERIOD`` bytes.

A cover has to hold, for each pair of suffixes that may be equal, a common distance at which both are in the sample. Equal
strings lie at equal distance from their anchors, and stretches are laid out with anchors on multiples of ``PERIOD``; so the
only difference to cover is a multiple of it, and one place in each period does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.repeats import Passages, covered, find_repeats
from salescope.llm.rolling import window_hashes_of_bytes
from salescope.llm.rows import keyed

PERIOD = 32
#: Suffixes sorted at a time, unless one anchor has more at a single distance.
BUCKET = 250_000


def cover_ranks(buffer: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the string of at least ``depth`` bytes at every ``PERIOD``-th place of ``buffer``; equal strings rank equal."""
    words = buffer.view(">u8").reshape(-1, PERIOD // 8).astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    new = np.ones(len(order), bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]).any(axis=1)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    step = 1
    while step * PERIOD < depth:
        after = np.concatenate((ranks[step:], np.zeros(min(step, len(ranks)), np.int64)))
        ranks = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1] + 1
        step *= 2
    return ranks


def lay_out(stretches: list[bytes], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with all ``stretches``, each with its anchor on a multiple of the period, and where each begins."""
    sizes = np.array([len(s) for s in stretches])
    room = (sizes + 2 * PERIOD - 1) // PERIOD * PERIOD
    bases = np.cumsum(room) - room + -leads % PERIOD
    buffer = np.zeros(int(room.sum()) + 2 * PERIOD, np.uint8)
    for base, stretch in zip(bases.tolist(), stretches, strict=True):
        buffer[base : base + len(stretch)] = np.frombuffer(stretch, np.uint8)
    return buffer, bases


def by_distance(lead: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The passages of some runs in parts of about ``BUCKET``: the run of each and its number in it.

    A part holds all passages that lie at some distances before their anchors.
    """
    furthest = int(lead.max()) + 1
    step = furthest if n.sum() <= BUCKET else max(BUCKET // len(n), 1)
    for near in range(0, furthest, step):
        first, end = np.clip(lead - near - step + 1, 0, n), np.clip(lead - near + 1, 0, n)
        run = np.repeat(np.arange(len(n)), end - first)
        yield run, np.arange(len(run)) - np.repeat(np.cumsum(end - first) - end, end - first)


def _sort_suffixes(length: int):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("anchor")
        anchor, lead, n = (rows[c].to_numpy() for c in ("anchor", "lead", "n"))
        buffer, bases = lay_out(rows["content"].to_pylist(), lead)
        ranks = cover_ranks(buffer, length)
        heads = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))
        whole = window_hashes_of_bytes(buffer, length)
        repeated = np.zeros(int(n.sum()), bool)
        ends = np.cumsum(n)
        # Buckets begin where the anchor changes; some at a time.
        bucket_ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
        first = 0
        for k, end in enumerate(bucket_ends.tolist()):
            if end < len(anchor) and ends[bucket_ends[k + 1] - 1] - (ends[first] - n[first]) <= BUCKET:
                continue
            for piece, nth in by_distance(lead[first:end], n[first:end]):
                piece += first
                at = (ends - n)[piece] + nth
                place = bases[piece] + nth
                onward = -place % PERIOD
                keys = [ranks[(place + onward) // PERIOD], onward, *(heads[place + 8 * w].astype(np.uint64) for w in reversed(range(PERIOD // 8))), anchor[piece]]
                order = np.lexsort(keys)
                same = (whole[place[order[1:]]] == whole[place[order[:-1]]]) & (anchor[piece[order[1:]]] == anchor[piece[order[:-1]]])
                repeated[at[order[1:][same]]] = repeated[at[order[:-1][same]]] = True
            first = end
        hits = np.flatnonzero(repeated)
        piece = np.searchsorted(ends, hits, side="right")
        cuts = np.flatnonzero(np.concatenate(([True], (np.diff(hits) != 1) | (piece[1:] != piece[:-1])))) if len(hits) else hits
        owner = piece[cuts]
        start = rows["start"].to_numpy()[owner] + hits[cuts] - (ends - n)[owner]
        return pa.table({"row": rows["row"].to_numpy()[owner], "start": start, "n": np.diff(np.append(cuts, len(hits)))})

    return compare


def _keep_bytes(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            texts, sizes, removed, runs = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                gone = covered(spans, len(text), length) if spans else np.zeros(0, bool)
                texts.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text)
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"), "content": pa.array(texts, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
                }
            )

    return keep


def drop_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 64) -> DataFrame:
    """``doc_id``, the ``content`` that is left as bytes, ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs removed).

    A byte goes when it lies in a string of ``length`` bytes (UTF-8) that also starts anywhere else, in another document or in
    the same one. All its occurrences go. Repeats are judged on the input. What is left may cut a character in two.

    A null or empty text has no bytes. Each row counts as a document, so rows that repeat a long text lose it. Other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = keyed(docs)
    found = find_repeats(docs, Passages(length, gram, words=False, later_only=False), _sort_suffixes(length))
    joined = docs.join(found, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_keep_bytes(length), "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")

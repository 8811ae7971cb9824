"""Where long passages of documents repeat: the search that both passage jobs share.

A passage of ``length`` units (bytes or words) is judged at every start, but comparing all of them would move many times the
corpus. So each passage picks an *anchor*: of its shorter grams the one with the least hash, the leftmost of equal ones. Equal
passages pick equal anchors at equal distance. Successive passages that pick the same anchor are a *run*, and one row for each
run is all that is shuffled:

1. runs meet by their anchor. Where no other run has it, nothing repeats. Runs that are equal as a whole are decided at once;
2. only runs with equal anchors in different surroundings need their content. It is cut from the texts, and a function of
   the job compares the passages in it;
3. the decisions go back to their documents.

Copies within a slice of a task are decided there, so a text that makes up a third of the corpus sends few rows to any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rolling import BYTE_VALUES, TextSlice, mix, sliding_minimum, span_hashes, text_slices, window_hashes, word_spans
from salescope.llm.rows import stored

#: Runs that one task compares, on average.
BLOCK_RUNS = 100_000
#: Bytes of runs' content that one task compares, on average.
BLOCK_BYTES = 3_000_000

_LOW = np.uint64(0xFFFFFFFF)
RUN = {"row": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "n": pa.int64(), "lead": pa.int64(), "anchor": pa.int64()}
_RUN_SQL = ", ".join(f"{name} long" for name in RUN)


@dataclass(frozen=True)
class Passages:
    """What repeats: passages of ``length`` bytes or words with anchors of ``gram`` units.

    With ``later_only`` the earliest of equal passages (smallest doc_id, then start) isn't reported.
    """

    length: int
    gram: int
    words: bool
    later_only: bool

    def units(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A value for each unit, and where each text's units begin and how many there are."""
        if not self.words:
            return BYTE_VALUES[part.data], part.starts, part.sizes
        starts, ends = word_spans(part.data)
        first = np.searchsorted(starts, np.append(part.starts, len(part.data) + 1))
        return span_hashes(BYTE_VALUES[part.data], starts, ends), first[:-1], np.diff(first)


def find_runs(values: np.ndarray, first: np.ndarray, counts: np.ndarray, kind: Passages) -> dict[str, np.ndarray]:
    """The runs of some texts in a row: ``text``, ``start`` in it, number ``n`` of passages, ``lead`` from the first one's start
    to the anchor, the ``anchor``'s hash and a hash of the ``whole``."""
    grams = window_hashes(values, kind.gram)
    least = sliding_minimum((grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), kind.length - kind.gram + 1)
    long = np.flatnonzero(counts >= kind.length)
    sizes = counts[long] - kind.length + 1
    if not len(long):
        return {name: np.empty(0, np.int64) for name in ("text", "start", "n", "lead", "anchor", "whole")}
    starts = np.arange(sizes.sum()) + np.repeat(first[long] - np.cumsum(sizes) + sizes, sizes)
    chosen = least[starts]
    cuts = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1))))
    n, at = np.diff(np.append(cuts, len(starts))), (chosen[cuts] & _LOW).astype(np.int64)
    start = starts[cuts]
    text = long[np.searchsorted(np.cumsum(sizes), cuts, side="right")]
    whole = mix(span_hashes(values, start, start + n - 1 + kind.length) + (at - start).astype(np.uint64))
    return {"text": text, "start": start - first[text], "n": n, "lead": at - start, "anchor": grams[at].view(np.int64), "whole": whole.view(np.int64)}


def _first_of_groups(*keys: np.ndarray) -> np.ndarray:
    """Whether each element of sorted arrays differs from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _decide(runs: dict[str, np.ndarray], later_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of runs by anchor, whole and place; which of them repeat as a whole; and which are the first of their whole."""
    order = np.lexsort((runs["start"], runs["doc_id"], runs["whole"], runs["anchor"]))
    anchor, whole, doc_id, start, twin = (runs[c][order] for c in ("anchor", "whole", "doc_id", "start", "twin"))
    first = _first_of_groups(anchor, whole)
    group = np.cumsum(first) - 1
    if later_only:
        lead = np.flatnonzero(first)[group]
        return order, (doc_id != doc_id[lead]) | (start != start[lead]), first
    return order, (np.bincount(group) > 1)[group] | np.bincount(group, twin)[group].astype(bool), first


def _runs(kind: Passages, blocks: int):
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_runs(*kind.units(part), kind)
            text = found.pop("text")
            found |= {"row": part.column("row")[text], "doc_id": part.column("doc_id")[text], "twin": np.zeros(len(text), np.int64)}
            order, repeats, first = _decide(found, kind.later_only)
            found = {name: own[order] for name, own in found.items()}
            # A run that repeats here needs no answer. The first of its kind still stands for it elsewhere.
            asks = first | ~repeats
            found["twin"] = np.where(asks, repeats, 2).astype(np.int64)
            block = np.where(asks, found["anchor"], mix(found["row"].view(np.uint64)).view(np.int64)).view(np.uint64) % np.uint64(blocks)
            yield pa.record_batch({"block": block.astype(np.int64), **found})

    return runs


def _meet(later_only: bool):
    def meet(rows: pa.Table) -> pa.Table:
        runs = {name: rows[name].to_numpy() for name in (*RUN, "whole", "twin")}
        decided = runs["twin"] == 2
        known = {name: runs[name][decided] for name in RUN}
        runs = {name: own[~decided] for name, own in runs.items()}
        order, repeats, first = _decide(runs, later_only)
        runs = {name: runs[name][order] for name in RUN}
        new = _first_of_groups(runs["anchor"]) if len(order) else np.zeros(0, bool)
        wholes = np.bincount(np.cumsum(new) - 1, first) if len(order) else np.zeros(0)
        unclear = first & (wholes > 1)[np.cumsum(new) - 1] if len(order) else first
        parts = [known, {k: v[repeats] for k, v in runs.items()}, {k: v[unclear] for k, v in runs.items()}]
        joined = {name: np.concatenate([p[name] for p in parts]) for name in RUN}
        n_sure = len(parts[0]["row"]) + len(parts[1]["row"])
        return pa.table({**joined, "sure": np.arange(len(joined["row"])) < n_sure})

    return meet


def _cut(kind: Passages):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values, first, counts = kind.units(part)
            content = values if kind.words else part.data
            out: dict[str, list] = {name: [] for name in (*RUN, "content")}
            for k, runs in enumerate(part.rows.column("runs").to_pylist()):
                for run in runs:
                    for name in RUN:
                        out[name].append(run[name])
                    at = int(first[k]) + run["start"]
                    out["content"].append(content[at : at + run["n"] - 1 + kind.length].tobytes())
            yield pa.record_batch({**{name: pa.array(out[name], RUN[name]) for name in RUN}, "content": pa.array(out["content"], pa.binary())})

    return cut


def find_repeats(docs: DataFrame, kind: Passages, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``row`` and ``spans``, the repeating passages of each row of ``docs`` that has any, as a list of ``start`` and ``n``:
    passages begin at ``n`` successive units from ``start``.

    ``docs`` has ``row``, ``doc_id`` and ``text``. ``compare`` gets runs with equal anchors together, with their ``content``, and
    returns ``row``, ``start`` and ``n`` of the passages in them that repeat.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    # One run for about half a gram-free stretch; the text's size tells how many tasks they need.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    per_run = (kind.length - kind.gram + 2) // 2 * (6 if kind.words else 1)
    blocks = size // per_run // BLOCK_RUNS + 1
    runs = docs.mapInArrow(_runs(kind, blocks), "block long, start long, n long, lead long, anchor long, whole long, row long, doc_id long, twin long")
    met = stored(runs.groupBy("block").applyInArrow(_meet(kind.later_only), f"{_RUN_SQL}, sure boolean"), "repeats")
    unclear = met.where("not sure")
    blocks = F.lit((unclear.agg(F.sum(F.col("n") + kind.length)).first()[0] or 0) * (8 if kind.words else 1) // BLOCK_BYTES + 1)
    by_row = unclear.groupBy("row").agg(F.collect_list(F.struct(*RUN)).alias("runs"))
    content = docs.select("row", "text").join(by_row, "row").mapInArrow(_cut(kind), f"{_RUN_SQL}, content binary")
    compared = content.groupBy(F.pmod("anchor", blocks).alias("block")).applyInArrow(compare, "row long, start long, n long")
    spans = met.where("sure").select("row", "start", "n").union(compared)
    return spans.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def covered(spans: list[dict] | None, size: int, length: int) -> np.ndarray:
    """Which of ``size`` units lie in a passage of ``length`` units that ``spans`` reports."""
    change = np.zeros(size + 1, np.int64)
    if spans:
        start, n = (np.array([s[name] for s in spans]) for name in ("start", "n"))
        np.add.at(change, np.minimum(start, size), 1)
        np.add.at(change, np.minimum(start + n - 1 + length, size), -1)
    return np.cumsum(change[:-1]) > 0

"""Byte-pair merging with an agenda: a heap of candidate merges over a linked list of symbols.

Works for SentencePiece BPE models with byte fallback whose normaliser leaves text as it is. Such a model writes a space as
``▁``, puts one before the text and merges the adjacent pair whose joined piece has the best rank, leftmost first. No merge
reaches across two characters that stand side by side in no piece, so a text falls into short *parts* there that merge on their
own (a word and the space before it, or less). One part merges with a heap. Many short parts of equal length merge side by side, each
with the same agenda in a column of an array.

A model is read where the job is set up and travels to the tasks as bytes, so executors need no copy of the file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece

SPACE = "▁"
#: Stands for a ``▁`` of the text itself, where it must not turn into a space again. Valid text can't hold it.
LITERAL = "\udc81"
#: Longest part that merges side by side with others: a place and a rank share one number. For longer ones the heap is faster.
LONGEST_ALIKE = 62
#: Stands in an agenda where nothing can merge.
NOTHING = np.int32(2**31 - 1)


class MergeModel:
    """The merge ranks and pieces of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(read.vocab_size())
        self.pieces = [read.id_to_piece(i) for i in ids]
        special = {i for i in ids if read.is_control(i) or read.is_unknown(i) or read.is_unused(i)}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if read.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in ids if i not in special and not read.is_byte(i)}
        # Shifted, so that a start and a length fit below.
        order = sorted(self.ids.values(), key=lambda i: (-read.get_score(i), i))
        self.ranks = {self.pieces[i]: rank << 39 for rank, i in enumerate(order, 1)}
        joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        # A small number for each character that stands beside another one in a piece, 0 for all others.
        self.place = np.zeros(0x110000, np.uint16)
        characters = sorted({c for pair in joined for c in pair})
        self.place[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joined = np.zeros((len(characters) + 1,) * 2, bool)
        for first, second in joined:
            self.joined[self.place[ord(first)], self.place[ord(second)]] = True
        # Symbols as numbers: the rank of a piece, further numbers for characters that are in pieces only, 0 for all others.
        numbers = {self.pieces[i]: rank for rank, i in enumerate(order, 1)}
        for c in sorted({c for p in self.ids for c in p} - set(numbers)):
            numbers[c] = len(numbers) + 1
        self.token_ids = np.full(len(numbers) + 1, -1, np.int32)
        self.token_ids[1 : len(order) + 1] = order
        self.numbers = np.zeros(0x110000, np.int32)
        for c in filter(lambda symbol: len(symbol) == 1, numbers):
            self.numbers[ord(c)] = numbers[c]
        # Which two symbols merge, in order, and into which one. The last pair is never asked for.
        halves = ((numbers.get(p[:i]), numbers.get(p[i:]), numbers[p]) for p in self.ids for i in range(1, len(p)))
        pairs = sorted((a << 32 | b, whole) for a, b, whole in halves if a and b)
        self.pairs, self.merged = np.array([*pairs, (2**63 - 1, 0)], np.int64).T.copy()
        if len(self.byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids) or read.encode("ﬁ  x", out_type=str)[-2:] != [SPACE, f"{SPACE}x"]:
            raise ValueError("not a BPE model with byte fallback, words apart and text left as it is")

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Where parts begin in a text's code points, but for the first one."""
        place = self.place[codes]
        return np.flatnonzero(~self.joined[place[:-1], place[1:]]) + 1

    def parts(self, text: str) -> list[str]:
        """The text, with ``▁`` for spaces, cut wherever no merge can reach across."""
        cuts = self.cuts(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def symbols(self, part: str, drawn: Iterator[int] | None = None) -> list[int] | None:
        """Lengths of the part's symbols after merging; 0 where a symbol went into the one before it.

        When the agenda comes to a candidate merge, the next of ``drawn`` tells whether it is turned down. None if they run out;
        three for each character are always enough.
        """
        n, rank = len(part), self.ranks.get
        size, after, before = [1] * n, list(range(1, n + 1)), list(range(-1, n - 1))
        # A candidate is one number: its rank, then its start, then its length.
        agenda = [r | i << 8 | 2 for i in range(n - 1) if (r := rank(part[i : i + 2]))]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            i, length = top >> 8 & 0x7FFFFFFF, top & 0xFF
            own, j = size[i], after[i]
            if not own or j == n or own + size[j] != length:
                continue  # one of the two has merged with another symbol since
            if drawn is not None and (turned_down := next(drawn, None)) != 0:
                if turned_down is None:
                    return None
                continue
            size[i], size[j] = length, 0
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                further = length + size[k]
                if r := rank(part[i : i + further]):
                    heappush(agenda, r | i << 8 | further)
            if i and (r := rank(part[(h := before[i]) : i + length])):
                heappush(agenda, r | h << 8 | i + length - h)
        return size

    def candidates(self, first: np.ndarray, second: np.ndarray, row: np.ndarray) -> np.ndarray:
        """For each pair of symbols the number that it has in an agenda: its rank, then its place."""
        pair = first.astype(np.int64) << 32 | second
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at] << 6 | row, NOTHING).astype(np.int32)

    def merge_alike(self, symbols: np.ndarray, turned_down: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """The symbols of many parts after merging; -1 where a symbol went into the one before it.

        ``symbols`` has a column of symbol numbers for each part, at most LONGEST_ALIKE long. ``turned_down(step, parts)`` tells for
        which of the parts the candidate merge of this step is turned down; a part takes one step for each.
        """
        length, count = symbols.shape
        # An empty row at each end merges with nothing. All arrays are flat, so a symbol's neighbours are found by one number.
        found = np.zeros((length + 2) * count, np.int32)
        found[count:-count] = symbols.ravel()
        places = np.arange(len(found), dtype=np.int32)
        after, before = places + np.int32(count), places - np.int32(count)
        agenda = np.full((length + 2, count), NOTHING)
        agenda[1:-2] = self.candidates(symbols[:-1], symbols[1:], np.arange(1, length)[:, None])
        flat = agenda.ravel()
        for step in range(3 * length):
            top = agenda.min(axis=0)
            parts = np.flatnonzero(top != NOTHING)
            if not len(parts):
                break
            top = top[parts]
            i = (top & 63) * count + parts
            flat[i] = NOTHING
            merging = ~turned_down(step, parts)
            i, whole = i[merging], top[merging] >> 6
            j, h = after[i], before[i]
            k = after[j]
            found[i], found[j], flat[j] = whole, -1, NOTHING
            after[i], before[k] = k, i
            pairs = self.candidates(np.concatenate((found[h], whole)), np.concatenate((whole, found[k])), np.concatenate((h, i)) // count)
            flat[h], flat[i] = pairs[: len(h)], pairs[len(h) :]
        return found[count:-count].reshape(length, count)

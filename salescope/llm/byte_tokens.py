"""Token ids of a byte-level BPE tokenizer, one short piece of text at a time.

Such a tokenizer cuts a text where white space follows something else and where a run of letters ends, and never merges across a
cut. So texts fall into pieces at places that are surely cut; the library encodes each piece once for each worker, and the ids
together equal its encoding of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: The longest pieces, in characters, that a worker remembers.
LONGEST = 40
#: White space with a run of Latin letters that no other character beyond ASCII follows, or with all up to the next white space.
PIECE = re.compile(r"[ \t-\r]*+(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\0-\x7F])|[^ \t-\r]+)|[ \t-\r]+")
#: Characters that some libraries count as white space. Texts that hold one are encoded as a whole.
RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")


class PieceIds(dict):
    """Little-endian 32-bit ids of pieces, worked out when first asked for.

    The half that was asked for last stays when ``room`` pieces are remembered; no result depends on it.
    """

    def __init__(self, tokenizer: Tokenizer, room: int):
        self.tokenizer, self.room = tokenizer, room
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) <= LONGEST:
            if len(self) >= self.room // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str) -> bytes:
        if RARE_SPACE.search(text) or any(special in text for special in self.special):
            return self.encode(text)
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=2)
def worker_ids(tokenizer: bytes, special_as_text: bool, room: int) -> PieceIds:
    """The worker's memory for a tokenizer file's content; ``special_as_text`` treats special strings in a text as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_str(tokenizer.decode())
    if own.normalizer is not None or "ByteLevel" not in str(own.pre_tokenizer):
        raise ValueError("not a byte-level tokenizer that leaves text as it is")
    own.encode_special_tokens = special_as_text
    return PieceIds(own, room)

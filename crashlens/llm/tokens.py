"""Token ids of whole texts from a public tokenizer file.

Byte-level BPE never joins a space to the text before it, so a text can be cut
in front of every space that follows a visible character, and between a letter
and a punctuation mark, and encoded piece by piece with the same result. Most pieces are words seen before; each task
encodes a distinct piece once and copies its ids wherever it recurs.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa

from crashlens.llm.words import run_hashes, text_bytes

#: Distinct pieces a task remembers before it starts afresh.
REMEMBERED = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


#: How byte-level BPE splits text before merging: contractions, letters,
#: numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: ASCII signs that always end a run of letters (an apostrophe may join one).
_SIGN = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes rows of text with the byte-level BPE of a tokenizer JSON file.

    Where a text contains one of the file's added tokens, such as
    ``<|endoftext|>``, that part becomes the token's own id, and the text before
    and after it is encoded separately.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        if any(token[rule] for token in stored["added_tokens"]
               for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {token["content"].encode(): token["id"] for token in stored["added_tokens"]}
        # Of several tokens that start at one place, the longest counts.
        self.find_added = re.compile(b"|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True)))).finditer
        letters = byte_letters()
        self.bpe = tiktoken.Encoding(
            path, pat_str=SPLIT, special_tokens={},
            mergeable_ranks={bytes(map(letters.__getitem__, token)): rank
                             for token, rank in stored["model"]["vocab"].items()
                             if token not in special})
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row starts in it (one more at the end)."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.intc), np.zeros(len(offsets), np.int64)
        cut = _SPACE[data]
        cut[1:] &= ~_SPACE[data[:-1]]
        # White space beyond ASCII belongs to a longer run of white space: no cut behind it.
        before = np.concatenate([np.zeros(3, np.uint8), data])[:-1]
        cut &= ~((before[2:] >= 0x80) & ((before[1:-1] == 0xC2) | (
            (before[:-2] >= 0xE1) & (before[:-2] <= 0xE3))))
        cut[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        raw = data.tobytes()
        if any(token in raw for token in self.added):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for found in self.find_added(raw, a, b):
                    cut[found.start():found.end()] = False
                    cut[found.start()] = True
                    cut[found.end():found.end() + 1] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        which, hashes = pd.factorize(run_hashes(data, start, end))
        first = np.empty(len(hashes), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        if len(self.known) > REMEMBERED:
            self._forget()
        names = hashes.tolist()
        new = np.array([h not in self.known for h in names], dtype=bool)
        merge, split = self.bpe._core_bpe.encode_single_piece, self.bpe.encode_ordinary
        for i, a, b in zip(np.flatnonzero(new).tolist(), start[first[new]].tolist(),
                           end[first[new]].tolist()):
            piece = raw[a:b]
            if piece in self.added:
                self.ids.append(self.added[piece])
            else:
                word = piece.decode()
                whole = word[1:].isalpha() and (word[0] == " " or word[0].isalpha())
                self.ids.extend(merge(piece) if whole else split(word))
            self.known[names[i]] = len(self.ends)
            self.ends.append(len(self.ids))
        ends = np.array(self.ends)
        entry = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[which]
        counts = ends[entry] - ends[entry - 1]
        upto = np.cumsum(counts)
        flat = np.array(self.ids)[np.arange(upto[-1]) + np.repeat(ends[entry] - upto, counts)]
        return flat, np.concatenate([[0], upto])[np.searchsorted(start, offsets)]

    def _forget(self) -> None:
        """Starts the memory of pieces afresh: entry numbers by hash, and their ids end to end."""
        self.known: dict[int, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return PieceEncoder(path)

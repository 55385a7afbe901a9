"""Token ids of many texts, encoding each distinct piece of text once.

A byte-pair tokenizer first splits a text by kinds of characters, so most of a corpus is the same
few pieces over and over. Here texts are cut where such a tokenizer splits them in any case: before
white space, and between ASCII letters, digits and punctuation. Each piece is looked up in a table
of fixed size, for all pieces of a slice at once; only unknown ones reach the tokenizer. Texts are
worked on in slices of bounded size, so a very long one takes no more memory than its ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shopflow.llm.words import hash_spans, text_slices

#: Kinds of bytes: white space, ASCII letters, digits and punctuation. Apostrophes, control
#: characters and all beyond ASCII stay with their neighbours, whatever those are.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND = np.array([_SPACE if c in " \t\n\v\f\r" else _OTHER if b > 126 or b < 33 or c == "'" else
                  _LETTER if c.isalpha() else _DIGIT if c.isdigit() else _MARK for b, c in enumerate(map(chr, range(256)))], dtype=np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Entries of the table of known pieces, and ids that they may have in all.
_BITS, _MOST_IDS = 21, 1 << 23
#: Bytes of text at a time: few enough to stay in a processor's cache.
_SLICE_BYTES = 1 << 18


class TextEncoder:
    """Encodes like ``tokenizer.encode(text, add_special_tokens=False)``.

    ``spaces`` tells whether the tokenizer keeps white space, joined to the next word, as byte-level
    ones do; if not, it must drop white space and lower-case letters.
    """

    def __init__(self, tokenizer_file: str, spaces: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.spaces = Tokenizer.from_file(tokenizer_file), spaces
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # White space beyond ASCII takes what follows it into the same run.
        wide = [chr(c) for c in range(0x80, 0x3001) if chr(c).isspace()]
        self._rare = [s.encode() for s in wide + added]
        self._whole = re.compile("|".join([f"(?P<wide>{'|'.join(wide)})", *map(re.escape, added)]).encode())
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(1 << _BITS, dtype=np.uint64)
        self.begin, self.size = np.zeros(1 << _BITS, dtype=np.int32), np.zeros(1 << _BITS, dtype=np.int32)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of the pieces of consecutive texts."""
        kind = _KIND[data]
        before, now = kind[:-1], kind[1:]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (now != before) & ((now == _SPACE) | ((before != _SPACE) & (now != _OTHER) & (before != _OTHER)))
        if not self.spaces:
            cut[1:-1] |= (before == _SPACE) & (now != _SPACE)
        marked, text = [], data.tobytes()
        for match in self._whole.finditer(text) if any(s in text for s in self._rare) else ():
            a, b = match.span()
            cut[a + 1:b] = False
            if match["wide"]:
                cut[b] = False
            else:
                marked.append(a)
        cut[bounds] = True
        place = np.flatnonzero(cut)
        start, end = place[:-1], place[1:]
        if not self.spaces:
            inside = kind[start] != _SPACE
            start, end = start[inside], end[inside]
        hashes = hash_spans(data if self.spaces else _LOWER[data], start, end)
        if marked and len(start):  # special tokens keep their case
            hashes[np.searchsorted(start, marked, side="right") - 1] ^= np.uint64(0x5DEECE66D)
        return start, end, hashes

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts, and how many each has."""
        if not len(data):
            return np.empty(0, dtype=np.uint32), np.zeros(len(bounds) - 1, dtype=np.int64)
        start, end, hashes = self._pieces(data, bounds)
        slot = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
        begin, size = self.begin[slot].astype(np.int64), self.size[slot].astype(np.int64)
        new = np.flatnonzero(self.hash[slot] != hashes)
        ids = self.ids
        if len(new):
            _, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            first, text = new[first], data.tobytes()
            encoded = self.tokenizer.encode_batch_fast(
                [text[a:b].decode("utf-8", "replace") for a, b in zip(start[first].tolist(), end[first].tolist())], add_special_tokens=False)
            lists = [e.ids for e in encoded]
            sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
            more = np.fromiter((i for ids in lists for i in ids), dtype=np.uint32, count=int(sizes.sum()))
            begins = self.used + np.cumsum(sizes) - sizes
            if self.used + len(more) > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(self.used, len(more)) + len(more), dtype=np.uint32)])
            self.ids[self.used:self.used + len(more)] = more
            self.used += len(more)
            begin[new], size[new] = begins[inverse], sizes[inverse]
            self.hash[slot[first]], self.begin[slot[first]], self.size[slot[first]] = hashes[first], begins, sizes
            ids = self.ids
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        if self.used > _MOST_IDS:
            self._forget()
        return flat, np.diff(upto[np.searchsorted(start, bounds)])

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of the texts in order, as (first, last + 1, ids, ids per text), each text with its
        end id. A null text is as an empty one."""
        held: list[np.ndarray] = []  # of a text that goes on in the next slice
        for i, j, done, data, bounds in text_slices(texts, _SLICE_BYTES):
            ids, sizes = self._encode(data, bounds)
            if j == i + 1:
                held.append(ids)
                if done:
                    ids = np.concatenate([*held, np.array([end_id], dtype=np.uint32)])
                    held = []
                    yield i, j, ids, np.array([len(ids)])
                continue
            yield i, j, np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str, spaces: bool) -> TextEncoder:
    """This process's encoder; another tokenizer takes its place."""
    return TextEncoder(tokenizer_file, spaces)

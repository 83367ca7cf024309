"""Token ids of whole texts, encoding every distinct piece of text once per worker.

Byte-level BPE never joins a letter, digit or sign with a space that follows it, nor a letter or
digit with a following sign other than an apostrophe, nor a single line break with what follows.
Texts can therefore be cut there, except in and beside the tokens that a tokenizer finds before all
else, such as ``<|endoftext|>``, and each distinct piece encoded once: the ids are those of the whole
text.  For the same reason new pieces that begin with a space can be encoded as one text."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from ledgerloom.llm.tokens import WordHasher, text_bytes

_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_LETTER = np.zeros(256, bool)
_LETTER[[i for i in range(48, 123) if chr(i).isalnum()]] = True
_ENDS_WORD = _SIGN & ~_LETTER
_ENDS_WORD[ord("'")] = False
_BREAK = np.zeros(256, bool)
_BREAK[9:14] = True
_WIDE_SPACE = np.zeros(1 << 16, bool)  # last two bytes of white space beyond ASCII
for _space in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000":
    _WIDE_SPACE[int.from_bytes(_space.encode()[-2:], "big")] = True
_KNOWN_PIECES = 1 << 21  # pieces remembered before an encoder starts afresh
_JOINED_PIECES = 256  # new pieces encoded as one text


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Where the text ``raw`` can be cut: true at the first byte of a piece."""
    cut = np.zeros(len(raw), bool)
    cut[1:] = (raw[1:] == 32) & _SIGN[raw[:-1]] | _ENDS_WORD[raw[1:]] & _LETTER[raw[:-1]]
    cut[2:] |= _BREAK[raw[1:-1]] & _SIGN[raw[:-2]] & _SIGN[raw[2:]]
    wide = np.flatnonzero((raw[2:] == 32) & (raw[1:-1] > 127)) + 2
    cut[wide] = ~_WIDE_SPACE[raw[wide - 2].astype(np.int64) << 8 | raw[wide - 1]]
    return cut


class TextEncoder:
    """Encodes text columns with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # bytes of each id's text
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.hasher = WordHasher(lower=False, spaces=False)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes, ascending, and their pieces
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # piece k: ids[ends[k]:ends[k + 1]]

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all ``texts``, number of ids of each)."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for pieces that can follow one another; the ids' widths tell where each ends."""
        joined = [b"".join(pieces[i : i + _JOINED_PIECES]) for i in range(0, len(pieces), _JOINED_PIECES)]
        if not any(token in text for token in self.added for text in joined):
            ids, _ = self._encode(joined)
            ends, widths = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), np.cumsum(self.widths[ids])
            last = np.searchsorted(widths, ends)
            if len(ids) and widths[-1] == ends[-1] and (widths[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        return self._encode(pieces)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces and remember them."""
        # A piece that begins with a space and ends with a letter or sign can stand between others of its kind.
        joins = np.fromiter((p[0] == 32 and 32 < p[-1] < 127 for p in pieces), bool, len(pieces))
        hashes = np.concatenate([hashes[joins], hashes[~joins]])
        ids, lengths = zip(self._encode_joined(list(compress(pieces, joins))), self._encode(list(compress(pieces, ~joins))))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.place = np.insert(self.place, at, len(self.known) + order)
        self.known = np.insert(self.known, at, hashes[order])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
        self.ids = np.concatenate([self.ids, *ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids ``offsets[i]:offsets[i + 1]``.  Null is an empty text."""
        raw, offsets = text_bytes(texts)
        cut = _cuts(raw)
        data = raw.tobytes()
        for token in self.added:
            at = data.find(token)
            while at >= 0:
                cut[at : at + len(token) + 1] = False
                at = data.find(token, at + 1)
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        hashes = self.hasher.runs(raw, starts)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _KNOWN_PIECES:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            ends = np.append(starts[1:], len(raw))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [data[i:j] for i, j in spans])
        piece = self.place[np.searchsorted(self.known, distinct)][which]
        ends = self.ends
        lengths = ends[piece + 1] - ends[piece]
        out = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(out[-1]) + np.repeat(ends[piece] - out[:-1], lengths)]
        return ids, out[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The process's encoder: tasks that run in one worker share the pieces it knows.

    Spark already runs a task per core, so the ``tokenizers`` library is told to start no threads
    of its own, unless the environment says otherwise: they cost processor time and memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)

"""Token ids of texts by a public tokenizer, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept per worker; the store starts afresh when it is full.
KEPT_WORDS = 1 << 21

_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])

_ENCODERS: dict[str, "WordEncoder"] = {}


def encoder(path: str) -> "WordEncoder":
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, one distinct word at a time.

    A text is cut before each blank or line break that a plain character follows, and before the
    full stop or comma that ends a word. Tokenizers that part words from punctuation and join at
    most one leading blank to them never form a token across such a cut, so the pieces' ids in order
    are the ids of the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._places = np.empty(0, np.int64), np.empty(0, np.int64)  # sorted by hash
        self._ids = np.empty(1 << 16, np.uint32)
        self._starts = np.empty(1 << 14, np.int64)
        self._lengths = np.empty(1 << 14, np.int64)
        self._used = 0

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        known = len(self._hashes)
        hashes = np.concatenate([self._hashes, hashes])
        places = np.concatenate([self._places, np.arange(known, len(hashes))])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._places = hashes[order], places[order]
        for at in range(0, len(words), 4096):
            some = words[at: at + 4096]
            found = [e.ids for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for one in found for i in one), np.uint32, int(lengths.sum()))
            first, stop = known + at, self._used + len(ids)
            self._ids = _roomy(self._ids, stop)
            self._starts, self._lengths = (_roomy(x, first + len(some)) for x in (self._starts, self._lengths))
            self._ids[self._used: stop] = ids
            self._starts[first: first + len(some)] = self._used + np.cumsum(lengths) - lengths
            self._lengths[first: first + len(some)] = lengths
            self._used = stop

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(places, codes, bounds): text ``i`` is the words ``places[codes[bounds[i]:bounds[i + 1]]]``."""
        pieces, bounds = _pieces(texts)
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, words), np.int64, len(words))  # far smaller than the words themselves
        if len(self._hashes) + len(words) > KEPT_WORDS:
            self._forget()
        order = np.argsort(hashes)  # in order, searches stay in the processor's cache
        at = np.empty(len(words), np.int64)
        at[order] = np.searchsorted(self._hashes, hashes[order])
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        places = np.empty(len(words), np.int64)
        places[known] = self._places[at[known]]
        places[new] = len(self._hashes) + np.arange(len(new))
        if len(new):
            self._learn(words[new].tolist(), hashes[new])
        return places, coded.indices.to_numpy(), bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the token ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        places, codes, bounds = self.words(texts)
        lengths = self._lengths[places][codes]
        ends = np.r_[0, np.cumsum(lengths)]
        picks = np.repeat(self._starts[places][codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return self._ids[picks], ends[bounds]

    def size(self) -> int:
        return self._tokenizer.get_vocab_size()


def _roomy(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.r_[array, np.empty(max(size, 2 * len(array)) - len(array), array.dtype)]


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into words with their leading blank, without copying, and where each text's pieces start."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    found = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    # lead bytes C2 and E1 to E3 may begin a wider blank
    plain = (found > 0x20) & (found != 0x7F) & (found != 0xC2) & ((found < 0xE1) | (found > 0xE3))
    cut = np.zeros(len(found) + 1, bool)
    cut[:-2] = ((found[:-1] == 0x20) | (found[:-1] == 0x0A)) & plain[1:]
    ends_word = ((found[1:-1] == 0x2E) | (found[1:-1] == 0x2C)) & ((found[2:] == 0x20) | (found[2:] == 0x0A))
    cut[1:-2] |= ends_word & _ALPHANUMERIC[found[:-2]]
    cut[offsets - offsets[0]] = True
    cuts = np.flatnonzero(cut)
    places = pa.py_buffer(np.ascontiguousarray(cuts + offsets[0]))
    pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, places, data])
    return pieces, np.searchsorted(cuts, offsets - offsets[0])

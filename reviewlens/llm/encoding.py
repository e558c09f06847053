"""Byte-pair encoding of texts with a cache over white-space-delimited pieces.

Words repeat far more than texts do, and no token of the byte-level vocabulary spans the start
of a white-space run, so every distinct piece is encoded once and texts are put together from
the cached ids. The ids equal those of encoding each whole text.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Sequence

import numpy as np

# White space as the vocabulary's split pattern sees it: Python's class without U+001C..U+001F.
_UNEVEN = re.compile(r"\s\s|[\x00\x1c-\x1f]")
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

_SPACE = "\u0120"  # how the byte-level vocabulary writes a space
_JOINED = 20_000  # pieces encoded in one go


class TextEncoder:
    """Encodes texts with one tokenizer file; keeps at most about ``max_pieces`` cached pieces."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 500_000):
        # One task has one core; threads of the tokenizer's own would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._max_pieces = max_pieces
        # Ids whose text starts with a space: in a run of pieces joined by single spaces, each
        # piece begins at such an id, and at no other place.
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token[0] == _SPACE]] = True
        self._reset()

    def _reset(self) -> None:
        self._slots: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.int32)

    def _learn(self, keys: list[str]) -> None:
        """Encode new pieces. A key is a piece that follows one space, or NUL and the literal piece."""
        literal = [k for k in keys if k[0] == "\0" or k == "\n"]
        spaced = [k for k in keys if k[0] != "\0" and k != "\n"]
        texts = [k.removeprefix("\0") for k in literal]
        texts += [" " + " ".join(spaced[i : i + _JOINED]) for i in range(0, len(spaced), _JOINED)]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(e.ids, np.int32) for e in encoded]
        run = np.concatenate([*ids[len(literal) :], np.zeros(0, np.int32)])
        opens = np.flatnonzero(self._opens[run])
        lengths = np.r_[[len(x) for x in ids[: len(literal)]], np.diff(opens, append=len(run))].astype(np.int64)
        keys, first = literal + spaced, len(self._slots)
        self._slots.update(zip(keys, range(first, first + len(keys)), strict=True))
        self._starts = np.r_[self._starts, len(self._pool) + np.cumsum(lengths) - lengths]
        self._lengths = np.r_[self._lengths, lengths]
        self._pool = np.concatenate([self._pool, *ids])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order (null: empty), and the number of ids of each text."""
        if len(self._slots) > self._max_pieces:
            self._reset()
        keys: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if not text:
                continue
            if text[0].isspace() or text[-1].isspace() or _UNEVEN.search(text):
                own = ["\0" + p for p in _PIECES.findall(text)]
            else:
                own = ("\0" + text.replace("\n", " \n \0")).split(" ")
            counts[i] = len(own)
            keys += own
        slots = list(map(self._slots.get, keys))
        if None in slots:
            self._learn(list(dict.fromkeys(k for k, s in zip(keys, slots, strict=True) if s is None)))
            slots = list(map(self._slots.get, keys))
        slot = np.array(slots, np.int64)
        lengths = self._lengths[slot]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._pool[np.repeat(self._starts[slot] - ends + lengths, lengths) + np.arange(total)]
        sizes = np.r_[0, ends][np.cumsum(counts)] - np.r_[0, ends][np.cumsum(counts) - counts]
        return ids, sizes


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    out = np.full(len(ids) + len(sizes), end_id, np.int32)
    keep = np.ones(len(out), bool)
    keep[np.cumsum(sizes + 1) - 1] = False
    out[keep] = ids
    return out, sizes + 1


def worker_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder that this Python process keeps from task to task, with its cached pieces.

    Code shipped with the tasks gets fresh globals in each of them, so the encoder lives in a
    module registered for the process.
    """
    store = sys.modules.setdefault("reviewlens_worker_store", types.ModuleType("reviewlens_worker_store"))
    if tokenizer_file not in vars(store):
        vars(store)[tokenizer_file] = TextEncoder(tokenizer_file)
    return vars(store)[tokenizer_file]

"""Context-mixing range coder for blocks of token ids.

Three predictors look at the ids before the one to code: order 2 and order 1 each propose the id
that last followed their context, with a confidence counter, and order 0 holds the frequencies
of all ids. How often the proposals proved right under the present pair of confidences sets the
weights of the mixture, and one range coder codes every id by its share of it. Nothing is
transmitted beside the ids: the decoder repeats every update.

A block is coded by many lanes in step, each with its own stretch of the block and its own coder
state but with one shared model, so both directions work on whole numpy vectors. Blocks share
nothing, so each can be decoded, and checked, alone.
"""

from __future__ import annotations

import zlib

import numpy as np

MAX_LANES = 4096
MIN_STEPS = 256
_WEIGHT_BITS = 12
_CONTEXT_BITS = 18
_MAX_TOTAL = 1 << 20
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_TRUST = 7  # largest confidence
# Indexed by the old confidence, plus 8 if the proposal was right: a right one gains confidence, a
# wrong one loses half and makes way for the new id once it has none to lose.
_NEXT_TRUST = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7])
_KEEPS = np.array([False, False, *[True] * 14])


class CorruptBlock(ValueError):
    """A block's ids do not match its checksum."""


class _Model:
    """Predictions and frequencies shared by all lanes; coder and decoder update it alike."""

    def __init__(self, lanes: int, vocabulary: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.seen: list[np.ndarray] = []
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(1 << _CONTEXT_BITS, np.int64)
        self.outcomes = np.tile(np.array([2.0, 1.0, 2.0]), (2 * (_TRUST + 1) ** 2, 1))
        self.one = np.zeros(lanes, np.int64)
        self.two = np.zeros(lanes, np.int64)
        self.step = 0
        self._refresh()

    def _refresh(self) -> None:
        for ids in self.seen:
            self.counts += np.bincount(ids, minlength=len(self.counts))
        self.seen = []
        while (total := int(self.counts.sum())) > _MAX_TOTAL:
            self.counts = (self.counts + 1) >> 1
            if total == int(self.counts.sum()):
                raise ValueError("vocabulary too large for the coder")
        self.below = np.r_[0, np.cumsum(self.counts)].astype(np.uint64)
        self.sizes = self.counts.astype(np.uint64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each lane's two proposed ids, and where its row of ``self.limits`` begins."""
        self.context = (self.two * 40503 + self.one * 7919) & ((1 << _CONTEXT_BITS) - 1)
        self.entry_two, self.entry_one = self.after_two.take(self.context), self.after_one.take(self.one)
        self.guess_two, self.guess_one = self.entry_two >> 3, self.entry_one >> 3
        self.state = ((self.entry_two & 7) << 3) + (self.entry_one & 7)
        self.state += (self.guess_two == self.guess_one) * 64
        room = (1 << _WEIGHT_BITS) - 3
        share = np.cumsum(self.outcomes[:, :2], axis=1) * (room / self.outcomes.sum(axis=1, keepdims=True))
        limits = np.zeros((len(share), 4), np.uint64)
        limits[:, 1:3] = share.astype(np.uint64) + np.array([1, 2], np.uint64)
        limits[:, 3] = 1 << _WEIGHT_BITS
        self.limits = limits.reshape(-1)
        self.shares = np.diff(limits.reshape(-1), append=np.uint64(0))
        return self.guess_two, self.guess_one, self.state * 4

    def update(self, ids: np.ndarray, part: np.ndarray) -> None:
        """Learn the coded ids; where lanes share a context, the last lane's entry stays."""
        hits = np.bincount(self.state * 3 + part, minlength=self.outcomes.size)
        self.outcomes += hits.reshape(self.outcomes.shape)
        for table, at, entry, guess in (
            (self.after_two, self.context, self.entry_two, self.guess_two),
            (self.after_one, self.one, self.entry_one, self.guess_one),
        ):
            now = (entry & 7) + (guess == ids) * 8
            table[at] = np.where(_KEEPS.take(now), guess, ids) * 8 + _NEXT_TRUST.take(now)
        self.two, self.one = self.one, ids
        self.seen.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 16 == 0:
            self._refresh()


def _shift(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose top word is settled, after narrowing those that straddle a word boundary."""
    settled = (low ^ (low + (width - np.uint64(1)))) <= _LOW_WORD
    due = np.flatnonzero(settled | (width <= _LOW_WORD))
    left = np.where(settled[due], width[due], (_LOW_WORD - (low[due] & _LOW_WORD)) + np.uint64(1))
    return due, np.minimum(left, _LOW_WORD) << _WORD


def _shape(n: int) -> tuple[int, int]:
    steps = max(1, min(n, MIN_STEPS), -(-n // MAX_LANES))
    return -(-n // steps), steps


def encode_block(ids: np.ndarray, vocabulary: int) -> tuple[bytes, int]:
    """The coded form of ``ids`` (each below ``vocabulary``) and the crc32 of the ids."""
    ids = np.ascontiguousarray(ids, np.int32)
    check = zlib.crc32(ids.astype("<u4").tobytes())
    if not len(ids):
        return b"", check
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
    sent_by, sent = [], []
    for now in grid:
        guess_two, guess_one, row = model.predict()
        missed = now != guess_two
        part = missed * (1 + (now != guess_one))
        width >>= np.uint64(_WEIGHT_BITS)
        low += width * model.limits.take(row + part)
        width *= model.shares.take(row + part)
        rest = np.flatnonzero(part == 2)
        unit, own = width.take(rest) // model.below[-1], now.take(rest)
        low[rest] += unit * model.below.take(own)
        width[rest] = unit * model.sizes.take(own)
        due, wider = _shift(low, width)
        sent_by.append(due)
        sent.append((low[due] >> _WORD).astype(np.uint32))
        low[due] <<= _WORD
        width[due] = wider
        model.update(now, part)
    # The decoder reads two words of a lane ahead of what the coder has settled.
    by, words = np.concatenate(sent_by), np.concatenate(sent)
    order = np.argsort(by, kind="stable")
    per_lane = np.bincount(by, minlength=lanes)
    begin = np.cumsum(per_lane + 2) - per_lane - 2
    rank = np.empty(len(by), np.int64)
    rank[order] = np.arange(len(by)) - np.repeat(np.cumsum(per_lane) - per_lane, per_lane)
    own = np.empty(len(by) + 2 * lanes, np.uint32)
    own[begin[by] + rank] = words
    own[begin + per_lane] = (low >> _WORD).astype(np.uint32)
    own[begin + per_lane + 1] = (low & _LOW_WORD).astype(np.uint32)
    stream = np.concatenate([own[begin], own[begin + 1], own[begin[by] + rank + 2]])
    return stream.astype("<u4").tobytes(), check


def decode_block(data: bytes, n: int, check: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids of a block; raises ``CorruptBlock`` if they do not match ``check``."""
    ids = np.zeros(0, np.int32)
    if n:
        lanes, steps = _shape(n)
        stream = np.frombuffer(data, "<u4").astype(np.uint64)
        if len(stream) < 2 * lanes:
            raise CorruptBlock("block is cut short")
        code, at = (stream[:lanes] << _WORD) | stream[lanes : 2 * lanes], 2 * lanes
        model = _Model(lanes, vocabulary)
        low, width = np.zeros(lanes, np.uint64), np.full(lanes, _FULL)
        grid = np.empty((steps, lanes), np.int32)
        for step in range(steps):
            guess_two, guess_one, row = model.predict()
            width >>= np.uint64(_WEIGHT_BITS)
            ahead = code - low
            part = (ahead >= width * model.limits.take(row + 1)) + (
                ahead >= width * model.limits.take(row + 2)
            ).astype(np.int64)
            low += width * model.limits.take(row + part)
            width *= model.shares.take(row + part)
            now = np.where(part == 0, guess_two, guess_one)
            rest = np.flatnonzero(part == 2)
            unit = width.take(rest) // model.below[-1]
            value = np.minimum((code.take(rest) - low.take(rest)) // unit, model.below[-1] - np.uint64(1))
            found = np.searchsorted(model.below, value, "right") - 1
            now[rest] = found
            low[rest] += unit * model.below.take(found)
            width[rest] = unit * model.sizes.take(found)
            due, wider = _shift(low, width)
            if at + len(due) > len(stream):
                raise CorruptBlock("block is cut short")
            code[due] = (code[due] << _WORD) | stream[at : at + len(due)]
            at += len(due)
            low[due] <<= _WORD
            width[due] = wider
            grid[step] = now
            model.update(now, part)
        ids = np.ascontiguousarray(grid.T).reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise CorruptBlock("ids do not match the block's checksum")
    return ids

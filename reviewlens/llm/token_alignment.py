"""How the tokens of two tokenizers correspond, over a whole corpus.

Tokenizer A is a byte-level vocabulary of the ``tokenizers`` library, B a ``sentencepiece`` model.
Places where tokens of both end cut a text into groups, and an A and a B token link where their
bytes overlap. How many documents hold a pair of ids linked tells which B id an A id usually
stands for.

Most groups are one A token and the B token of the same bytes. An array from A ids to B ids names
those pairs, so their counts are vectors as long as the vocabulary. Only the other pairs are
shuffled: each block of texts sends the pairs it holds once, with the number of its documents.

Texts repeat their words, and no token of either kind reaches from a word into the space or the line
end behind it. So every distinct piece of text is aligned once, and texts are put together from pieces.

A text is read with a space before it, which B adds by itself; strings that name special tokens are
plain text. Defined results: null and empty texts have no tokens, nor have texts that a tokenizer
doesn't give back byte for byte; repeated rows and rows with a null key count as documents of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import types
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import runs
from reviewlens.session import checkpoint_root, table_dir

BLOCK_CHARS = 1 << 22

# A piece starts at a space or line end that follows something else than white space.
_PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_JOINED = 20_000  # pieces encoded in one go
_SPACE = "▁"  # how B's vocabulary writes a space
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_TASK_BITS = 33
_BLOCKS = (
    "block bigint, keys array<string>, sizes binary, groups array<string>, pairs array<bigint>, documents array<int>, "
    "same array<int>, same_documents array<int>, places binary, times binary, held binary"
)
_RESULT = "key string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, the others in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Texts in order: tokens and groups of each, its groups written out, and its links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    n_links: np.ndarray
    links: np.ndarray  # A id * size of B's vocabulary + B id, text after text


class Aligner:
    """Aligns texts under two tokenizers; keeps at most about ``max_pieces`` aligned pieces."""

    def __init__(self, file_a: str, file_b: str, max_pieces: int = 250_000):
        # One task has one core; threads of the tokenizer's own would only contend for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(file_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=file_b)
        letters = _byte_letters()
        vocabulary = self._a.get_vocab()
        self.size_a = max(vocabulary.values()) + 1
        self.size_b = self._b.get_piece_size()
        self._bytes_a = [b""] * self.size_a
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(letters[c] for c in token if c in letters)
        names = [self._b.id_to_piece(i) for i in range(self.size_b)]
        self._bytes_b = [
            bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(_SPACE, " ").encode() for p in names
        ]
        if self._b.encode("\n", out_type=str) != [_SPACE, "<0x0A>"] or any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in names):
            raise ValueError("the sentencepiece model joins words across spaces or line ends")
        by_bytes = {b: i for i, b in reversed(list(enumerate(self._bytes_b))) if not _BYTE.fullmatch(names[i])}
        #: The B id with the same bytes as each A id, or -1.
        self.same = np.array([by_bytes.get(b, -1) if b else -1 for b in self._bytes_a], np.int64)
        self._length_a = np.array([len(b) for b in self._bytes_a], np.int64)
        self._length_b = np.array([len(b) for b in self._bytes_b], np.int64)
        self._max_pieces = max_pieces
        self._reset()

    def _reset(self) -> None:
        self._slots: dict[str, int] = {}
        self._written: list[str | None] = []  # groups of a piece; none if a tokenizer changes its bytes
        self._sizes = np.zeros((0, 4), np.int64)  # A tokens, B tokens, groups, links
        self._starts = np.zeros(0, np.int64)
        self._links = np.zeros(0, np.int64)

    def _add(self, pieces: list[str], written: list[str | None], sizes: np.ndarray, links: np.ndarray) -> None:
        first = len(self._slots)
        self._slots.update(zip(pieces, range(first, first + len(pieces)), strict=True))
        self._written += written
        self._starts = np.r_[self._starts, len(self._links) + np.cumsum(sizes[:, 3]) - sizes[:, 3]]
        self._sizes = np.vstack([self._sizes, sizes])
        self._links = np.r_[self._links, links]

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, all in one text; pieces are halved to find those with changed bytes."""
        text = "".join(pieces)
        ids_a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ids_b = np.array(self._b.encode("\n" + text)[2:], np.int64)  # the line end keeps B from adding a space
        data = text.encode()
        if not (b"".join(map(self._bytes_a.__getitem__, ids_a)) == data == b"".join(map(self._bytes_b.__getitem__, ids_b))):
            if len(pieces) == 1:
                self._add(pieces, [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            else:
                self._learn(pieces[: len(pieces) // 2])
                self._learn(pieces[len(pieces) // 2 :])
            return
        ends_a, ends_b = np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b])
        ends = np.cumsum([len(p.encode()) for p in pieces])
        # Between two neighbouring token ends lies the overlap of exactly one A and one B token.
        cuts = np.sort(np.r_[ends_a, ends_b], kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        both = np.flatnonzero((ends_a[at_a] == cuts) & (ends_b[at_b] == cuts))
        stop_a, stop_b = (at_a[both] + 1).tolist(), (at_b[both] + 1).tolist()
        names_a, names_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        groups = [
            f"{names_a[a]}|{names_b[b]}" if next_a - a == 1 == next_b - b else ",".join(names_a[a:next_a]) + "|" + ",".join(names_b[b:next_b])
            for a, b, next_a, next_b in zip([0, *stop_a], [0, *stop_b], stop_a, stop_b, strict=False)
        ]
        upto = [np.searchsorted(x, ends, "right") for x in (ends_a, ends_b, cuts[both], cuts)]
        sizes = np.diff(np.stack(upto, 1), axis=0, prepend=0)
        stops = upto[2].tolist()
        written = [";".join(groups[a:b]) for a, b in zip([0, *stops], stops, strict=False)]
        self._add(pieces, written, sizes, ids_a[at_a] * self.size_b + ids_b[at_b])

    def align(self, texts: Sequence[str | None]) -> Aligned:
        if len(self._slots) > self._max_pieces:
            self._reset()
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                own = _PIECES.findall(" " + text)
                counts[i] = len(own)
                pieces += own
        new = [p for p in dict.fromkeys(pieces) if p not in self._slots]
        alone = [p for p in new if p[-1].isspace()]
        joined = [p for p in new if not p[-1].isspace()]
        for group in [[p] for p in alone] + [joined[i : i + _JOINED] for i in range(0, len(joined), _JOINED)]:
            self._learn(group)
        slots = list(map(self._slots.__getitem__, pieces))
        slot, ends = np.array(slots, np.int64), np.cumsum(counts)
        groups, changed = [], np.zeros(len(texts), bool)
        for i, (start, end) in enumerate(zip((ends - counts).tolist(), ends.tolist(), strict=True)):
            own = list(map(self._written.__getitem__, slots[start:end]))
            changed[i] = None in own
            groups.append("" if changed[i] else ";".join(own))
        slot = slot[~np.repeat(changed, counts)]
        counts[changed] = 0
        before = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(self._sizes[slot], 0)])
        ends = np.cumsum(counts)
        sizes = before[ends] - before[ends - counts]
        lengths = self._sizes[slot, 3]
        links = self._links[np.repeat(self._starts[slot] - before[:-1, 3], lengths) + np.arange(before[-1, 3])]
        return Aligned(sizes[:, 0], sizes[:, 1], sizes[:, 2], groups, sizes[:, 3], links)


def _worker_aligner(file_a: str, file_b: str) -> Aligner:
    """The aligner that this Python process keeps from task to task, with its pieces.

    Code shipped with the tasks gets fresh globals in each of them, so the aligner lives in a
    module registered for the process.
    """
    store = vars(sys.modules.setdefault("reviewlens_worker_store", types.ModuleType("reviewlens_worker_store")))
    if (file_a, file_b) not in store:
        store[file_a, file_b] = Aligner(file_a, file_b)
    return store[file_a, file_b]


def _blocks(rows: DataFrame, file_a: str, file_b: str, digest: bool, block_chars: int) -> DataFrame:
    """Align all texts; one row per block of texts, with the pairs it holds and where."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block = _worker_aligner(file_a, file_b), TaskContext.get().partitionId() << _TASK_BITS
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in runs(texts, block_chars):
                found = aligner.align(texts[start:end])
                # Each document's distinct pairs, and how often it has them.
                owner = np.repeat(np.arange(end - start), found.n_links)
                both, times = np.unique(owner * (aligner.size_a * aligner.size_b) + found.links, return_counts=True)
                owner, pairs = np.divmod(both, aligner.size_a * aligner.size_b)
                a, b = np.divmod(pairs, aligner.size_b)
                regular = aligner.same[a] == b
                vector = np.bincount(a[regular], minlength=aligner.size_a)
                listed, place, documents = np.unique(pairs[~regular], return_inverse=True, return_counts=True)
                places = -1 - a  # regular pairs are named by their A id
                places[~regular] = place
                groups = found.groups
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                sizes = np.stack([found.n_a, found.n_b, found.n_groups, found.n_links], 1)
                yield pd.DataFrame(
                    {
                        "block": [block],
                        "keys": [frame["key"].iloc[start:end].tolist()],
                        "sizes": [sizes.astype("<i8").tobytes()],
                        "groups": [groups],
                        "pairs": [listed],
                        "documents": [documents.astype(np.int32)],
                        "same": [np.flatnonzero(vector).astype(np.int32)],
                        "same_documents": [vector[vector > 0].astype(np.int32)],
                        "places": [places.astype("<i4").tobytes()],
                        "times": [times.astype("<i4").tobytes()],
                        "held": [np.bincount(owner, minlength=end - start).astype("<i4").tobytes()],
                    }
                )
                block += 1

    return rows.mapInPandas(align, _BLOCKS)


def _total(blocks: DataFrame, ids: str, documents: str) -> DataFrame:
    """(id, n): in how many documents of all blocks."""
    each = blocks.select(F.explode(F.arrays_zip(F.col(ids).alias("id"), F.col(documents).alias("n"))).alias("x"))
    return each.groupBy("x.id").agg(F.sum("x.n").alias("n"))


def align_tokenizers(
    documents: DataFrame,
    file_a: str,
    file_b: str,
    key: str = "doc_id",
    text: str = "text",
    digest: bool = False,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document: its tokens, groups and links, and how usual the links are in the corpus.

    Columns: key; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, links with a B id that goes with
    their A id in the most documents (ties included); ``count_sum``, the sum over links of the documents
    that hold their pair; and ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``, or its SHA-256 if ``digest``
    is true ('' without tokens).
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    path, counted = table_dir(spark, "aligned_texts"), table_dir(spark, "aligned_pairs")
    rows = documents.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    _blocks(rows, file_a, file_b, digest, block_chars).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    _total(blocks, "pairs", "documents").write.parquet(counted)
    pairs = spark.read.schema("id bigint, n bigint").parquet(counted)

    # Both lists have at most one row for each id of A's vocabulary.
    aligner = Aligner(file_a, file_b)
    size_a, size_b = aligner.size_a, aligner.size_b
    same = np.zeros(size_a, np.int64)
    for row in _total(blocks, "same", "same_documents").collect():
        same[row["id"]] = row["n"]
    best = same.copy()
    for row in pairs.groupBy(F.expr(f"id div {size_b}").alias("a")).agg(F.max("n").alias("n")).collect():
        best[row["a"]] = max(best[row["a"]], row["n"])

    def judge(block: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        sizes = np.frombuffer(row["sizes"], "<i8").reshape(-1, 4)
        places, times = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["times"], "<i4").astype(np.int64)
        count, top = np.zeros(len(listed), np.int64), np.zeros(len(listed), bool)
        at, n = listed["place"].to_numpy(int), listed["n"].to_numpy(np.int64)
        count[at], top[at] = n, best[listed["id"].to_numpy(np.int64) // size_b] == n
        # Regular pairs follow the listed ones, the last A id first, as negative places count from the end.
        count, top = np.r_[count, same[::-1]][places], np.r_[top, (same == best)[::-1]][places]
        held = np.frombuffer(row["held"], "<i4").astype(np.int64)
        stops = np.cumsum(held)
        sums = [np.r_[0, np.cumsum(x)] for x in (times * top, times * count)]
        out = pd.DataFrame(sizes, columns=["n_a", "n_b", "n_groups", "n_links"])
        out.insert(0, "key", pd.Series(list(row["keys"]), dtype=object))
        return out.assign(n_best=sums[0][stops] - sums[0][stops - held], count_sum=sums[1][stops] - sums[1][stops - held], groups=list(row["groups"]))

    each = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "id")).join(pairs, "id")
    kept = blocks.select("block", "keys", "sizes", "groups", "places", "times", "held")
    found = kept.groupBy("block").cogroup(each.groupBy("of")).applyInPandas(judge, _RESULT)
    return found.withColumn("key", F.col("key").cast(documents.schema[key].dataType)).withColumnRenamed("key", key)

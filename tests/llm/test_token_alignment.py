"""Token alignment against a plain comparison of byte ranges, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlens.llm.token_alignment import _byte_letters, align_tokenizers

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "The café isn't far; 日本語 です\tok.", "a  b\n\n c\r\nd;\r\n e ", " ", "\n", "", None, "x▁y holds a mark", "aaa aaaa  aaaaa", "<s> and <|endoftext|> stay",
    "\x1c odd \x85 space d　e\x00", "ﬁ ½ é 🙂🙂 naïveté", "word\t\n", "one" * 400,
]


def _tokens(text):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = _byte_letters()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    of_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    ids_b = b.encode(text)
    of_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
    return ids_a, of_a, ids_b, of_b


def _ranges(tokens):
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def _expected(rows):
    found = []
    for key, text in rows:
        links, groups, n = [], "", (0, 0, 0)
        if text:
            ids_a, of_a, ids_b, of_b = _tokens(text)
            if b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
                at_a, at_b = _ranges(of_a), _ranges(of_b)
                links = [(a, b) for a, (s, e) in zip(ids_a, at_a) for b, (t, f) in zip(ids_b, at_b) if s < f and t < e]
                cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
                parts = [
                    "|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if start < e <= end) for ids, at in ((ids_a, at_a), (ids_b, at_b)))
                    for start, end in zip([0, *cuts], cuts)
                ]
                groups, n = ";".join(parts), (len(ids_a), len(ids_b), len(parts))
        found.append((key, n, links, groups))
    count = Counter(pair for _, _, links, _ in found for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return [
        (key, *n, len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), groups)
        for key, n, links, groups in found
    ]


@pytest.mark.parametrize("block_chars", [1 << 23, 50])
def test_alignment_equals_that_of_byte_ranges(spark, block_chars):
    rnd = random.Random(3)
    words = ["the", "spaß", "tokenization", "aa", "aaa", "1234", "été", "it's", "日本", "(x)", "un", "known"]
    texts = TEXTS + ["".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "  ", ""]) for _ in range(rnd.randint(1, 40))) for _ in range(40)]
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(3, texts[20]), (3, texts[20])]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, pairs string, n_a int")
    found = align_tokenizers(documents, A, B, block_chars=block_chars)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(rows), key=str)


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0

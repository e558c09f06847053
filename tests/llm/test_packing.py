"""Packed pieces put together again give every document's tokens. All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from reviewlens.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_token_once(spark):
    rnd = random.Random(4)
    texts = [None, "", " ", "é\x00 x", "long text " * 3000] + [" ".join(rnd.choices(["plum", "fig", "kiwi7", "\n"], k=rnd.randint(1, 400))) for _ in range(80)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = pack_documents(docs, TOKENIZER, 0, capacity=256).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) > 0
        own[p.doc_id].append((p.start, list(p.ids), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert own.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        want, found = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], []
        for start, ids, total in sorted(own[i]):
            assert start == len(found) and total == len(want)
            found += ids
        assert found == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 0).isEmpty()

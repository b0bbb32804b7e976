"""Packing: every id lies in exactly one piece, sequences are gapless, and ids equal the tokenizer's own."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ferryline.llm.packing import WordTokenizer, first_fit, pack, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "It's John's, isn't it?! we'll x'll ...", "ÉCOLE, straße ÀÖØ ß.", "é İstanbul ΑΣ ΟΔΟΣ.  nbsp wide", "<|endoftext|> a<|startoftext|>b",
       "\x1c\x85 \x00 a​b", "a1b22 3.14|x|y ;;; ,.!", "日本語 テキスト 😀👍🏽", "word" * 3000, "ÿ Ā ſ K ×÷ ª", "don't; stop.,!? 'tis n't"]


def test_ids_equal_the_tokenizers_own():
    draw = random.Random(4)
    texts = ODD + ["".join(chr(draw.choice([draw.randint(32, 126), draw.randint(160, 600), 32, 10])) for _ in range(300)) for _ in range(50)]
    encode, direct = WordTokenizer(PATH, most=500), Tokenizer.from_file(PATH)
    for some in (texts, texts[::-1], texts[3:20]):
        ids, at = encode(pa.array(some, pa.string()))
        for text, a, b in zip(some, at[:-1], at[1:], strict=True):
            assert ids[a:b].tolist() == direct.encode(text or "", add_special_tokens=False).ids, text


def test_first_fit_decreasing():
    draw = random.Random(1)
    for n in (0, 1, 2, 7, 200):
        sizes = [draw.randint(1, 100) for _ in range(n)]
        free, expected = [], {}
        for i in sorted(range(n), key=lambda i: -sizes[i]):
            at = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
            free[at:] = free[at:] or [100]
            free[at] -= sizes[i]
            expected[i] = at
        assert first_fit(np.array(sizes, np.int64), 100).tolist() == [expected[i] for i in range(n)]


def test_round_trip(spark):
    draw = random.Random(9)
    texts = ODD + [" ".join(draw.choices(["alpha", "beta", "gamma,"], k=draw.randint(1, 700))) for _ in range(120)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, length int")
    pieces = pack(token_pieces(docs, PATH, capacity=256), capacity=256, group_size=40).collect()
    direct = Tokenizer.from_file(PATH)
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        times = 2 if i == len(texts) - 1 else 1
        assert sorted(p.start for p in found[i]) == sorted([*range(0, len(ids), 256)] * times)
        for p in found[i]:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids)
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= own[0].padded_length <= 256
    assert sum(p.length for p in pieces) > 0.95 * 256 * len(sequences)
    assert pack(token_pieces(docs.limit(0), PATH)).count() == 0

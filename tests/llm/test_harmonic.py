"""Packing by length class: every token in one place, no padding, the vocabulary's own ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spindle.llm import harmonic
from spindle.llm.jobs import vocabulary

SCHEMA = "length long, doc_id long, text string, offset string"
ODD_TEXTS = [
    None, "", " ", "  ", " a", "  a", "a ", "a  b", "\n a\n  b \n\n\nc", "it's 's  's we'll", "\x1c \x1c a \x85 b\xa0 c 　d e",
    "漢字 😀 words", "<|endoftext|> is ordinary text", "a\r\n b", " 漢", "x" * 30_000, "a \x1cb", "a ​b", " " * 5000 + "x",
]


@pytest.fixture(scope="module")
def texts():
    """Odd texts and made-up prose, some of it repeated."""
    draw = random.Random(8)
    prose = [" ".join("".join(draw.choice("aeiou nrst,.\n") for _ in range(6)) for _ in range(draw.randint(1, 3000))) for _ in range(60)]
    return ODD_TEXTS + prose + prose[:3]


@pytest.mark.parametrize("parts", [1, 9])
def test_every_token_once_and_no_padding(spark, texts, parts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [(0, i, t, "clash") for i, t in enumerate(texts)] + [(0, None, "no id", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    found = harmonic.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in [*enumerate(texts), (None, "no id")]:
        own = sorted(pieces.pop(i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, harmonic.END_ID]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own[:-1]]]).tolist()
        assert all(r.doc_tokens == len(ids) for r in own)
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= harmonic.CAPACITY and end & (end - 1) == 0
    short = sum(sum(n for _, n in p) < harmonic.CAPACITY for p in sequences.values())
    assert short <= 66 * parts


def test_a_class_fills_a_sequence_with_its_number_of_pieces():
    assert harmonic.piece_lengths(2048) == [2048] and harmonic.piece_lengths(5001) == [2048, 2048, 512, 256, 128, 8, 1]
    bins = harmonic.ClassBins(capacity=8, first_id=5)
    placed = [p for i in range(7) for p in bins.add(2, (i,))]
    assert placed == [(0, 5, 0), (1, 5, 2), (2, 5, 4), (3, 5, 6)]
    assert list(bins.finish()) == [(4, 6, 0), (5, 6, 2), (6, 7, 0)]


def test_an_empty_table_and_a_huge_run_of_white_space(spark):
    path = vocabulary("byte_bpe_50k.tiktoken")
    assert harmonic.pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0
    assert len(harmonic.TextCoder(path).encode(" " * 2_000_000 + "x")) > 4

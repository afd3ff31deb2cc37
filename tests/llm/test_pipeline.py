"""The whole pipeline over small made-up tables; passwords in them are made up too."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spindle.llm.jobs import LABELS, vocabulary
from spindle.sources.tables import DOCUMENTS


@pytest.fixture()
def tables(spark, tmp_path):
    def write(rows, labels):
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, LABELS).write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_clean_documents_stay_once_and_without_secrets(spark, tables):
    draw = random.Random(4)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(draw.choice(words) for _ in range(draw.randint(80, 400))) for _ in range(40)]
    prose[5] += " password = hunter2hunter2 end"
    prose[6] = " ".join(draw.choice(words) for _ in range(9000))
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(prose)]
    rows += [(100 + i, prose[i], "en", None, 0) for i in range(4)] + [rows[7], (200, None, None, None, None), (201, "", "en", "", 0), (202, "too short", "en", "", 9)]
    found = corpus_pipeline.run(spark, tables(rows, [(0, 1, 0), (1, None, 0), (999, 0, 0)])).collect()
    assert {r.doc_id for r in found} == set(range(40))
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.length and zlib.crc32(ids.astype("<u4").tobytes()) == r.ids_crc32
        texts.setdefault(r.doc_id, []).extend(ids.tolist())
    assert sum(r.doc_id == 6 for r in found) > 1
    for i, ids in texts.items():
        if i != 5:
            assert ids == [*tokenizer.encode(prose[i], add_special_tokens=False).ids, 1]
    assert "hunter" not in tokenizer.decode(texts[5])


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0

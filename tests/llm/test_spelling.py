"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from spindle.llm import spelling

SCHEMA = "text string, word long, doc_id long, near string"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(rows):
    """All pairs of words, read with a regular expression."""
    counts = Counter()
    for text, _, doc_id, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % spelling.DAMAGE == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for word, n in words.items():
        near = [(-m, other) for other, m in words.items() if one_edit(word, other)]
        form = min(near, default=(0, None))
        found[word] = (n, len(near), *((form[1], -form[0]) if -form[0] >= 5 * n else (None, None)))
    for word, row in found.items():
        root = word
        while found[root][2] is not None:
            root = found[root][2]
        found[word] = (*row, root)
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up words with misspellings of them, in long chains and with ties."""
    draw = random.Random(3)
    base = ["".join(draw.choice("aeinrstÄéß÷") for _ in range(draw.randint(5, 9))) for _ in range(60)]
    pool = []
    for word in base:
        pool += [word] * 200
        for _ in range(6):
            i = draw.randrange(len(word))
            other = word[:i] + draw.choice(["", "e", "x" + word[i]]) + word[i + 1 :]
            pool += [other] * draw.choice([3, 6, 6, 40])
    pool += ["chainaaa"] * 8000 + ["chainaab"] * 1500 + ["chainabb"] * 280 + ["chaiNbbb"] * 50 + ["chainbbbb"] * 8
    pool += ["x" * 30_000] * 6 + ["x" * 29_999] * 40
    draw.shuffle(pool)
    texts = [" ".join(pool[i : i + 50]) for i in range(0, len(pool), 50)]
    odd = [None, "", " \n", "漢字 ABCDEF-abcdef abcdef_ABCdef7abcdef", "naïveté" * 2]
    return [(t, 1, None if i == 7 else i // 2, "clash") for i, t in enumerate(texts + odd)]


def test_same_as_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = spelling.spelling_variants(docs).collect()
    expected = brute_force(rows)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected)
    assert expected["chainbbbb"][4] == "chainaaa" and expected["x" * 30_000][2] == "x" * 29_999


def test_counts_survive_a_full_table(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    whole = {r.word: r.n for r in spelling.count_words(docs).collect()}
    monkeypatch.setattr(spelling, "COUNTED", 10)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == whole


def test_neighbourhood_has_every_edit_once():
    symbols = [np.uint64(s) for s in range(1, spelling.SYMBOLS + 1)]

    def key(word):
        return int(spelling._suffix_keys(np.array(word, np.uint64))[1][0])

    for word in ([], [3], [2, 2, 2], [1, 8, 8, 4, 1]):
        edits = {tuple(word)}
        for i in range(len(word) + 1):
            edits |= {(*word[:i], s, *word[i:]) for s in symbols}
            if i < len(word):
                edits |= {(*word[:i], s, *word[i + 1 :]) for s in symbols} | {(*word[:i], *word[i + 1 :])}
        made = np.concatenate(list(spelling.neighbour_keys(np.array(word, np.uint64)))).tolist()
        assert sorted(made) == sorted(key(e) for e in edits)


def test_tables_without_frequent_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("rarely seen words", 1, 1, "")], SCHEMA)).count() == 0

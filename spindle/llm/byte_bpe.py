"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A worker keeps an in-memory DuckDB with the vocabulary as a table of merges.
New words are merged there by a recursive query: every step joins the adjacent
tokens of each word with the merge table and contracts the leftmost pair of the
lowest rank, until no pair can merge. Decoding joins ids with the vocabulary and
concatenates their bytes in order. A worker remembers the words that it has merged.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import BODY, body

#: Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a worker remembers.
REMEMBERED = 700_000
#: Bytes of text that are encoded together.
TOGETHER = 8 << 20
#: A longer word is merged by the library's own routine, as each step copies the whole word.
LONG_WORD = 256

MERGE_SQL = """
WITH RECURSIVE step AS (
    SELECT word, ids FROM start
    UNION ALL
    SELECT word, list_concat(list_append(ids[1:(spot - 1)], merged), ids[(spot + 2):])
    FROM (
        SELECT word, ids, (best >> 32)::INT AS merged, (best & 4294967295)::INT AS spot
        FROM step
        JOIN (
            SELECT pair.word, min((m.rank::BIGINT << 32) + pair.place) AS best
            FROM (SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, unnest(range(1, len(ids))) AS place FROM step) pair
            JOIN merges m USING (first, second)
            GROUP BY pair.word
        ) USING (word)
    )
)
SELECT word, array_to_string(arg_min(ids, len(ids)), ',') AS ids FROM step GROUP BY word
"""

DECODE_SQL = "SELECT v.bytes FROM tokens JOIN vocabulary v USING (token) ORDER BY place"


class ByteBpe:
    """Encoder and decoder for one file of ranks (base64 token and rank per line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        first, second, rank = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._table("merges", {"first": first, "second": second, "rank": rank})
        self._table("vocabulary", {"token": pa.array(self.ranks.values(), pa.int32()), "bytes": pa.array(self.ranks, pa.binary())})
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(PATTERN)
        self.loose = regex.compile(r" (?=\s|$)")
        self.words: dict[str, str] = {}
        self.library = None
        self.path = path

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _split(self, text: str) -> list[str]:
        """Cut before every space that a visible character follows; no unit of the
        split pattern spans such a place."""
        if self.loose.search(text):
            return [part for part in regex.split(r"(?= \S)", text, flags=regex.V1) if part]
        first, *rest = text.split(" ")
        return [first] * bool(first) + [" " + word for word in rest]

    def _long(self, piece: bytes) -> str:
        if self.library is None:
            import tiktoken

            whole = r"(?s).+"  # the piece is one unit already
            self.library = tiktoken.Encoding("ranks", pat_str=whole, mergeable_ranks=self.ranks, special_tokens={})
        return ",".join(map(str, self.library.encode_ordinary(piece.decode())))

    def merge(self, pieces: list[bytes]) -> list[str]:
        """Comma-joined ids of each piece, which is one unit of the split pattern."""
        ids = [str(self.ranks[p]) if p in self.ranks else self._long(p) if len(p) > LONG_WORD else "" for p in pieces]
        due = [i for i, found in enumerate(ids) if not found]
        for start in range(0, len(due), 50_000):
            part = due[start : start + 50_000]
            sizes = np.array([len(pieces[i]) for i in part])
            token = self.bytes[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(token))
            self.db.register("start", pa.table({"word": pa.array(part, pa.int32()), "ids": lists}))
            for i, found in self.db.execute(MERGE_SQL).fetchall():
                ids[i] = found
        return ids

    def encode(self, texts: list[str]) -> list[list[str]]:
        """Runs of comma-joined ids of each text; together they are its ids in order.

        When too many words are remembered, only those of ``texts`` stay.
        """
        split = [self._split(t) if t else [] for t in texts]
        if len(self.words) > REMEMBERED:
            self.words = {w: self.words[w] for w in {w for words in split for w in words} if w in self.words}
        new = list({w for words in split for w in words if w not in self.words})
        units = [self.pattern.findall(w) for w in new]
        pieces = list({u for found in units for u in found})
        ids = dict(zip(pieces, self.merge([p.encode() for p in pieces])))
        self.words.update((w, ",".join([ids[u] for u in found])) for w, found in zip(new, units))
        return [list(map(self.words.__getitem__, words)) for words in split]

    def decode(self, texts: list[list[str]]) -> list[bytes]:
        """The bytes of each list of id runs."""
        ids = pc.split_pattern(pa.array([",".join(runs) or None for runs in texts], pa.string()), ",")
        token = ids.flatten().cast(pa.int32())
        self.db.register("tokens", pa.table({"token": token, "place": np.arange(len(token))}))
        found = self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].combine_chunks()
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, found), b"").to_pylist()


_coders: dict[str, ByteBpe] = {}


def coder(path: str) -> ByteBpe:
    """The coder of a vocabulary file, kept for the life of the worker process."""
    if path not in _coders:
        _coders[path] = ByteBpe(path)
    return _coders[path]


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``TOGETHER`` bytes of text."""
    sizes = pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // TOGETHER
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    The first hash is of the decimal ids joined by commas, the second of the bytes
    that decoding these ids gives back. Null and empty texts have no tokens.
    ``with_ids`` adds the ids themselves as ``ids``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary)
        for batch in batches:
            for part in _groups(batch):
                runs = bpe.encode([t.decode("utf-8", "replace") for t in part.column(1).to_pylist()])
                joined = [",".join(r) for r in runs]
                columns = [
                    part.column(0),
                    pa.array([j.count(",") + 1 if j else 0 for j in joined], pa.int64()),
                    pa.array([hashlib.sha256(j.encode()).hexdigest() for j in joined]),
                    pa.array([hashlib.sha256(b).hexdigest() for b in bpe.decode(runs)]),
                ]
                if with_ids:
                    columns.append(pa.array([list(map(int, j.split(","))) if j else [] for j in joined], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), body(text).alias(BODY)).mapInArrow(run, schema)

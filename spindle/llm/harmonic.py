"""Packing of token sequences by length class.

A class holds the pieces of which a fixed number fills a sequence: 1 of the whole
capacity, 2 of half of it, 4 of a quarter and so on. Documents are cut into pieces of
exactly these lengths, so a sequence is full when its class has delivered its number
of pieces. No task needs to know of another: at its end, the pieces left over in a
class make shorter sequences whose lengths are powers of two as well. There is no
padding at all, whatever the number of tasks; the price is more cuts, about one for
every second binary digit of a document's length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import BODY, SLICE, body as text_bytes

CAPACITY, END_ID = 2048, 1
#: The vocabulary's split into units, without its one rule that looks ahead: of a run of
#: white space before a word, the last character stands apart. Cutting the text at
#: ``SPACE_RUN_END`` does that, and the library splits much faster.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACE_RUN_END = re.compile(r"(?<=\s)(?=\s\S)")


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """A document's pieces: whole sequences, then one piece for each binary digit of the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << digit for digit in range(rest.bit_length() - 1, -1, -1) if rest >> digit & 1]


class ClassBins:
    """One open sequence for each piece length; ``capacity`` is a power of two."""

    def __init__(self, capacity: int = CAPACITY, first_id: int = 0) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple], length: int) -> Iterator[tuple]:
        for place, piece in enumerate(pieces):
            yield *piece, self.next_id, place * length
        self.next_id += 1

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        """The pieces of a sequence, each with its id and the piece's offset, once this piece fills it."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length == self.capacity:
            yield from self._close(self.open.pop(length), length)

    def finish(self) -> Iterator[tuple]:
        """What is left, in sequences of 1, 2, 4 ... pieces."""
        for length, waiting in self.open.items():
            while waiting:
                count = 1 << (len(waiting).bit_length() - 1)
                yield from self._close(waiting[:count], length)
                waiting = waiting[count:]
        self.open = {}


class TextCoder:
    """Token ids of whole texts under a byte-level BPE file of ranks."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.library = tiktoken.Encoding("ranks", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        parts = [self.library.encode_to_numpy(part, disallowed_special=()) for part in SPACE_RUN_END.split(text)]
        return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4").tobytes()


_coders: dict[str, TextCoder] = {}


def coder(path: str) -> TextCoder:
    """The coder of a vocabulary file, kept for the life of the worker process."""
    if path not in _coders:
        _coders[path] = TextCoder(path)
    return _coders[path]


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``, and with ``with_ids``
    the piece's ids as little-endian 32-bit numbers. A document's ids end with
    ``END_ID``, which null and empty texts have alone. Repeated rows are packed each
    time, rows without an id too; an empty table gives no rows.

    A task packs the rows that it reads, without a shuffle. Its number leads the
    sequence ids, which are unique but not consecutive.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = None
        for batch in batches:
            if bins is None and batch.num_rows:
                bins = ClassBins(first_id=batch.column(2)[0].as_py() << 36)
            for first in range(0, batch.num_rows, SLICE):
                part, out = batch.slice(first, SLICE), []
                for number, body in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = coder(vocabulary).encode(body.as_py().decode("utf-8", "replace")) + END_ID.to_bytes(4, "little")
                    start = 0
                    for length in piece_lengths(len(ids) // 4):
                        piece = ids[4 * start : 4 * (start + length)]
                        row = number, start, length, zlib.crc32(piece), len(ids) // 4
                        out.extend(bins.add(length, row + (piece,) * with_ids))
                        start += length
                yield rows(out)
        if bins is not None:
            yield rows(list(bins.finish()))

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = zip(*pieces) if pieces else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, "sequence_id", "offset"]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_bytes(text).alias(BODY), F.spark_partition_id().cast("long").alias("task"))
    return source.mapInArrow(pack, ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in names))

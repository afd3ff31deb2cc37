"""Packing of token sequences by bounded-space online best-fit.

Documents are cut into pieces no longer than a sequence, and each piece goes to
the open bin that it fills best. A fixed number of bins is open at a time: a
bitset has one bit for every amount of free space that some open bin has, so the
best bin is the lowest set bit at or above the piece's length. When a new bin is
needed and all are open, the fullest one closes.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import BODY, SLICE, body

LENGTH, OPEN_BINS, END_ID = 4096, 4096, 1
#: Documents for each packing task; every task leaves only its last bins partly filled.
DOCS_PER_TASK = 50_000
#: Documents that a task packs from the longest to the shortest.
DOCS_PER_RUN = 10_000
#: Bytes of encoded words that a task remembers; half of them go when they weren't used for long.
REMEMBERED = 32 << 20
#: Bytes of memory for a word besides its letters and ids.
ENTRY = 180
#: Groups of punctuation marks at the ends of words that it remembers.
MARKS_REMEMBERED = 10_000


class BestFit:
    """Open bins of ``length`` tokens, at most ``open_bins`` at a time."""

    def __init__(self, length: int = LENGTH, open_bins: int = OPEN_BINS) -> None:
        self.length, self.limit = length, open_bins
        self.free: dict[int, list[int]] = defaultdict(list)
        self.spaces = self.count = self.made = 0

    def _take(self, space: int) -> int:
        bins = self.free[space]
        found = bins.pop()
        if not bins:
            self.spaces &= ~(1 << space)
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Number of the bin for a piece of ``size`` tokens and the piece's offset in it."""
        above = self.spaces >> size
        if above:
            space = size + (above & -above).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.made
            self.made += 1
        left = space - size
        if left:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.free[left].append(number)
            self.spaces |= 1 << left
            self.count += 1
        return number, self.length - space


#: A lower-case word of simple Latin letters is one unit of the vocabulary's own split.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
MARKS = b".,;:!?$%&#*"
#: The last byte of a unit is a symbol of its own; for plain words these bytes are free to stand for it.
LAST = [bytes([b - 32 if b < 128 else b - 128]) if 97 <= b <= 122 or 128 <= b < 192 else b"" for b in range(256)]
LAST_MARK = "</w>"
PLAIN_BYTES = frozenset(range(97, 123)) | frozenset(range(128, 256))


def _byte_of_letter() -> dict[str, int]:
    """Bytes by the letters that vocabulary files write for them: printable ones stand
    for themselves, the others follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of space-separated words, each distinct word encoded once.

    The vocabulary drops white space and its units never span any, so the ids of
    a text are those of its words one after another.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Plain words go to a faster library, which merges bytes by the same ranks.
        letters, ranks = _byte_of_letter(), {}
        for token, rank in self.tokenizer.get_vocab().items():
            raw = bytes(letters[c] for c in token.removesuffix(LAST_MARK) if c in letters)
            if raw and PLAIN_BYTES.issuperset(raw):
                closed = raw[:-1] + LAST[raw[-1]] if token.endswith(LAST_MARK) else raw
                if len(closed) == len(raw):
                    ranks[closed] = rank
        unused = len(self.tokenizer.get_vocab())
        ranks.update({bytes([b]): unused + b for b in range(256) if bytes([b]) not in ranks})
        self.merge = tiktoken.Encoding("plain", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.marks: dict[bytes, bytes] = {b"": b""}
        self.forget()

    def forget(self) -> None:
        """Free the memory of words."""
        self.recent, self.older, self.size = {}, {}, 0

    def _other(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of any kind."""
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        other = []
        for word in words:
            ids = self.older.get(word)
            if ids is None:
                stem = word.rstrip(MARKS)
                lower = stem.lower() if stem.isascii() else stem.decode("utf-8", "replace").lower().encode()
                if not (lower.isalpha() or PLAIN.fullmatch(lower.decode())):
                    other.append(word)
                    continue
                marks = word[len(stem) :]
                if marks not in self.marks:
                    if len(self.marks) > MARKS_REMEMBERED:
                        self.marks = {b"": b""}
                    self.marks[marks] = self._other([marks])[0]
                ids = array("I", self.merge(lower[:-1] + LAST[lower[-1]])).tobytes() + self.marks[marks]
            self.recent[word] = ids
            self.size += len(word) + len(ids) + ENTRY
        for word, ids in zip(other, self._other(other) if other else ()):
            self.recent[word] = ids
            self.size += len(word) + len(ids) + ENTRY

    def encode(self, texts: list[bytes], end_id: int = END_ID) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers, ``end_id`` last."""
        if self.size > REMEMBERED // 2:
            self.recent, self.older, self.size = {}, self.recent, 0
        split = [t.split() for t in texts]
        self._learn({w for words in split for w in words if w not in self.recent})
        end = end_id.to_bytes(4, "little")
        return [b"".join(map(self.recent.__getitem__, words)) + end for words in split]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for the life of the worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(
    docs: DataFrame, vocabulary: str, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids`` of every piece.

    ``ids`` are little-endian 16-bit numbers, which hold every id of a vocabulary below
    65,536; the checksum is that of 32-bit ones.

    Only documents above ``length`` tokens are cut; all pieces but the last are
    full. Null and empty texts have the end id alone.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part = batch.slice(first, SLICE)
                out: list[list] = [[], [], [], [], [], []]
                for number, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    for k, at in enumerate(range(0, len(ids), 4 * length)):
                        piece = ids[at : at + 4 * length]
                        short = np.frombuffer(piece, "<u4").astype("<u2").tobytes() if with_ids else None
                        for column, value in zip(out, (number, k, at // 4, len(piece) // 4, zlib.crc32(piece), short)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t, _ in zip(out, types, names)], names=names)
        encoder.forget()  # the worker lives on, and other stages need its memory

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [field.split()[0] for field in fields.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body(text).alias(BODY))
    return rows.mapInArrow(cut, fields)


def pack(pieces: DataFrame, tasks: int, runs: int = 1, length: int = LENGTH, open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Each of ``tasks`` tasks packs its share of the pieces on its own, in ``runs`` runs
    from the longest to the shortest piece. A hash deals the pieces, so a repeated
    task gives the same result. Sequence ids are unique but not
    consecutive. An empty table gives no rows.
    """
    mixed = F.xxhash64("doc_id", "piece", "ids_crc32")
    source = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(
        F.pmod(mixed, F.lit(runs)), F.col("length").desc(), mixed
    )
    source = source.withColumn("task", F.spark_partition_id().cast("long"))
    at = source.columns.index("length")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(length, open_bins)
        for batch in batches:
            if batch.num_rows:
                placed = np.array([bins.place(n) for n in batch.column(at).to_pylist()], np.int64)
                first = batch.column(batch.num_columns - 1)[0].as_py() << 36
                made = [pa.array(placed[:, 0] + first), pa.array(placed[:, 1])]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    ``with_ids`` also returns the token ids of each piece as ``token_pieces`` does, to be written out.
    """
    count = docs.count()
    tasks = max(1, -(-count // DOCS_PER_TASK))
    runs = max(1, -(-count // tasks // DOCS_PER_RUN))
    return pack(token_pieces(docs, vocabulary, length, with_ids=with_ids), tasks, runs, length)

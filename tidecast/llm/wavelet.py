"""Token ids stored as wavelet matrices, one compressed file per shard."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tidecast.llm.common import shared_folder
from tidecast.llm.tokens import word_encoder

#: Bits between two entries of the rank directory.
_BLOCK = 512


class WaveletMatrix:
    """A sequence of numbers as bit planes, the highest first.

    Each plane orders the sequence by the bits above it: zeros first, ones
    after them. ``ranks`` has the ones before every block of a plane, so that
    access, counting and lookup read a few bytes of each plane.
    """

    def __init__(self, length: int, zeros: list[int], planes: bytes, ranks: bytes):
        self.length, self.zeros = length, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1) if zeros else np.zeros((0, 0), np.uint8)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(len(zeros), -1) if zeros else np.zeros((0, 0), np.uint32)

    @classmethod
    def build(cls, numbers: np.ndarray) -> WaveletMatrix:
        depth = int(numbers.max()).bit_length() if len(numbers) else 0
        numbers = numbers.astype(np.uint16 if depth <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for bit in reversed(range(depth)):
            ones = (numbers >> bit & 1).astype(bool)
            plane = np.packbits(np.pad(ones, (0, -len(ones) % _BLOCK)), bitorder="little")
            planes.append(plane)
            ranks.append(np.concatenate(([0], np.cumsum(np.bitwise_count(plane).reshape(-1, _BLOCK // 8).sum(1)))))
            first = numbers.compress(~ones)  # much faster than indexing with a mask
            zeros.append(len(first))
            numbers = np.concatenate((first, numbers.compress(ones)))
        return cls(len(numbers), zeros, b"".join(p.tobytes() for p in planes), b"".join(r.astype("<u4").tobytes() for r in ranks))

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, _BLOCK)
        part = self.planes[level, block * (_BLOCK // 8) : block * (_BLOCK // 8) + rest // 8 + 1]
        n = int(self.ranks[level, block]) + int(np.bitwise_count(part[: rest // 8]).sum())
        return n + (int(part[-1]) & (1 << rest % 8) - 1).bit_count() if rest % 8 else n

    def __getitem__(self, at: int) -> int:
        """The number at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level, at // 8] >> at % 8 & 1
            ones = self._rank(level, at)
            at = zeros + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``number`` in a range lie below the last plane."""
        if number >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (zeros + a, zeros + b) if number >> (len(self.zeros) - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, number: int, start: int = 0, end: int | None = None) -> int:
        """How often ``number`` occurs from ``start`` up to ``end``."""
        a, b = self._range(number, start, self.length if end is None else end)
        return b - a

    def find(self, number: int, nth: int = 0) -> int:
        """The position of an occurrence of ``number``, counted from 0; -1 if there are fewer."""
        start, end = self._range(number, 0, self.length)
        if nth >= end - start:
            return -1
        at = start + nth
        for level in reversed(range(len(self.zeros))):
            one = at >= self.zeros[level]
            nth = at - self.zeros[level] if one else at
            low, high = 0, self.length  # the least position with more than nth such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > nth else (middle + 1, high)
            at = low
        return at

    def numbers(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[: self.zeros[level]]
            above[np.flatnonzero(ones)] = values[self.zeros[level] :] | kind(1 << len(self.zeros) - 1 - level)
            values = above
        return values


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_tokens: int = 1 << 21, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts, in ascending order of the documents' ids, to a new folder.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's file, read where
    the query is built. Each file is a Parquet file with one row, a shard: whole
    documents, with about ``shard_tokens`` ids or few more than were encoded at
    once, unless a task's range of documents ends before. ``shard`` numbers
    ascend with the documents.

    ``end_id`` ends each document. A null text counts as empty. Documents
    without an id come first, and repeated ids are ordered by a hash of the text.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fields = {"shard": LongType(), "n_tokens": LongType(), "ids": ArrayType(texts.schema["id"].dataType), "lengths": ArrayType(IntegerType()), "zeros": ArrayType(IntegerType()), "planes": BinaryType(), "ranks": BinaryType()}
    schema = StructType([StructField(name, kind) for name, kind in fields.items()])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_json), TaskContext.get().partitionId() << 32
        keys, lengths, parts = [], [], []

        def row() -> pa.RecordBatch:
            nonlocal shard
            matrix = WaveletMatrix.build(np.concatenate(parts))
            values = [shard, matrix.length, pa.concat_arrays(keys), np.concatenate(lengths), matrix.zeros, matrix.planes.tobytes(), matrix.ranks.tobytes()]
            kinds = [pa.int64(), pa.int64(), pa.list_(keys[0].type), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            shard += 1
            for part in (keys, lengths, parts):
                part.clear()
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names=list(fields))

        for batch in batches:
            done = 0
            for ids, ends in encoder.batches(batch.column(1), end_id):
                keys.append(batch.column(0).slice(done, len(ends)))
                lengths.append(np.diff(ends, prepend=0))
                parts.append(ids)
                done += len(ends)
                if sum(map(len, parts)) >= shard_tokens:
                    yield row()
        if parts:
            yield row()

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(build, schema).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of token files: its id, ``start, n_tokens, ids_crc32``.

    ``start`` is the number of ids in all documents before it; the checksum is
    that of the ids as little-endian unsigned 32-bit numbers.
    """
    key = StructField(id_col, files.schema["ids"].dataType.elementType)
    names = ["shard", "at", "n_tokens", "ids_crc32"]
    schema = StructType([key, *(StructField(name, LongType()) for name in names)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, n_tokens, lengths, zeros, planes, ranks = (batch.column(name)[i].as_py() for name in ("shard", "n_tokens", "lengths", "zeros", "planes", "ranks"))
                numbers = WaveletMatrix(n_tokens, zeros, planes, ranks).numbers().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [crc32(numbers[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [np.full(len(lengths), shard), starts, np.array(lengths, np.int64), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, *map(pa.array, columns)], names=schema.names)

    total = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    before = files.select("shard", F.coalesce(total, F.lit(0)).alias("before"))
    found = files.select("shard", "n_tokens", "ids", "lengths", "zeros", "planes", "ranks").mapInArrow(read, schema)
    return found.join(before, "shard").select(id_col, (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and return what they hold of each document."""
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer, end_id, id_col=id_col, text_col=text_col)
    return read_token_files(spark.read.parquet(path), id_col)

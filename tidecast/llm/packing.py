"""Documents packed into training sequences of a fixed length, by best-two-fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidecast.llm.common import written
from tidecast.llm.tokens import word_encoder


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """How to fill sequences: lists of piece lengths, each with the number of sequences filled so.

    ``counts`` has the number of pieces of each length. A sequence starts with
    the longest piece left and takes the longest that fits until none does.
    Then its smallest piece is replaced by two others, as long as two fit the
    gap it leaves more tightly. All pieces of one length are alike, so a list
    is used again until one of its lengths runs out; there are never many more
    lists than lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    lists = []
    while left.any():
        free = left.copy()
        fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))  # the longest piece up to each length

        def take(length: int, n: int = 1) -> None:
            nonlocal fits
            free[length] -= n
            if free[length] <= 0 or n < 0:
                fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))

        chosen, gap = [], capacity
        while length := int(fits[gap]):
            chosen.append(length)
            take(length)
            gap -= length
        while gap and len(chosen) > 1:
            smallest = min(chosen)
            room = gap + smallest
            second = fits[room - sizes[: room + 1]]
            twice = (second == sizes[: room + 1]) & (free[: room + 1] < 2)
            second = np.where(twice, fits[np.maximum(sizes[: room + 1] - 1, 0)], second)
            together = np.where((free[: room + 1] > 0) & (second > 0), sizes[: room + 1] + second, 0)
            best = int(together.argmax())
            if together[best] <= smallest:
                break
            chosen.remove(smallest)
            take(smallest, -1)
            for length in (best, int(second[best])):
                chosen.append(length)
                take(length)
            gap = room - int(together[best])
        used = Counter(chosen)
        times = int(min(left[length] // n for length, n in used.items()))
        for length, n in used.items():
            left[length] -= n * times
        lists.append((sorted(chosen, reverse=True), times))
    return lists


def _pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, encoder_size: tuple[int, ...]) -> DataFrame:
    """Pieces of documents, each with its number among those of its length in the same task."""
    key = docs.schema.fields[0]
    names = ["piece", "start", "length", "ids_crc32", "task", "number"]
    kinds = [IntegerType(), *[LongType()] * 5]
    schema = StructType([key, *(StructField(name, kind) for name, kind in zip(names, kinds, strict=True))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(tokenizer_json, *encoder_size), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            done = 0
            for ids, ends in encoder.batches(batch.column(1), end_id):
                of, rows = [], []
                for i, (begin, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True), done):
                    first = (end - begin) % capacity or capacity
                    starts = [begin, *range(begin + first, end, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], end], strict=True)):
                        of.append(i)
                        rows.append((piece, a - begin, b - a, crc32(ids[a:b]), task, seen[b - a]))
                        seen[b - a] += 1
                done += len(ends)
                columns = [pa.array(column, pa.int32() if name == "piece" else pa.int64()) for name, column in zip(names, zip(*rows, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *columns], names=[key.name, *names])

    return docs.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", encoder_size: tuple[int, ...] = ()) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: the id, ``piece, start, length, ids_crc32, sequence_id, offset``.
    ``tokenizer`` is the path of a byte-level BPE tokenizer's file, read where
    the query is built. A document is its token ids and ``end_id``. One of more
    than ``capacity`` ids is cut into full pieces behind a first one with the
    rest. A null text counts as empty: a piece with the end id alone. Repeated
    rows are packed each on its own; other columns are ignored. ``encoder_size``
    may name how many words an encoder keeps and how many characters it encodes
    at once; smaller numbers take less memory and more time.

    Only the number of pieces of each length, ``capacity`` numbers at most,
    reaches the driver, which plans how lengths share sequences. Each piece
    finds its place by its number among the pieces of its length.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = written(_pieces(texts, Path(tokenizer).read_text(encoding="utf-8"), end_id, capacity, encoder_size), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, sequences, taken = [], 0, Counter()
    for lengths, times in best_two_fit(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)

    key = pieces.schema.fields[0]
    kept = pieces.schema.names[:5]
    schema = StructType([*pieces.schema.fields[:5], StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = slots[np.searchsorted(order, length << 48 | number, "right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(5)), pa.array(at[:, 2] + number - at[:, 1]), pa.array(at[:, 3])], names=schema.names)

    numbered = pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"])
    return numbered.select(*(F.col(f"`{name}`") for name in (key.name, *kept[1:])), (F.col("number") + F.col("before")).alias("number")).mapInArrow(place, schema)

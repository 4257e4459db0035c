"""Removal of strings that an earlier document already has, by names of sampled suffixes.

Only equality of strings of ``length`` bytes matters, not the order of suffixes,
so no suffix array is built: strings are named by hashes, and equal names meet.

1. Sampled suffixes get names from their first 16 bytes. The sample is a cover:
   two equal strings of ``length`` bytes have a sampled suffix at the same
   offset. It holds about one suffix in 18.
2. Names that occur once in the whole corpus leave. Suffixes around the others
   are named anew, from longer strings.
3. The strings of ``length`` bytes around the names that are left are hashed.
4. Strings with equal 64-bit hashes are grouped, and all but those of the
   earliest document are marked.

Documents are dealt to parts of some megabytes. What a part sends holds each
string once, however many copies there are, so a passage that a third of all
documents share costs one entry per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that one part holds, in bytes.
PART_BYTES = 16 << 20

#: Names in more parts than this are split by the strings around them.
FREQUENT = 2000

_NAMED = 16
_AT_ONCE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    row = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    row ^= row >> np.uint64(32)
    have = 1
    while have < length:
        step = min(have, length - have)
        ahead = row[step:]
        row = row[:-step] * _ODD
        row += ahead
        row ^= row >> np.uint64(31)
        have += step
    return row


class Part:
    """Some documents' bytes in one row, in an order that doesn't depend on how they arrived."""

    def __init__(self, table: pa.Table):
        table = table.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.id_column = table["id"]
        self.known = self.id_column.is_valid().to_numpy()
        self.ids = self.id_column.fill_null(0).to_numpy()
        texts = pa.concat_arrays(table["text"].chunks).cast(pa.large_binary()) if len(table) else pa.array([], pa.large_binary())
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)

    def document(self, at: np.ndarray) -> np.ndarray:
        """Which document each position lies in."""
        return np.searchsorted(self.offsets, at, "right") - 1

    def samples(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of strings of ``length`` bytes with the same sampled suffix.

        For some documents at a time: the suffix's name, where the run's first
        string starts, how many strings it has, and a hash of all its bytes.
        The sampled suffix of a string is that with the smallest hash, so it
        depends on the string alone.
        """
        first = 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + _AT_ONCE, "right")) - 1)
            start, end = int(self.offsets[first]), int(self.offsets[last])
            if end - start >= length:
                names = string_hashes(self.data[start:end], _NAMED)
                names &= ~np.uint64(63)  # the last bits tell positions in reach apart
                names |= np.arange(len(names), dtype=np.uint64) & np.uint64(63)
                have, reach = 1, length - _NAMED + 1
                while have < reach:
                    step = min(have, reach - have)
                    names = np.minimum(names[:-step], names[step:])
                    have += step
                for doc in range(first, last):  # strings don't cross documents
                    a, b = int(self.offsets[doc]) - start, int(self.offsets[doc + 1]) - start
                    names[max(a, b - length + 1) if self.known[doc] else a : b] = _NONE
                cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
                starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(names)]))
                real = names[starts] != _NONE
                starts, ends = starts[real], ends[real]
                whole = string_hashes(self.data[start:end], length)
                content = (whole[starts] * _ODD ^ whole[ends - 1]) + (ends - starts).astype(np.uint64)
                yield names[starts] >> np.uint64(6), starts + start, ends - starts, content
            first = last


def _slices(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, and the places where it does."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for places in np.split(order, cuts) if len(order) else []:
        yield int(buckets[places[0]]), places


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each of ``starts`` on, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(list(column), field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


_NAMES = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("names", pa.binary())])
_SHARED = pa.schema([("part", pa.int64()), ("shared", pa.binary()), ("frequent", pa.binary())])
_STRINGS = pa.schema(
    [("bucket", pa.int64()), ("part", pa.int64()), ("at", pa.binary()), ("count", pa.binary()), ("ids", pa.binary()), ("strings", pa.binary()), ("copy_at", pa.binary()), ("copy_count", pa.binary())]
)
_SPANS = pa.schema([("part", pa.int64()), ("starts", pa.binary()), ("ends", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'bigint' if field.type == pa.int64() else 'binary'}" for field in schema)


def repeated_spans(parts: DataFrame, buckets: int, length: int, frequent: int = FREQUENT) -> DataFrame:
    """Where the documents of each part repeat strings of documents with smaller ids.

    ``parts`` has the columns ``part, id, text``. The result has rows of
    ``part, starts, ends``: 32-bit positions in the part's bytes.
    """
    many = np.uint64(buckets)

    def name_samples(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [names for names, *_ in Part(table).samples(length)]
        names, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        names = np.repeat(names, np.minimum(counts, 2))  # twice is enough to tell that it isn't alone
        short = (names // many).astype("<u4")
        return _table([(bucket, key[0].as_py(), short[places].tobytes()) for bucket, places in _slices(names % many)], _NAMES)

    def keep_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        names, counts = np.unique(_joined(table["names"], "<u4"), return_counts=True)
        rows, bucket = [], np.uint64(key[0].as_py())
        for part, own in zip(table["part"].to_pylist(), table["names"].to_pylist(), strict=True):
            own = np.unique(np.frombuffer(own, "<u4"))
            times = counts[np.searchsorted(names, own)]
            full = own * many + bucket
            rows.append((part, full[times > 1].astype("<u8").tobytes(), full[times > frequent].astype("<u8").tobytes()))
        return _table(rows, _SHARED)

    def name_strings(key: tuple[pa.Scalar, ...], table: pa.Table, names: pa.Table) -> pa.Table:
        part = Part(table)
        shared, split = np.sort(_joined(names["shared"], "<u8")), _joined(names["frequent"], "<u8")
        kept = []
        for name, at, count, content in part.samples(length):
            name = (name // many).astype("<u4") * many + name % many
            place = np.minimum(np.searchsorted(shared, name), max(len(shared) - 1, 0))
            chosen = shared[place] == name if len(shared) else np.zeros(len(name), bool)
            name, at, count, content = name[chosen], at[chosen], count[chosen], content[chosen]
            often = np.isin(name, split) if len(split) else np.zeros(len(name), bool)
            if often.any():
                single = _spread(at[often], count[often])
                hashes = string_hashes(part.data[single[0] : single[-1] + length], length)[single - single[0]]
                kept.append((hashes % many, single, np.ones(len(single), np.int64), hashes))
            kept.append((name[~often] % many, at[~often], count[~often], content[~often]))
        if not kept:
            return _table([], _STRINGS)
        bucket, at, count, content = map(np.concatenate, zip(*kept, strict=True))
        order = np.lexsort((at, content))
        ids = part.ids[part.document(at)]
        new = np.concatenate(([True], np.diff(content[order]) != 0))[: len(order)]
        least = np.empty(len(order), np.int64)
        least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        copy = ids > least  # of a string that an earlier document of this part sends
        rows = []
        for number, places in _slices(bucket):
            sent, copies = places[~copy[places]], places[copy[places]]
            strings = part.data[_spread(at[sent], count[sent] + length - 1)].tobytes()
            rows.append(
                (
                    number,
                    key[0].as_py(),
                    at[sent].astype("<u4").tobytes(),
                    count[sent].astype("u1").tobytes(),
                    pa.compress(ids[sent].astype("<i8").tobytes(), "zstd", asbytes=True),
                    pa.compress(strings, "zstd", asbytes=True),
                    at[copies].astype("<u4").tobytes(),
                    count[copies].astype("u1").tobytes(),
                )
            )
        return _table(rows, _STRINGS)

    def compare_neighbours(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        counts = [np.frombuffer(row["count"], "u1").astype(np.int64) for row in rows]
        ids = [np.frombuffer(pa.decompress(row["ids"], 8 * len(n), "zstd"), "<i8") for row, n in zip(rows, counts, strict=True)]
        hashes = []
        for row, n in zip(rows, counts, strict=True):
            size = int(n.sum()) + len(n) * (length - 1)
            strings = np.frombuffer(pa.decompress(row["strings"], size, "zstd"), np.uint8)
            hashes.append(string_hashes(strings, length)[_spread(np.cumsum(n + length - 1) - n - length + 1, n)] if size else np.zeros(0, np.uint64))
        every, owner = np.concatenate(hashes), np.concatenate([np.repeat(i, n) for i, n in zip(ids, counts, strict=True)])
        order = np.argsort(every)
        every = every[order]
        new = np.concatenate(([True], every[1:] != every[:-1]))[: len(order)]
        later = np.zeros(len(order), bool)
        if len(order):
            sorted_owner = owner[order]
            least = np.minimum.reduceat(sorted_owner, np.flatnonzero(new))
            later[order] = sorted_owner > least[np.cumsum(new) - 1]
        out, done = [], 0
        for row, n in zip(rows, counts, strict=True):
            marked = later[done : done + int(n.sum())]
            done += len(marked)
            at = _spread(np.frombuffer(row["at"], "<u4").astype(np.int64), n)[marked]
            breaks = np.flatnonzero(np.diff(at) != 1)
            starts = at[np.concatenate(([0], breaks + 1))] if len(at) else at
            ends = at[np.concatenate((breaks, [len(at) - 1]))] + length if len(at) else at
            copied = np.frombuffer(row["copy_at"], "<u4").astype(np.int64)
            copied_ends = copied + np.frombuffer(row["copy_count"], "u1") + length - 1
            if len(starts) + len(copied):
                out.append((row["part"], *(np.concatenate(pair).astype("<u4").tobytes() for pair in ((starts, copied), (ends, copied_ends)))))
        return _table(out, _SPANS)

    named = parts.groupBy("part").applyInArrow(name_samples, _ddl(_NAMES))
    shared = named.groupBy("bucket").applyInArrow(keep_shared, _ddl(_SHARED))
    strings = parts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(name_strings, _ddl(_STRINGS))
    return strings.groupBy("bucket").applyInArrow(compare_neighbours, _ddl(_SPANS))


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """Every document without the strings of ``length`` bytes that a document with a smaller id has.

    The result has one row per document: its id, ``kept`` (the remaining UTF-8
    bytes, which may start or end inside a character), ``n_bytes`` of the whole
    text, ``n_removed`` and ``n_spans``, the number of removed runs. Strings are
    compared as they are in the input. A null text is empty. Documents with a
    null id, and rows with the same id, take nothing from each other. Other
    columns are ignored.
    """
    if not _NAMED <= length <= 64:
        raise ValueError(f"length must be from {_NAMED} to 64 bytes")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n = max(1, ceil(total / part_bytes))
    parts = texts.select(F.pmod(F.xxhash64("id", "text"), F.lit(n)).alias("part"), "id", "text")

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        part = Part(table)
        starts, ends = (_joined(spans[name], "<u4").astype(np.int64) for name in ("starts", "ends"))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        owner = part.document(starts)
        new = np.flatnonzero(np.concatenate(([True], (starts[1:] > ends[:-1]) | (owner[1:] != owner[:-1])))[: len(starts)])
        starts, ends, owner = starts[new], ends[np.append(new[1:], len(ends)) - 1] if len(new) else ends, owner[new]
        bounds = np.searchsorted(owner, np.arange(len(part.ids) + 1))
        rows = []
        for doc in range(len(part.ids)):
            a, b = bounds[doc], bounds[doc + 1]
            start, end = part.offsets[doc], part.offsets[doc + 1]
            edges = zip([start, *ends[a:b]], [*starts[a:b], end], strict=True)
            rows.append((b"".join(part.data[i:j].tobytes() for i, j in edges), int(end - start), int((ends[a:b] - starts[a:b]).sum()), int(b - a)))
        kept, *numbers = zip(*rows, strict=True)
        return pa.table([part.id_column, pa.array(kept, pa.binary()), *(pa.array(column, pa.int64()) for column in numbers)], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(parts, 2 * n, length, frequent)
    cleaned = parts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(remove, "id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return cleaned.withColumnRenamed("id", id_col)

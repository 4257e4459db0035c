"""Near-duplicate vectors by binary codes, Hamming tables and cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import connected_components, written

#: Most rows of one bucket that are compared in one block; larger buckets are compared block by block.
BLOCK = 4096

#: Groups up to this size are compared together with others, by vector operations over many groups.
_SMALL = 48

#: Most large buckets that are sent to every task.
_MAX_BROADCAST = 1_000_000

#: The share of pairs at the least similarity that should meet in a table.
FOUND = 0.99


class QuantisedCodes:
    """Balanced binary codes by iterative quantisation (Gong and Lazebnik).

    Vectors are centred and rotated; the signs of the result are bits. The
    rotation is learnt by turns: take the signs as corners of a cube, then find
    the rotation that brings the vectors nearest to their corners. Codes longer
    than the vectors come from several rotations with different starts.
    """

    def __init__(self, sample: np.ndarray, bits: int, steps: int = 30, seed: int = 11):
        choose = np.random.default_rng(seed)
        self.centre = sample.mean(0)
        centred, size = sample - self.centre, sample.shape[1]
        rotations = []
        for _ in range(ceil(bits / size)):
            rotation = np.linalg.qr(choose.standard_normal((size, size)))[0]
            for _ in range(steps):
                left, _, right = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
                rotation = (left @ right).T
            rotations.append(rotation[:, choose.permutation(size)])
        self.rotation = np.concatenate(rotations, axis=1)[:, :bits]

    def keys(self, vectors: np.ndarray, tables: int) -> np.ndarray:
        """The code of each vector, cut into one number for each table."""
        bits = ((vectors - self.centre) @ self.rotation > 0).reshape(len(vectors), tables, -1)
        return bits @ (1 << np.arange(bits.shape[2], dtype=np.int64))


def plain_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Keys by the sides of random planes, for vectors of a length that no rotation was learnt for."""
    size, sums = vectors.shape[1], np.zeros((len(vectors), bits * tables))
    choose = np.random.default_rng(size)
    for at in range(0, size, 1024):  # planes of very long vectors needn't fit in memory
        part = vectors[:, at : at + 1024]
        sums += part @ choose.standard_normal((part.shape[1], bits * tables))
    return (sums > 0).reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def table_layout(sample: np.ndarray, n: int, similarity: float, least: int) -> tuple[int, int]:
    """Bits of a key and number of tables, at least ``least``, by which ``n`` vectors are searched.

    Longer keys keep buckets small but part more pairs, so they need more
    tables. How often bits agree is measured: each vector of the sample gets a
    partner at exactly the least similarity, in the direction of another
    vector. Of the layouts that let :data:`FOUND` of these pairs meet, the one
    with the least copying and comparing is taken.
    """
    size = sample.shape[1]
    codes = QuantisedCodes(sample, max(256, size))
    some = sample[:4000]
    aside = np.roll(some, 1, axis=0) + np.random.default_rng(3).normal(0, 1e-3, some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    partners = similarity * some + max(0.0, 1 - similarity**2) ** 0.5 * aside / np.where(length > 0, length, 1)
    agree = (codes.keys(some, codes.rotation.shape[1]) == codes.keys(partners, codes.rotation.shape[1])).mean(1)

    def tables(bits: int) -> int:
        missed = 1 - np.minimum(agree, 1 - acos(max(-1.0, min(1.0, similarity))) / pi) ** bits
        low, high = 0, least
        while high < 1 << 30 and (missed**high).mean() > 1 - FOUND:  # far more than a shorter key needs
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if (missed**middle).mean() > 1 - FOUND else (low, middle)
        return max(least, high)

    layouts = [(bits, tables(bits)) for bits in range(1, max(8, ceil(log2(n))) + 1)]
    return min(layouts, key=lambda layout: layout[1] * (size * (1 + n / 2 ** layout[0] / 32) + layout[1]))


def _unit(values: pa.Array, size: int) -> np.ndarray:
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest that it reaches by the links ``a, b``."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def _links(keys: np.ndarray, vectors: np.ndarray, table: np.ndarray, group: np.ndarray, side: np.ndarray, across: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """How many links each row has in its group, and the first row that it reaches by them.

    Rows of a group lie together. A pair counts in the first table in which its
    keys agree, and, where ``across`` is set, only with one row on each side.
    """
    n = len(group)
    counts, starts = np.zeros(n, np.int64), np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=n)
    first = np.arange(n)

    def new(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        agree = keys[a] == keys[b]
        return agree.argmax(-1) == table[a]

    small = np.repeat(sizes <= _SMALL, sizes)
    pairs = []
    for step in range(1, min(_SMALL, int(sizes.max(initial=1)))):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]) & ~(across[:-step] & (side[:-step] == side[step:])))
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= similarity]
        a = a[new(a, a + step)]
        pairs.append((a, a + step))
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        counts += np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
        first = _forest(a, b, n)

    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL], strict=True):
        rows = slice(start, start + size)
        near = np.zeros((size, size), bool)
        for at in range(0, size, 512):
            part = slice(start + at, min(start + at + 512, start + size))
            near[at : at + 512] = vectors[part] @ vectors[rows].T >= similarity
            if across[start]:
                near[at : at + 512] &= side[part, None] != side[None, rows]
            for earlier in range(table[start]):
                near[at : at + 512] &= keys[part, earlier, None] != keys[None, rows, earlier]
        np.fill_diagonal(near, False)
        counts[rows] = near.sum(1)
        waiting = np.ones(size, bool)
        for root in range(size):
            front = np.array([root] if waiting[root] and counts[start + root] else [], np.int64)
            while len(front):
                waiting[front] = False
                first[start + front] = start + root
                front = np.flatnonzero(near[front].any(0) & waiting)
    return counts, first


def _by_size(rows: pa.Table) -> Iterator[pa.Table]:
    """Rows sorted by the length of their vectors, cut where it changes."""
    cuts = np.flatnonzero(np.diff(rows["size"].to_numpy(), prepend=-1))
    return (rows.slice(a, b - a) for a, b in zip(cuts, [*cuts[1:], len(rows)], strict=True))


def _compare(similarity: float, tables: int):
    """Counts links in rows sorted by group: ``a, n`` for links of a vector, ``a, b`` for two that are connected."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            size = rows["size"][0].as_py()
            column = {name: rows[name].to_numpy() for name in ("id", "table", "bucket", "low", "high", "side")}
            marks = np.stack([column[name] for name in ("table", "bucket", "low", "high")])
            group = np.cumsum(np.concatenate(([False], (marks[:, 1:] != marks[:, :-1]).any(0))))
            keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
            counts, first = _links(keys, _unit(rows["vector"].combine_chunks(), size), column["table"], group, column["side"], column["low"] != column["high"], similarity)
            counted, joined = np.flatnonzero(counts), np.flatnonzero(first != np.arange(len(first)))
            ids = column["id"]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate((ids[counted], ids[joined]))), pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(ids[first[joined]], pa.int64())]), pa.array(np.concatenate((counts[counted], np.zeros(len(joined), np.int64))))], names=["a", "b", "n"])

        waiting: pa.Table | None = None  # a group may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            last = rows.slice(len(rows) - 1).select(["size", "table", "bucket", "low", "high"]).to_pylist()[0] if len(rows) else None
            end = len(rows)
            if last:
                same = np.ones(end, bool)
                for name, value in last.items():
                    same &= rows[name].to_numpy() == value
                end = int(same.argmax())
            yield from map(found, _by_size(rows.slice(0, end)))
            waiting = rows.slice(end)
        if waiting:
            yield from map(found, _by_size(waiting))

    return compare


def similar_vectors(vectors: DataFrame, similarity: float = 0.9, tables: int = 16, sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine is at least ``similarity``. ``n_links``
    counts a vector's links, ``component_id`` is the smallest id reachable by
    links, and ``kept`` tells whether that is the vector itself.

    Candidates are vectors that agree in a whole part of their binary codes;
    there are at least ``tables`` parts, and more for more vectors, whose parts
    are longer (:func:`table_layout`). Every candidate pair is judged by its
    original vectors, so no link is false. Of pairs at the threshold about one
    in a hundred shares no part and is missed, of nearer ones far fewer. The
    codes' rotation is learnt on at most ``sample`` vectors, chosen by a hash of
    the id; all are indexed.

    Ids are bigints. Of rows with the same id the one with the smallest vector
    counts. Only vectors of the same length can link. Vectors that are null, zero,
    or hold nulls or numbers that aren't finite have no links; rows without an
    id neither, and they are kept.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = given.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    usable = rows.where("exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"))
    n, most = lengths.agg(F.sum("rows"), F.max(F.struct("rows", "size"))).first()
    lone = F.lit(0).cast("bigint")
    if not n:
        return given.select(F.col("id").alias(id_col), lone.alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")).distinct()
    size = most["size"]
    chosen = usable.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    learnt = np.unique(_unit(chosen, size), axis=0)
    bits, tables = table_layout(learnt, n, similarity, tables)
    codes = QuantisedCodes(learnt, bits * tables)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, keys = batch.column(1), np.zeros((batch.num_rows, tables), np.int64)
                sizes = vectors.value_lengths().to_numpy()
                for length in np.unique(sizes):
                    rows = np.flatnonzero(sizes == length)
                    units = _unit(vectors.take(pa.array(rows)), int(length))
                    keys[rows] = codes.keys(units, tables) if length == size else plain_keys(units, bits, tables)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "vector", "keys"])

    kind = usable.schema["vector"].dataType.simpleString()
    coded = usable.mapInArrow(encode, f"id bigint, vector {kind}, keys array<bigint>")
    placed = coded.select("id", "vector", "keys", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "bucket"))
    large = placed.groupBy("size", "table", "bucket").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK)
    large = written(large.select("size", "table", "bucket", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    split = placed.join(F.broadcast(large) if large.count() <= _MAX_BROADCAST else large, ["size", "table", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = ["size", "table", "bucket", "low", "high"]
    split = split.select("id", "vector", "keys", "size", "table", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    found = written(split.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(_compare(similarity, tables), "a bigint, b bigint, n bigint"), "links")

    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    ids = given.select("id").where("id is null").union(rows.select("id"))
    linked = ids.join(counts, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return linked.select(F.col("id").alias(id_col), F.coalesce("n_links", lone).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

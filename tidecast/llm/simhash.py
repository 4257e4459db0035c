"""Near-duplicate texts by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import connected_components, per_row, written


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are what lies between ASCII white space, with A-Z in lower case. A
    bit is set if more than half of the shingles' hashes have it set. Fewer
    words than ``shingle`` make one shingle; a text without words has 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_digest
    last = max(0, len(words) - shingle)
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)])
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 16):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (8 << 16)], np.uint8)).reshape(-1, 64)
        set_in += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``fingerprint``, the 64 bits as a signed bigint."""

    def make(text):
        value = fingerprint(text, shingle, seed)
        return (value - (1 << 64) if value >> 63 else value,)

    return per_row(docs.select(F.col(id_col), F.col(text_col)), lambda: make, "fingerprint bigint")


def fingerprint_components(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Groups of different fingerprints joined by links of at most ``distance`` differing bits.

    ``prints`` has the column ``fingerprint``. The result names the group of
    each fingerprint that has a link: ``fingerprint, component``.

    Each distinct fingerprint emits all variants within half the distance, so
    two that link have a variant in common. Those that share a variant are all
    linked, since each is at most half the distance away from it. It is enough
    to pair each with the smallest of them. No more fingerprints share a variant
    than there are variants of one, so each window is small.
    """
    if distance % 2:
        raise ValueError("the distance must be even: half of it is the radius of the variants")
    masks = [sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in masks))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes here, but many variants of them
    different = prints.select("fingerprint").distinct().repartition(tasks)
    variants = different.select("fingerprint", F.explode(signed).alias("mask")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    pairs = variants.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("variant")).alias("b")).where("a <> b").distinct()
    near = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return connected_components(near).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Two documents link when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable by links. Texts without
    words, nulls included, share the fingerprint 0. Null ids never name a
    component that has another id. Repeated rows stay repeated; other columns
    are ignored.
    """
    prints = written(fingerprints(docs, shingle, seed, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = first.join(fingerprint_components(prints, distance), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Of repeated rows, with the same id and text, one stays. Documents without an
    id can't name a group, so all of them stay.
    """
    groups = near_duplicates(docs, shingle, distance, seed, id_col, text_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    copies = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col)
    first = docs.join(kept, id_col).withColumn("copy of the row", F.row_number().over(copies)).where("`copy of the row` = 1")
    return first.select(docs.columns).union(docs.where(F.col(id_col).isNull()))

"""Text quality scores learnt from preference pairs."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import per_row, rewrite, written

#: Bytes by what they are in text; the shares of the groups are features.
BYTE_GROUPS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence mark": b".,;:?'\"()-",
    "exclamation": b"!",
    "table mark": b"|\t",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "white space": b" \r\v\f",
    "line end": b"\n",
}
_GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for _column, _bytes in enumerate(BYTE_GROUPS.values()):
    _GROUP_OF[list(_bytes), _column] = 1

#: The score from which a text counts as good.
GOOD = 0.7


#: Bytes that a text counts as having beside its own, so that one capital doesn't stand out in a short text.
_PADDING = 60


def features(text: str | None) -> np.ndarray:
    """Shares of byte groups and of words that repeat the word before, with their square roots, which tell small shares apart."""
    encoded = (text or "").encode()
    groups = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256) @ _GROUP_OF / (len(encoded) + _PADDING)
    words = encoded.split()
    shares = np.append(groups, sum(map(eq, words, words[1:])) / (len(words) + _PADDING / 6))
    return np.concatenate((shares, np.sqrt(shares)))


class PairwiseRanking:
    """A linear score by which preferred texts come before others (Bradley and Terry's model), and its threshold."""

    def __init__(self, weights: np.ndarray, threshold: float):
        self.weights, self.threshold = weights, threshold

    def score(self, text: str | None) -> float:
        """From 0 to 1, and :data:`GOOD` at the threshold."""
        return 1 / (1 + (1 / GOOD - 1) * exp(-min(500.0, max(-500.0, float(features(text) @ self.weights) - self.threshold))))


def _pairs(texts: DataFrame, counts: dict[int, int], block: int, least: int = 50_000, seed: int = 7) -> DataFrame:
    """Differences between the features of good and poor texts, as rows of bytes with many pairs each.

    ``texts`` has the columns ``id, label, features``. They are dealt into blocks
    of about ``block`` texts of the commoner kind, and the rarer kind is repeated
    until each block has as many. Every text is in a pair; few texts are in
    several, so that there are ``least`` pairs.
    """
    most = max(counts.values())
    blocks = -(-most // block)
    copies = {kind: min(blocks, -(-most // n)) for kind, n in counts.items()}

    def subtract(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        sides = [np.array(rows["features"][rows["label"] == kind].tolist()) for kind in (1, 0)]
        if not all(map(len, sides)):
            return pd.DataFrame({"pairs": []})
        choose = np.random.default_rng(seed)
        n = max(-(-least // blocks), *map(len, sides))
        order = [np.resize(choose.permutation(len(side)), n) for side in sides]
        choose.shuffle(order[1])
        return pd.DataFrame({"pairs": [(sides[0][order[0]] - sides[1][order[1]]).tobytes()]})

    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    dealt = texts.withColumn("copy", copy).withColumn("block", F.pmod(F.pmod(F.xxhash64("id"), F.lit(blocks)) + F.col("copy"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(subtract, "pairs binary")


def _fit(pairs: DataFrame, size: int, penalty: float = 1e-4, steps: int = 25) -> np.ndarray:
    """The weights by which the first text of each pair most likely comes before the second.

    That probability is the logistic function of the difference of two scores.
    Each of Newton's steps adds up slope and curvature over all pairs.
    """
    weights = np.zeros(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for block in batch.column(0):
                differences = np.frombuffer(block.as_buffer(), float).reshape(-1, size)
                wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
                total[:size, :size] += (differences * (wrong * (1 - wrong))[:, None]).T @ differences
                total[size, :size] += differences.T @ wrong
                total[size, size] += len(differences)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["total"])

    for _ in range(steps):
        total = sum(np.array(row.total) for row in pairs.mapInArrow(add_up, "total array<double>").collect()).reshape(size + 1, size + 1)
        total /= total[size, size]
        step = np.linalg.solve(total[:size, :size] + penalty * np.eye(size), total[size, :size] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() <= 1e-9 * np.abs(weights).max():
            break
    return weights


def _between(scores: DataFrame, rank: int, n: int) -> float:
    """The middle between the values of ``score`` at a rank, from 1, and the next one, out of ``n``.

    Approximate percentiles enclose the two, and only what lies between those is counted value by value.
    """
    around = [max(0.0, rank / n - 1e-4), min(1.0, (rank + 1) / n + 1e-4)]
    low, high = scores.agg(F.percentile_approx("score", around, 100_000)).first()[0]
    below = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").collect()
    ends = below + np.cumsum([row["count"] for row in near])
    return float(np.mean([near[int(np.searchsorted(ends, at))].score for at in (rank, rank + 1)]))


def learn_quality(docs: DataFrame, labels: DataFrame, block: int = 10_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PairwiseRanking | None:
    """The ranking of texts labelled 1 above texts labelled 0, fitted on all of them.

    A task compares about ``block`` texts of each kind at once, and only sums
    reach the driver. The threshold leaves the share of texts labelled 0 below
    it. Ids with both labels, nulls and labels without a document are left
    out. Without texts of both kinds there is nothing to learn: None.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("other")).where("label = other and label in (0, 1)")
    made = per_row(docs.select(F.col(id_col).alias("id"), F.col(text_col)), lambda: lambda text: (features(text).tolist(),), "features array<double>")
    texts = written(made.join(known, "id").select("id", F.col("label").cast("int").alias("label"), "features"), "quality-features")
    counts = dict(texts.groupBy("label").count().collect())
    if len(counts) < 2:
        return None
    weights = _fit(written(_pairs(texts, counts, block), "quality-pairs"), len(features(None)))
    scores = per_row(texts.select("label", "features"), lambda: lambda values: (float(np.dot(values, weights)),), "score double")
    return PairwiseRanking(weights, _between(scores, counts[0], sum(counts.values())))


def score_quality(docs: DataFrame, ranking: PairwiseRanking | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1 and ``predicted``, 1 from :data:`GOOD` on.

    A null text is scored as an empty one. Without a ranking every score is 1.
    Repeated rows stay repeated; other columns are ignored.
    """

    def score(text):
        value = ranking.score(text) if ranking else 1.0
        return value, int(value >= GOOD)

    return per_row(docs.select(F.col(id_col), F.col(text_col)), lambda: score, "score double, predicted int")


def keep_good(docs: DataFrame, ranking: PairwiseRanking | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least :data:`GOOD`, unchanged; all of them without a ranking."""
    return docs if ranking is None else rewrite(docs, text_col, lambda: lambda text: [text] if ranking.score(text) >= GOOD else [])

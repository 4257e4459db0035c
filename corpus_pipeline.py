"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. Its result is written and read again, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.llm.common import written
from tidecast.llm.decontaminate import remove_contamination
from tidecast.llm.packing import pack_documents
from tidecast.llm.quality import keep_good, learn_quality
from tidecast.llm.queries import held_out, tokenizer_file
from tidecast.llm.secrets import redact_secrets
from tidecast.llm.simhash import keep_one_of_each
from tidecast.sources.io import table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return keep_good(docs, learn_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return remove_contamination(docs, table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a placeholder for each secret."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of 1,024 tokens.

    The encoder is a small one, since the earlier stages leave less memory in the same executors.
    """
    return pack_documents(docs, tokenizer_file(), capacity=1024, encoder_size=(250_000, 2_000_000))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

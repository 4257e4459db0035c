"""Ready-made queries over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.alignment import align_tokenizers
from tidecast.llm.decontaminate import find_contamination
from tidecast.llm.embeddings import similar_vectors
from tidecast.llm.html_text import extract_text
from tidecast.llm.packing import pack_documents
from tidecast.llm.quality import learn_quality, score_quality
from tidecast.llm.secrets import find_secrets
from tidecast.llm.simhash import near_duplicates
from tidecast.llm.suffixes import remove_repeats
from tidecast.llm.text_rules import judge_texts, learn_languages
from tidecast.llm.url_filter import url_verdicts
from tidecast.llm.wavelet import token_file_round_trip
from tidecast.llm.whitening import whiten_vectors
from tidecast.sources.io import table

#: Rules by host and path: subdomains of com are allowed but for English pages
#: of example.com, save on its www host; Spanish and French pages of net are blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL by :data:`URL_RULES`, with the rule that decided."""
    return url_verdicts(table(spark, tables_dir, "pages"), URL_RULES)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of secret in every document, a digest of the known forms, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base, spans = (F.concat_ws(",", F.expr(f"transform({of}, s -> concat_ws(':', s.kind, s.start, s.end))")) for of in ("filter(spans, s -> s.kind <> 'entropy')", "spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and from how many items."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = remove_repeats(table(spark, tables_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's near duplicates, counted, and the smallest vector that links reach."""
    return similar_vectors(table(spark, tables_dir, "embeddings"), similarity=0.9)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its URL."""
    pages = table(spark, tables_dir, "pages")
    found = extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from all texts."""
    return token_file_round_trip(table(spark, tables_dir, "documents"), tokenizer_file())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), capacity=1024)


def held_out(doc_id: str) -> F.Column:
    """Whether an id belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = score_quality(docs, learn_quality(docs, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and the smallest document that near-duplicate links reach."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), shingle=3, distance=2, seed=42)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether it reads like a text of some language."""
    docs = table(spark, tables_dir, "documents")
    return judge_texts(docs, learn_languages(docs))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary in the folder TOKENIZER_DIR go together in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(table(spark, tables_dir, "documents"), tokenizer_file(), pieces)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all different ones."""
    return whiten_vectors(table(spark, tables_dir, "embeddings"), most=16)

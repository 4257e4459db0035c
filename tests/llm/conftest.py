"""Small document tables with odd rows, for the text operators."""

from __future__ import annotations

import os
import random

import pytest

#: Columns that operators might use as names of their own.
CLASHING = ["id", "part", "spans", "items", "score", "fingerprint", "component_id", "n_words", "kept", "bucket", "host", "rule"]


@pytest.fixture(scope="session")
def prose() -> list[str]:
    """Texts of made-up words: some share passages, some are copies, some are odd."""
    choose = random.Random(3)
    words = ["".join(choose.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(choose.randint(2, 9))) for _ in range(3000)]
    passage = " ".join(choose.choices(words, k=60))
    texts = [" ".join(choose.choices(words, k=choose.randint(20, 200))) for _ in range(60)]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(0, 20, 2)] + texts[:5] * 3
    return [*texts, "", " ", "\n\n", "é" * 70, "x" * 500, "x" * 700, " ".join(words * 8), "ab " * 300]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A ``documents`` table with texts by ascending id, a null text, null ids, a repeated row and clashing columns."""

    def make(texts):
        rows = [(i * 3, text) for i, text in enumerate(texts)] + [(1, None), (None, texts[0] if texts else ""), (4, "again and again"), (4, "again and again")]
        frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
        return frame.selectExpr("*", *(f"'other' as {name}" for name in CLASHING))

    return make


@pytest.fixture(scope="session")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

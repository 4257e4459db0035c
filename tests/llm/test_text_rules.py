"""Quality rules against plain definitions, and texts unlike their language."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidecast.llm.text_rules import character_counts, divergence, judge_texts, learn_languages


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_counts_follow_their_definitions(make_docs, prose):
    choose = random.Random(5)
    texts = [*prose, "a\nb \na\n\n \n b \na", "é ü \x85 日本 🙂|", "# | <p> * $5 & 3%"]
    texts += [" ".join(choose.choices(["x", "y", "Y"], k=n)) for n in (4, 5, 9, 12, 40)]
    texts += [" ".join([*map(str, range(n)), *"abcde", *map(str, range(n, 2 * n)), *"abcde"]) for n in (19, 20, 21)]
    docs = make_docs(texts).withColumnRenamed("bucket", "lang")
    found = judge_texts(docs, learn_languages(docs)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted((repr(r.doc_id), *(r[name] for name in names)) for r in found) == sorted((repr(r.doc_id), *_counts(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in found)


def test_texts_unlike_every_language_are_rejected(spark):
    choose = random.Random(7)
    common = {"en": "the of and to in a is that it was".split(), "de": "der die und in den von zu das mit sich".split()}

    def text(words, n=300):
        return " ".join(choose.choice(words) if choose.random() < 0.5 else "".join(choose.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(n)) + "."

    rows = [(i, lang, text(words)) for i in range(100) for lang, words in common.items()]
    rows += [(900, None, text(common["de"])), (901, "en", text(common["de"])), (902, "en", text(common["en"], 30))]
    rows += [(903, "en", text(common["en"], 200) + " " + text(common["de"], 200))]  # a text in two languages
    strange = [(950, "en", text(["the### %%%", "&&& $$$ of"])), (951, "en", text(["ab", "cd", "ef"])), (952, "xx", " ".join(str(choose.random()) for _ in range(300)))]
    docs = spark.createDataFrame([*rows, *strange], "doc_id int, lang string, text string")
    found = {r.doc_id: r for r in judge_texts(docs, learn_languages(docs, languages=2)).collect()}
    assert [found[i].language for i in (900, 901, 902)] == ["de", "de", "en"]
    assert all(found[row[0]].kept for row in rows) and not any(found[row[0]].kept for row in strange)


def test_without_languages_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, None, "# " * 3 + " ".join(map(str, range(300)))), (2, None, None)], "doc_id int, lang string, text string")
    found = {r.doc_id: (r.kept, r.language) for r in judge_texts(docs, learn_languages(docs)).collect()}
    assert found == {1: (True, None), 2: (False, None)}
    assert judge_texts(docs.where("false"), learn_languages(docs.where("false"))).count() == 0


def test_a_text_of_megabytes_is_judged_whole(spark):
    text = " ".join(map(str, range(400_000))) + " a b c d e" * 2
    docs = spark.createDataFrame([(1, "en", text)], "doc_id int, lang string, text string")
    (row,) = judge_texts(docs, learn_languages(docs)).collect()
    assert (row.n_words, row.n_repeat_words, row.kept) == (400_010, 10, True)


def test_divergence_is_zero_for_equal_and_one_for_disjoint_histograms():
    references = np.array([[0.5, 0.5, 0], [0, 0, 1.0]])
    assert divergence(np.array([2, 2, 0]), references).tolist() == pytest.approx([0, 1])
    assert character_counts("aZ é日🙂\n.".encode()).sum() == 8

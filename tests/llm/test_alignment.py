"""Token alignment against both tokenizers run over whole texts."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecast.llm.alignment import align_tokenizers, group_links, shared_ends

ODD = [" ", "  ", " lead", "trail ", "a  b   c", "x\n y\n\n  z\t", "tab\tand nbsp x", "数字 123 ½ x² 日本語のテキスト", "🙂🙂 ok, don't!!!", "<|endoftext|> <s> x <0x41>", "a▁b c", "\x00 null", "ﬁ é", "\x1c \x1f x", "if (x) {\r\n  y();\r\n}"]


def _groups(a, b, text):
    """Groups of a whole text, each token put before the next end that both tokenizers share."""
    if not text:
        return None
    ours = a.encode(" " + text, add_special_tokens=False)
    theirs = b.encode(text)
    whole = f" {text}".encode()
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in theirs for p in [b.id_to_piece(i)]]
    if b"".join(pieces) != whole:
        return None
    a_ends, b_ends = list(accumulate(map(len, ours.tokens))), list(accumulate(map(len, pieces)))  # A's tokens have a letter for each byte
    groups: dict[int, tuple[list, list]] = {}
    cuts = sorted(set(a_ends) & set(b_ends))
    for side, ids, ends in ((0, ours.ids, a_ends), (1, theirs, b_ends)):
        for number, end in zip(ids, ends, strict=True):
            groups.setdefault(bisect_left(cuts, end), ([], []))[side].append(number)
    return [groups[i] for i in sorted(groups)]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [1_000_000, 40, 0])
def test_links_are_those_of_whole_texts(make_docs, prose, vocabularies, frequent):
    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    docs = make_docs([text for text in prose if len(text) < 900] + ODD)
    rows = [(row.doc_id, _groups(a, b, row.text)) for row in docs.collect()]
    documents = Counter(pair for _, groups in rows for pair in {pair for group in groups or [] for pair in product(*group)})
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    expected = []
    for doc, groups in rows:
        links = [pair for group in groups or [] for pair in product(*group)]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups or [])
        numbers = [sum(len(group[side]) for group in groups or []) for side in (0, 1)]
        expected.append((doc, *numbers, len(groups or []), len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), sha256(text.encode()).hexdigest() if groups else ""))
    found = [tuple(row) for row in align_tokenizers(docs, *vocabularies, frequent=frequent).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(row[1] > 0 for row in found) > 60


def test_groups_end_where_both_tokenizers_end_a_token():
    assert [part.tolist() for part in shared_ends(np.array([2, 2, 1]), np.array([1, 3, 1]))] == [[4, 5], [2, 3], [2, 3]]
    assert [len(part) for part in shared_ends(np.zeros(0), np.zeros(0))] == [0, 0, 0]


@pytest.mark.parametrize("sizes", [([2, 1, 3], [1, 4, 3]), ([1, 100, 2], [1, 90, 1])])
def test_links_of_a_group_are_all_its_pairs(sizes):
    n_a, n_b = map(np.array, sizes)
    a, b = np.arange(n_a.sum()) % 7, np.arange(n_b.sum()) % 5
    expected, i, j = Counter(), 0, 0
    for g, (x, y) in enumerate(zip(*sizes, strict=True)):
        expected.update((g, int(p) << 32 | int(q)) for p in a[i : i + x] for q in b[j : j + y])
        i, j = i + x, j + y
    found = Counter()
    for group, pair, times in zip(*(part.tolist() for part in group_links(a, b, n_a, n_b)), strict=True):
        found[group, pair] += times
    assert found == expected


def test_a_text_of_megabytes_without_spaces_is_aligned(spark, vocabularies):
    docs = spark.createDataFrame([(1, "ab" * 1_500_000), (2, "ab " * 500_000)], "doc_id bigint, text string")
    found = {row.doc_id: row for row in align_tokenizers(docs, *vocabularies).collect()}
    assert found[1].n_links > 0 and found[2].n_groups >= 500_000


def test_no_documents_have_no_alignment(make_docs, vocabularies):
    assert align_tokenizers(make_docs([]).where("false"), *vocabularies).count() == 0

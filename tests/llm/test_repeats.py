"""Repeated strings, near-duplicate fingerprints and vectors against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from tidecast.llm import simhash
from tidecast.llm.embeddings import QuantisedCodes, similar_vectors, table_layout
from tidecast.llm.simhash import fingerprint, keep_one_of_each, near_duplicates
from tidecast.llm.suffixes import remove_repeats


def _without_repeats(rows: list[tuple[int, bytes]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for doc, text in sorted(rows):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at : at + length], doc)
    out = []
    for doc, text in rows:
        covered = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < doc:
                covered[at : at + length] = True
        spans = int((np.diff(covered.astype(int)) == -1).sum())
        out.append((doc, bytes(b for b, gone in zip(text, covered, strict=False) if not gone), len(text), int(covered.sum()), spans))
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"part_bytes": 4000}, {"part_bytes": 4000, "frequent": 1}])
def test_repeated_strings_are_those_that_a_full_comparison_finds(make_docs, prose, options):
    docs = make_docs(prose)
    found = remove_repeats(docs, 50, **options).collect()
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    expected = _without_repeats([row for row in rows if row[0] is not None], 50)
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == expected
    assert [(bytes(r.kept), r.n_removed) for r in found if r.doc_id is None] == [(rows[0][1] if rows[0][0] is None else prose[0].encode(), 0)]


def test_no_documents_have_no_repeats(make_docs):
    assert remove_repeats(make_docs([]).where("false")).count() == 0


def _groups(links: dict[int, set[int]]) -> dict[int, int]:
    least = {node: node for node in links}
    changed = True
    while changed:
        changed = False
        for node, others in links.items():
            low = min(least[other] for other in [node, *others])
            changed |= low < least[node]
            least[node] = low
    return least


def test_fingerprints_follow_their_definition():
    words = "one two three four two three four".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 5)
    assert fingerprint("One two\tTHREE four\n two three four ") == expected
    assert fingerprint("one two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_documents_link_by_the_bits_of_their_fingerprints(make_docs, prose):
    docs = make_docs([*prose, *(" ".join(["alpha beta gamma delta"] * n) for n in range(1, 40))])
    prints = {r.doc_id: fingerprint(r.text) for r in docs.where("doc_id is not null").collect()}
    links = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2} for a in prints}
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == _groups(links)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(_groups(links).values()))


def test_variants_of_fingerprints_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash, "connected_components", lambda pairs: pairs.withColumnRenamed("a", "node"))
    pairs = simhash.fingerprint_components(spark.createDataFrame([(1,), (3,), (7,), (96,)], "fingerprint bigint"))
    assert {(r.fingerprint, r.b) for r in pairs.collect()} >= {(3, 1), (7, 3)}
    assert "Broadcast" not in pairs._jdf.queryExecution().toString()


def test_vectors_link_by_cosine(spark):
    choose = random.Random(5)
    centres = [[choose.gauss(0, 1) for _ in range(32)] for _ in range(30)]
    rows = [(i, [x + choose.gauss(0, 0.1) for x in centres[i % 30]]) for i in range(400)]
    rows += [(400, None), (401, [0.0] * 32), (402, [math.nan] * 32), (403, [None] * 32), (404, rows[0][1]), (None, rows[0][1]), (404, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "'x' as part", "'x' as code", "'x' as a")
    found = {r.vec_id: r for r in similar_vectors(vectors).collect() if r.vec_id is not None}
    real = {i: np.array(v) / np.linalg.norm(v) for i, v in [*rows[:400], rows[404]]}
    links = {a: {b for b in real if b != a and real[a] @ real[b] >= 0.9} for a in real}
    assert sum(found[i].n_links for i in real) >= 0.98 * sum(map(len, links.values()))
    assert all(found[i].n_links <= len(links[i]) for i in real)
    groups = _groups(links)
    assert all(found[i].component_id == groups[i] for i in real)
    assert all(found[i].n_links == 0 and found[i].kept for i in (400, 401, 402, 403))


@pytest.mark.parametrize("shift", [0.0, 1.0])
def test_pairs_at_the_threshold_meet_among_a_million_vectors(shift):
    choose = np.random.default_rng(1)
    vectors, aside = choose.normal(shift, 1, (4000, 64)), choose.normal(0, 1, (4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    partners = 0.9 * vectors + math.sqrt(0.19) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    bits, tables = table_layout(vectors, 1_000_000, 0.9, 16)
    codes = QuantisedCodes(vectors, bits * tables)
    assert (codes.keys(vectors, tables) == codes.keys(partners, tables)).any(1).mean() >= 0.98


def test_vectors_of_each_length_link_among_themselves(spark):
    choose = np.random.default_rng(9)
    rows = []
    for size, pairs in ((32, 40), (48, 15), (1500, 3)):
        for vector in choose.normal(0, 1, (pairs, size)):
            rows += [(len(rows), vector.tolist()), (len(rows) + 1, (vector + choose.normal(0, 0.05, size)).tolist())]
    rows.append((len(rows), [1.0] * 2000))
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert found == {i: (1, i - i % 2) for i in range(len(rows) - 1)} | {len(rows) - 1: (0, len(rows) - 1)}

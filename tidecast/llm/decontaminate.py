"""Benchmark passages in training text, found with a suffix automaton of the benchmark's words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import per_row, rewrite, written

#: Bytes of benchmark text that one automaton takes; a larger benchmark is matched in several passes.
MAX_AUTOMATON_BYTES = 2_000_000

#: Bytes of words in lower case; every other byte becomes a space. Bytes from 128 belong to letters outside ASCII.
_WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128 else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, as UTF-8; none for a null text."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All word sequences that occur inside one of many items, with the items of each window.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter one. No sequence spans two items.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state of their windows; those of short items also have their length.
        self.items: dict[int, set[str | None]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state, size = 0, 0
            for word in words:
                state, size = self.next[state][word], size + 1
                while self.length[self.link[state]] >= min(size, window):
                    state = self.link[state]
                size = min(size, window)
                if size == window:
                    self.items.setdefault(state, set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, []).append((size, item))

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``before``, cloned if it also holds longer sequences."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        clone = self._state(dict(self.next[state]), self.link[state], self.length[before] + 1)
        self.link[state] = clone
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal ranges of ``words`` that windows cover, and the items of these windows."""
        following, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        known = following[0]
        state = size = 0  # the longest sequence of an item that ends at the present word
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()

        def cover(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for i, word in enumerate(words, 1):
            if word not in known:
                state = size = 0
                continue
            while word not in following[state]:
                state = link[state]
                size = length[state]
            state, size = following[state][word], size + 1
            if size >= window:
                cover(i - size, i)
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                items |= self.items[at]
            if short:
                at = state
                while at > 0:
                    for n, item in short.get(at, ()):
                        if n <= size:
                            cover(i - n, i)
                            items.add(item)
                    at = link[at]
        return spans, items


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The items, in blocks whose automaton fits a task; each is read when its turn comes."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    n = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MAX_AUTOMATON_BYTES
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)]


def _matcher(block: DataFrame, window: int) -> Callable[[], SuffixAutomaton]:
    items = [tuple(row) for row in block.collect()]
    return lambda: SuffixAutomaton(((item, words_of(text)) for item, text in items), window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` holds the maximal ranges of words, as ``start, end``, that windows
    of the benchmark cover, and ``items`` the ids, sorted as strings, of the
    items with such windows. A null or empty text has no words. An item whose id
    is null still covers words but isn't listed. Repeated rows stay repeated;
    other columns are ignored.

    A benchmark larger than :data:`MAX_AUTOMATON_BYTES` is matched block by
    block, and each block's findings are written before the next.
    """
    found = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.expr("array()").cast("array<struct<start: int, end: int>>").alias("spans"), F.expr("array()").cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, item_col, item_text_col)
    for i, block in enumerate(blocks):
        automaton = _matcher(block, window)
        last = i == len(blocks) - 1

        def prepare(automaton=automaton, last=last):
            match = automaton().matches

            def scan(text, spans, items):
                words = words_of(text)
                covered, named = match(words)
                if spans:
                    covered = merged([*((s["start"], s["end"]) for s in spans), *covered])
                out = len(words), [{"start": a, "end": b} for a, b in covered], sorted({*items, *named} - {None})
                return out if last else (*out, text)

            return scan

        found = per_row(found.select(id_col, "text", "spans", "items"), prepare, "n_words bigint, spans array<struct<start: int, end: int>>, items array<string>" + ("" if last else ", text string"))
        if not last:
            found = written(found, "contamination")
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges joined where they meet or overlap, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and out[-1][1] >= a:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages.

    Passages that windows cover are cut out of a text; a document with more
    than ``max_coverage`` of its words in such passages is removed. All other
    documents, those with null texts included, stay as they are.

    A cut can bring words together that make another window, so texts are
    matched again until nothing is found. Of a benchmark larger than
    :data:`MAX_AUTOMATON_BYTES` the passages of all blocks are collected on the
    same text before it is judged and cut.
    """
    blocks = _blocks(benchmark, item_col, item_text_col)
    if len(blocks) == 1:
        automaton = _matcher(blocks[0], window)

        def prepare():
            match = automaton().matches

            def clean(text):
                spans, _ = match(words := words_of(text))
                if _covers(spans, words, max_coverage):
                    return []
                while spans:
                    text = _without(text, spans)
                    spans, _ = match(words_of(text))
                return [text]

            return clean

        return rewrite(docs, text_col, prepare)

    # Rows wait in ``state`` with their passages so far; those without any are done.
    quoted = {name: f"`{name.replace('`', '``')}`" for name in docs.columns}
    row = F.struct(*(F.lit(None).cast("string").alias(name) if name == text_col else F.col(quoted[name]) for name in docs.columns))
    waiting = docs.select(row.alias("row"), F.struct(F.col(text_col).alias("text"), F.expr(_NO_SPANS).alias("spans")).alias("state"))
    done, first = [], True
    while first or not waiting.isEmpty():
        for block in blocks:
            waiting = written(rewrite(waiting, "state", _collector(block, window)), "contamination")
        done.append(waiting.where("size(state.spans) = 0"))
        waiting = written(rewrite(waiting.where("size(state.spans) > 0"), "state", _cutter(max_coverage if first else None)), "cut")
        first = False
    kept = reduce(DataFrame.union, done)
    return kept.select(*(F.col("state.text" if name == text_col else f"row.{quoted[name]}").alias(name) for name in docs.columns))


_NO_SPANS = "cast(array() as array<struct<start: int, end: int>>)"


def _covers(spans: list[tuple[int, int]], words: list[bytes], share: float) -> bool:
    """Whether more than ``share`` of the words lie in ``spans``."""
    return sum(b - a for a, b in spans) > share * len(words)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans``."""
    at = [m.span() for m in _WORD.finditer(text)]
    ends = [0, *(x for a, b in spans for x in (at[a][0], at[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))


def _collector(block: DataFrame, window: int) -> Callable[[], Callable[[dict], list]]:
    """Adds the passages of one block to those that a text has."""
    automaton = _matcher(block, window)

    def prepare():
        match = automaton().matches

        def collect(state):
            spans = merged([*((s["start"], s["end"]) for s in state["spans"]), *match(words_of(state["text"]))[0]])
            return [{"text": state["text"], "spans": [{"start": a, "end": b} for a, b in spans]}]

        return collect

    return prepare


def _cutter(max_coverage: float | None) -> Callable[[], Callable[[dict], list]]:
    """Cuts the collected passages, or removes a text that they cover too much of."""

    def cut(state):
        text, spans = state["text"], [(s["start"], s["end"]) for s in state["spans"]]
        if max_coverage is not None and _covers(spans, words_of(text), max_coverage):
            return []
        return [{"text": _without(text, spans), "spans": []}]

    return lambda: cut

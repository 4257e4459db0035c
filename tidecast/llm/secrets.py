"""Credentials in text: known forms, and high-entropy strings found by sliding windows."""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import per_row, rewrite

#: Kinds of spans, in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Length from which an unbroken string is judged by its entropy.
SHORTEST = 20

#: Character classes of the entropy search: characters, window length, least bits per character in a window.
#: A string shorter than the window is judged whole, by the same share of the most bits that its length allows.
ENTROPY_CLASSES = (
    ("0123456789abcdefABCDEF", 20, 3.0),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 24, 3.9),
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % SHORTEST)

#: Candidates that are no secrets although they look random: UUIDs, words joined by - _ or /, strings of digits,
#: and, below the window's length, words joined by capitals.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[/_-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})([/_-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[/_-]*",
    r"[0-9]+",
    r"(?!.{24})[a-z]*([/_-]?[A-Z]{1,4}[a-z]{2,}|[/_-][a-z]{2,})+[0-9]{0,4}",
)


def entropy_spans(text: str, width: int, least: float) -> list[tuple[int, int]]:
    """Maximal ranges covered by windows of ``width`` characters with at least ``least`` bits per character.

    A step of the window changes two counts, so the sum of ``c * log2(c)`` over
    the counts, which gives the entropy, is updated in constant time.
    """
    if len(text) < width:
        return []
    terms = [0.0, *(c * log2(c) for c in range(1, width + 1))]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, char in enumerate(text, 1):
        c = counts.get(char, 0)
        total += terms[c + 1] - terms[c]
        counts[char] = c + 1
        if end > width:
            c = counts[text[end - width - 1]]
            total += terms[c - 1] - terms[c]
            counts[text[end - width - 1]] = c - 1
        if end >= width and log2(width) - total / width >= least - 1e-9:
            if found and found[-1][1] >= end - width:
                found[-1] = (found[-1][0], end)
            else:
                found.append((end - width, end))
    return found


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; ``kind`` indexes :data:`KINDS`."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for candidate in _CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        ranges = set()
        for characters, width, least in ENTROPY_CLASSES:
            for run in re.finditer(f"[{characters}]{{{SHORTEST},}}", candidate[0]):
                window = min(width, len(run[0]))
                limit = least * log2(window) / log2(width)
                ranges.update((candidate.start() + run.start() + a, candidate.start() + run.start() + b) for a, b in entropy_spans(run[0], window, limit))
        found += [(a, 3, b) for a, b in ranges]
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``start, end, kind`` in code points.

    ``assign``, ``access`` and ``hex`` spans match a known form. ``entropy``
    spans are ranges of long unbroken strings whose characters look random;
    strings that match one of the patterns in ``allowed`` whole are left out.
    A null text counts as empty and has no spans. Repeated rows stay repeated;
    other columns are ignored.
    """
    allow = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    def scan(text):
        return ([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in secret_spans(text, allow)],)

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return per_row(rows, lambda: scan, "spans array<struct<start: int, end: int, kind: string>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", placeholder: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with each secret, or run of overlapping secrets, replaced by ``placeholder``.

    Texts without secrets, nulls included, and all other columns stay as they are.
    """
    allow = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    def redacted(text):
        parts, end = [], 0
        for a, _, b in secret_spans(text or "", allow):
            if a >= end:
                parts += [text[end:a], placeholder]
            end = max(end, b)
        return ["".join([*parts, text[end:]]) if parts else text]

    return rewrite(docs, text_col, lambda: redacted)

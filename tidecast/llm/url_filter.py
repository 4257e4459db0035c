"""Allow and block lists for URLs, held as a trie of host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import per_row

#: Most rules that one broadcast trie takes.
MAX_RULES = 1_000_000

_UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")


def url_parts(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    found = _HOST_AND_PATH.search(url) if isinstance(url, str) else None
    return (found[1].translate(_UPPER_TO_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Rules by host labels from the top-level domain down, then by path segments.

    A rule is ``(host, path, verdict)``; its path begins and ends with ``/``. It
    fits its host and every subdomain when the URL's path starts with its path.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            if not (path.startswith("/") and path.endswith("/")):
                raise ValueError(f"the path of rule {host}{path} must begin and end with /")
            node = self.root
            for label in reversed(host.translate(_UPPER_TO_LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(("paths",), {})
            for segment in path.split("/")[1:-1]:
                node = node.setdefault(segment, {})
            rule = (f"{host}{path}", verdict)
            node[("rule",)] = max(node.get(("rule",), rule), rule, key=lambda r: r[1] == "block")

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            inner = node.get(("paths",)) if len(segments) > 1 and not segments[0] else None
            for segment in [*segments[1:-1], None]:
                if inner is None:
                    break
                rule = inner.get(("rule",))
                if rule and (best is None or len(rule[0]) >= len(best[0])):
                    best = rule
                inner = inner.get(segment)
        return best


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides, and ``verdict``.

    The longest fitting rule decides; of two equal ones ``block`` wins. Without
    a rule ``rule`` is null and ``verdict`` is ``default``. A null URL, or one
    without ``://``, has an empty host and path and so fits no rule. Repeated
    rows stay repeated; other columns are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that are sent to every task; filter in several calls")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(url):
        host, path = url_parts(url)
        return host, path, *(trie.value.longest(host, path) or (None, default))

    rows = pages.select(F.col(id_col), F.col(url_col).cast("string"))
    return per_row(rows, lambda: judge, "host string, path string, rule string, verdict string")

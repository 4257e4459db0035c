"""Tokens of two tokenizers aligned by the byte offsets where both end."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidecast.llm.common import written

#: Words whose alignment a Python worker remembers before it starts anew.
REMEMBERED = 300_000

#: Id pairs that are sent to every task, those in the most documents. Counts of rarer ones are joined by a shuffle.
FREQUENT = 500_000

#: Bytes of text that are aligned at once, or one longer text.
_AT_ONCE = 2_000_000

_SPACE_BEFORE_SPACE = re.compile(r"\A | (?:\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

#: New words that are aligned in one go.
_BLOCK = 4096


def shared_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two token lists over the same bytes both end a token: the byte offsets, and the number of tokens of each up to there.

    Each list becomes a dictionary from cumulative end to index. The ends in
    both, in order, cut the lists into groups.
    """
    a_index = {end: i for i, end in enumerate(np.cumsum(a_sizes).tolist(), 1)}
    b_index = {end: i for i, end in enumerate(np.cumsum(b_sizes).tolist(), 1)}
    ends = sorted(a_index.keys() & b_index.keys())
    return tuple(np.array(part, np.int64) for part in (ends, [a_index[end] for end in ends], [b_index[end] for end in ends]))


def group_links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links between the tokens of each group, as group, id pair and number of such links.

    The groups follow one another in ``a`` and ``b``, with ``n_a`` and ``n_b``
    tokens. In large groups ids are counted before they are paired.
    """
    n = n_a * n_b
    large = np.flatnonzero(n > 4096)
    n[large] = 0
    group = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    i = np.repeat(np.cumsum(n_a) - n_a, n) + at // n_b[group]
    j = np.repeat(np.cumsum(n_b) - n_b, n) + at % n_b[group]
    found = [(group, a[i] << 32 | b[j], np.ones(len(group), np.int64))]
    for g in large:
        (x, times), (y, more) = (np.unique(ids[end - size : end], return_counts=True) for ids, end, size in ((a, n_a[: g + 1].sum(), n_a[g]), (b, n_b[: g + 1].sum(), n_b[g])))
        found.append((np.full(len(x) * len(y), g), (x[:, None] << 32 | y).ravel(), (times[:, None] * more).ravel()))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level tokenizer: bytes that can't be printed have letters behind the first 256."""
    letters = sorted(ByteLevel.alphabet())
    byte_of = {letter: ord(letter) for letter in letters if ord(letter) < 256}
    byte_of |= zip((letter for letter in letters if letter not in byte_of), sorted(set(range(256)).difference(byte_of.values())), strict=True)
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[letter] for letter in token) if all(letter in byte_of for letter in token) else token.encode()
    return tokens


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece of a vocabulary with byte fallback and ``U+2581`` for a space."""
    names = (pieces.id_to_piece(number) for number in range(pieces.get_piece_size()))
    return [bytes.fromhex(_BYTE_PIECE.fullmatch(name)[1]) if pieces.is_byte(number) else name.replace("▁", " ").encode() for number, name in enumerate(names)]


class WordAligner:
    """Aligns texts word by word, each different word once.

    Both tokenizers begin a token at a single space between visible
    characters, so both end one before it: no group crosses it, and a text's
    groups are those of its words in a row.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens)), np.int64) for tokens in (self.a_bytes, self.b_bytes))
        if any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(len(self.b_bytes))):
            raise ValueError("a piece of this vocabulary crosses the space between two words")
        self._forget()

    def _forget(self) -> None:
        """Start with one entry, for texts without tokens."""
        self.place: dict[str, int] = {}
        self.groups = [""]
        #: For each entry: A tokens, B tokens, groups, links, different links.
        self.numbers = np.zeros((1, 5), np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        return _BETWEEN_WORDS.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")

    def _learn(self, words: list[str]) -> list[tuple]:
        """Align new words in a row, as one text; return their entries' numbers, groups, id pairs and times.

        A word that a tokenizer changes gets the first entry.
        """
        text = " ".join(words)
        whole = f" {text}".encode()
        a = np.array(self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text, num_threads=1), np.int64)
        if any(b"".join(map(tokens.__getitem__, ids.tolist())) != whole for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) == 1:
                self.place[words[0]] = 0
                return []
            half = len(words) // 2
            return self._learn(words[:half]) + self._learn(words[half:])
        ends, a_ends, b_ends = shared_ends(self.a_sizes[a], self.b_sizes[b])
        n_a, n_b = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        last = np.searchsorted(ends, word_ends, "right")
        group, pairs, times = group_links(a, b, n_a, n_b)
        word = np.searchsorted(last, group, "right")
        order = np.argsort(word, kind="stable")
        sums = np.stack([a_ends, b_ends, np.arange(1, len(ends) + 1), np.cumsum(n_a * n_b)])[:, last - 1]
        numbers = np.concatenate((np.diff(sums, prepend=0), np.bincount(word, minlength=len(words))[None]))
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        parts, i, j = [], 0, 0
        for x, y in zip(a_ends.tolist(), b_ends.tolist(), strict=True):
            parts.append(f"{a_text[i]}|{b_text[j]}" if x - i == y - j == 1 else f"{','.join(a_text[i:x])}|{','.join(b_text[j:y])}")
            i, j = x, y
        bounds = [0, *last.tolist()]
        groups = [";".join(parts[x:y]) for x, y in zip(bounds, bounds[1:], strict=False)]
        self.place.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += groups
        return [(numbers.T, pairs[order], times[order])]

    def _look_up(self, different: list[str]) -> np.ndarray:
        """The entry of each word, after new ones were learnt."""
        if len(self.place) > REMEMBERED:
            self._forget()
        new = [word for word in different if word not in self.place]
        ends_in_space = [word for word in new if word[-1].isspace()]  # another word behind it would change its tokens
        new = [word for word in new if not word[-1].isspace()]
        learnt = [entry for at in range(0, len(new), _BLOCK) for entry in self._learn(new[at : at + _BLOCK])]
        learnt += [entry for word in ends_in_space for entry in self._learn([word])]
        self.numbers, self.pairs, self.times = (np.concatenate(parts) for parts in zip((self.numbers, self.pairs, self.times), *learnt, strict=True))
        return np.fromiter(map(self.place.__getitem__, different), np.int64, len(different))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text: its numbers of tokens, groups and links, and the groups' digest; then all texts' id pairs.

        The pairs come as text, pair and number of links, ordered by text and pair.
        """
        split = [self.words(text) if text else [] for text in texts]
        bounds = np.cumsum([0, *map(len, split)])
        words = pa.array([word for words in split for word in words], pa.string()).dictionary_encode()
        each = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        digests = []
        for start, end in pairwise(bounds.tolist()):
            own = each[start:end]
            if start == end or not own.all():
                own[:] = 0
                digests.append("")
            else:
                digests.append(sha256(";".join(map(self.groups.__getitem__, own.tolist())).encode()).hexdigest())
        sums = np.concatenate((np.zeros((1, 5), np.int64), np.cumsum(self.numbers[each], axis=0)))
        totals = np.diff(sums[bounds], axis=0)

        length = self.numbers[:, 4]
        n = length[each]
        at = np.arange(n.sum()) + np.repeat((np.cumsum(length) - length)[each] - np.cumsum(n) + n, n)
        bits = len(self.b_sizes).bit_length()
        pairs = self.pairs >> 32 << bits | self.pairs & 0xFFFFFFFF
        bits += len(self.a_sizes).bit_length()
        keys, times = np.repeat(np.arange(len(texts)) << bits, totals[:, 4]) | pairs[at], self.times[at]
        more = np.flatnonzero(times > 1)
        found, links = np.unique(keys, return_counts=True)
        np.add.at(links, np.searchsorted(found, keys[more]), times[more] - 1)
        text, pair = found >> bits, found & (1 << bits) - 1
        bits = len(self.b_sizes).bit_length()
        return totals[:, :4], digests, text, pair >> bits << 32 | pair & (1 << bits) - 1, links


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> WordAligner:
    """The aligner of this Python worker, which keeps its words from task to task."""
    return WordAligner(byte_level, pieces)


def _alignments(texts: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Each text's counts, digest and linked id pairs, with a number of its own for each row."""
    rest = "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<struct<a:int,b:int,times:bigint>>"
    schema = StructType([texts.schema.fields[0], *StructType.fromDDL(rest).fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(byte_level, pieces), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _AT_ONCE, "right")))
                part = batch.slice(start, end - start)
                numbers, digests, text, pair, times = aligner.align(part.column(1).to_pylist())
                links = pa.StructArray.from_arrays([(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), times], names=["a", "b", "times"])
                lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32), links)
                yield pa.RecordBatch.from_arrays([part.column(0), np.arange(row, row + len(part)), *numbers.T.copy(), pa.array(digests, pa.string()), lists], names=schema.names)
                row, start = row + len(part), end

    return texts.mapInArrow(align, schema)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers go together in every text, and how usual its links are.

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE tokenizer's
    file (A) and of a SentencePiece model that puts a space before each text
    (B), both read where the query is built. Tokens are grouped by the byte
    offsets where both tokenizers end one; each A token of a group links to
    each of its B tokens. The count of an id pair is the number of documents
    that link it.

    One row per document: the id, ``n_a, n_b`` tokens, ``n_groups, n_links``,
    ``n_best`` links whose count no other partner of their A id exceeds,
    ``count_sum`` over all links, and ``groups_sha256``, a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a
    tokenizer changes, have no tokens: zeros and an empty digest. Repeated rows
    count as documents of their own; other columns are ignored.

    Id pairs can be as many as the product of two vocabularies. The
    ``frequent`` ones in most documents are broadcast, which also keeps hot
    pairs out of the shuffle that the others take.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = written(_alignments(texts, Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()), "alignments")
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    counts = written(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    judged = written(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("bigint").alias("best")), "judged-pairs")

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    if judged.count() <= frequent:
        totals = sums(links.join(F.broadcast(judged), ["a", "b"]))
    else:
        usual = written(judged.orderBy(F.desc("documents"), "a", "b").limit(frequent), "frequent-pairs")
        rare = links.join(F.broadcast(usual.select("a", "b")), ["a", "b"], "left_anti")
        parts = sums(links.join(F.broadcast(usual), ["a", "b"])).union(sums(rare.join(judged, ["a", "b"])))
        totals = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return aligned.drop("links").join(totals, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )

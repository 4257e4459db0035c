"""Quality rules: repeated words, and how far a text is from the texts of its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import per_row

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that go on with a UTF-8 character

#: Characters by their first UTF-8 byte.
CHARACTER_CLASSES = {
    "small letter": bytes(range(ord("a"), ord("z") + 1)),
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "sentence mark": b".,;:?!'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" ",
    "line or control": bytes([*range(32), 127]),
    "Latin with marks": bytes(range(0xC2, 0xCA)),
    "other alphabet": bytes(range(0xCA, 0xE0)),
    "three bytes": bytes(range(0xE0, 0xF0)),
    "four bytes": bytes(range(0xF0, 0xF5)),
}
_CLASS_OF = np.full(256, len(CHARACTER_CLASSES))
for _number, _bytes in enumerate(CHARACTER_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _number

#: A-Z in lower case, and spaces for all other ASCII but letters: what is left are words of letters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def character_counts(encoded: bytes) -> np.ndarray:
    """How many characters of each class a text in UTF-8 has."""
    of_byte = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
    return np.bincount(_CLASS_OF, weights=of_byte)[: len(CHARACTER_CLASSES)]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """The words in runs of ``window`` words that occur twice or more, their first occurrence included."""
    runs = list(zip(*(islice(words, i, None) for i in range(window)), strict=False))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    n = end = 0
    for at, run in enumerate(runs, window):
        if times[run] > 1:
            n += min(window, at - end)
            end = at
    return n


def divergence(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of a histogram to each row of ``references``, from 0 to 1."""
    p = counts / counts.sum()
    middle = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        ours = np.where(p > 0, p * np.log2(p / middle), 0)
        theirs = np.where(references > 0, references * np.log2(references / middle), 0)
    return np.sqrt(np.clip((ours + theirs).sum(-1) / 2, 0, 1))


class LanguageReferences:
    """Histograms of character classes and of common words, one of each for each language."""

    def __init__(self, characters: dict[str, dict[int, int]], words: dict[str, dict[bytes, int]], totals: dict[str, int]):
        self.languages = sorted(characters)
        self.characters = np.array([[characters[name].get(i, 0) for i in range(len(CHARACTER_CLASSES))] for name in self.languages], float).reshape(-1, len(CHARACTER_CLASSES))
        self.characters /= self.characters.sum(1, keepdims=True)
        common = sorted({word for name in self.languages for word in words.get(name, ())})
        self.place = {word: i for i, word in enumerate(common)}
        self.words = np.zeros((len(self.languages), len(common) + 1))
        for row, name in enumerate(self.languages):
            own = words.get(name, {})
            for word, n in own.items():
                self.words[row, self.place[word]] = n
            self.words[row, -1] = max(0, totals.get(name, 0) - sum(own.values()))  # all other words
        self.words /= np.maximum(self.words.sum(1, keepdims=True), 1)

    def nearest(self, text: bytes) -> tuple[str | None, int, float | None, int, float | None]:
        """The language that a text is nearest to; its number of characters and their distance, its number of words and theirs.

        A text in two languages is far from each, so the distances are the least to
        that language alone or in equal parts with another.
        """
        characters = character_counts(text)
        words = text.translate(_LETTERS).split()
        counts = np.zeros(len(self.place) + 1)
        for word, n in Counter(filter(self.place.__contains__, words)).items():
            counts[self.place[word]] = n
        counts[-1] = len(words) - counts.sum()
        n = int(characters.sum())
        if not self.languages or not n:
            return None, n, None, len(words), None
        by_character = divergence(characters, self.characters)
        by_word = divergence(counts, self.words) if words else np.ones(len(self.languages))
        best = int((by_character + by_word).argmin())
        by_character = divergence(characters, (self.characters[best] + self.characters) / 2).min()
        by_word = divergence(counts, (self.words[best] + self.words) / 2).min() if words else None
        return self.languages[best], n, float(by_character), len(words), by_word if by_word is None else float(by_word)


def learn_languages(docs: DataFrame, common_words: int = 100, languages: int = 200, lang_col: str = "lang", text_col: str = "text") -> LanguageReferences:
    """References of the ``languages`` with the most documents, from the counts of all their texts.

    Only the counts of character classes and of each language's
    ``common_words`` most frequent words reach the driver. Documents without a
    language teach nothing.
    """
    known = docs.groupBy(F.col(lang_col).alias("lang")).count().where("lang is not null").orderBy(F.desc("count"), "lang").limit(languages)
    texts = docs.where(F.col(lang_col).isin([row[0] for row in known.collect()])).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            characters: dict[str, np.ndarray] = {}
            words: dict[str, Counter] = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if text:
                    encoded = text.encode()
                    characters[lang] = characters.get(lang, 0) + character_counts(encoded)
                    words.setdefault(lang, Counter()).update(encoded.translate(_LETTERS).split())
            rows = [(lang, number, None, int(n)) for lang, counts in characters.items() for number, n in enumerate(counts)]
            rows += [(lang, -1, None, counts.total()) for lang, counts in words.items()]
            rows += [(lang, None, word, n) for lang, counts in words.items() for word, n in counts.items()]
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int32(), pa.binary(), pa.int64()), strict=True)], names=["lang", "class", "word", "n"])

    counts = texts.mapInArrow(count, "lang string, class int, word binary, n bigint").groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word", "class"))
    characters, words, totals = {}, {}, {}
    for row in counts.withColumn("place", place).where(F.col("place") <= max(common_words, len(CHARACTER_CLASSES) + 1)).collect():
        if row["class"] == -1:
            totals[row.lang] = row.n
        elif row["class"] is not None:
            characters.setdefault(row.lang, {})[row["class"]] = row.n
        elif row.place <= common_words:
            words.setdefault(row.lang, {})[bytes(row.word)] = row.n
    return LanguageReferences({lang: counts for lang, counts in characters.items() if sum(counts.values())}, words, totals)


def judge_texts(
    docs: DataFrame,
    references: LanguageReferences,
    least_words: int = 10,
    most_repeated: int = 20,
    character_distance: float = 0.3,
    judged_characters: int = 200,
    word_distance: float = 0.36,
    judged_words: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its counts, its distances to the nearest language, and whether it is kept.

    Columns: the id; ``n_words`` between ASCII white space and ``word_chars``,
    their characters; ``n_symbols``; ``n_dup_lines``, lines that an earlier one
    equals; ``n_repeat_words``, the words in runs of five that occur twice or
    more; ``base_failed`` for texts of fewer than ``least_words`` words or a
    more than ``most_repeated`` percent of repeated ones; ``language``,
    ``character_distance`` and ``word_distance``, Jensen-Shannon distances from
    0 to 1, to that language or to a mixture of it with another; and ``kept``.

    A text fails by a distance above its limit, but only with at least
    ``judged_characters`` characters or ``judged_words`` words of letters: the
    histograms of short texts are far from any reference by chance. Null and
    empty texts have no words, so they fail. Without references only the counts
    decide. Long texts are read whole. Repeated rows stay repeated; other
    columns are ignored.
    """

    def judge(text):
        encoded = (text or "").encode()
        words = encoded.split()
        lines = [line for line in encoded.split(b"\n") if line.strip(_SPACES)]
        repeated = repeated_words(words)
        failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
        language, characters, by_character, letters, by_word = references.nearest(encoded)
        strange = characters >= judged_characters and (by_character or 0) > character_distance or letters >= judged_words and (by_word or 0) > word_distance
        word_chars = len(encoded.translate(None, _SPACES + _CONTINUATION))
        n_symbols = len(encoded) - len(encoded.translate(None, _SYMBOLS))
        return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated, failed, language, by_character, by_word, not (failed or strange)

    made = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, language string, character_distance double, word_distance double, kept boolean"
    return per_row(docs.select(F.col(id_col), F.col(text_col)), lambda: judge, made)

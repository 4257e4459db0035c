"""Token ids of whole texts, as the ``tokenizers`` library makes them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a Python worker learns before it forgets those that it hasn't met since as many words ago.
GENERATION = 1_000_000

#: Characters of text that are encoded at once, or one longer text.
_AT_ONCE = 4_000_000

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_MARKS = ",.;:!?"


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    Such a tokenizer splits a text before every space that a visible character
    follows, and where letters or digits end, and encodes the parts on their
    own. So the ids of a text are those of its words in a row, and a comma
    behind a word doesn't change the word's. Texts with other white space
    behind a space are encoded whole, and so are texts that name a token which
    the tokenizer has beside its vocabulary of words: it gets that token's id.
    Smaller values of ``generation`` and ``at_once`` take less memory and more time.
    """

    def __init__(self, tokenizer_json: str, generation: int = GENERATION, at_once: int = _AT_ONCE):
        self.generation, self.at_once = generation, at_once
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # a character for each byte
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes() if text else b""

    def batches(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time, their ids in a row, each text's followed by ``end_id``, and where each text ends."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + self.at_once, "right")))
            yield self._encode(texts.slice(start, end - start).to_pylist(), end_id)
            start = end

    def _encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        odd = [_SPACE_BEFORE_SPACE.search(text) is not None or any(token in text for token in self.added) for text in texts]
        firsts = [text if whole else text.partition(" ")[0] for text, whole in zip(texts, odd, strict=True)]
        parts = pc.split_pattern(pa.array(["" if whole else text for text, whole in zip(texts, odd, strict=True)], pa.string()), " ")
        words = parts.values.dictionary_encode()
        stems = pc.utf8_rtrim(words.dictionary, characters=_MARKS)
        stems = pc.if_else(pc.match_substring_regex(stems, r"[\pL\pN]$"), stems, words.dictionary).dictionary_encode()
        different = stems.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        self._learn(different)
        marked = pc.less(pc.binary_length(stems.cast(pa.string())), pc.binary_length(words.dictionary))
        tails = pc.struct_field(pc.extract_regex(words.dictionary, f"(?P<tail>[{_MARKS}]*)$"), "tail")
        tails = pc.if_else(marked, tails, "").dictionary_encode()

        ids = [*map(self.known.__getitem__, different), *map(self.whole, tails.dictionary.to_pylist()), *map(self.whole, firsts)]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths, dtype=np.int32) - lengths  # a batch never has 2^31 ids
        bounds = parts.offsets.to_numpy()
        each = np.empty((len(words), 2), np.int32)  # a word's stem, and the marks behind it
        each[:, 0] = stems.indices.to_numpy()[words.indices.to_numpy()]
        each[:, 1] = len(different) + tails.indices.to_numpy()[words.indices.to_numpy()]
        each[bounds[:-1], 0] = len(ids) - len(texts) + np.arange(len(texts))  # a first word has no space before it
        each[bounds[:-1], 1] = len(ids)  # the entry without ids
        lengths, starts, each = np.append(lengths, np.int32(0)), np.append(starts, np.int32(0)), each.ravel()

        n = lengths[each]
        behind = np.cumsum(n, dtype=np.int32)
        at = np.repeat(starts[each] - behind + n, n)
        at += np.arange(len(at), dtype=np.int32)
        row = pool[at]
        ends = behind[2 * bounds[1:] - 1] + np.arange(1, len(texts) + 1)
        return np.insert(row, ends - np.arange(1, len(ends) + 1), np.uint32(end_id)), ends

    def _learn(self, words: list[str]) -> None:
        """Remember the ids that words have behind a space."""
        if len(self.known) > self.generation:
            self.known, self.older = {}, self.known
        new = [word for word in words if word not in self.known]
        if self.older:
            self.known.update((word, self.older[word]) for word in new if word in self.older)
            new = [word for word in new if word not in self.known]
        for at in range(0, len(new), 1 << 14):
            self._learn_new(new[at : at + (1 << 14)])

    def _learn_new(self, words: list[str]) -> None:
        """Encode different words in rows of some words each, and cut the ids where the words end."""
        rows = self.tokenizer.encode_batch_fast([" " + " ".join(words[at : at + 32]) for at in range(0, len(words), 32)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(row.ids for row in rows), "<u4")
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy() + 1, dtype=np.int64)
        cuts = (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1) * 4
        whole = ids.tobytes()
        self.known.update(zip(words, map(whole.__getitem__, map(slice, [0, *cuts[:-1].tolist()], cuts.tolist())), strict=True))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, generation: int = GENERATION, at_once: int = _AT_ONCE) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_json, generation, at_once)

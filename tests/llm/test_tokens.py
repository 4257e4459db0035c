"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidecast.llm.packing import best_two_fit, pack_documents
from tidecast.llm.tokens import WordEncoder
from tidecast.llm.wavelet import WaveletMatrix, token_file_round_trip

ODD = ["", " ", "a  b", "it's , fine .Now\n\nnext  \n", "tab\tand nbsp x", "数字 123 ½ x²", "don't!!! ...", " lead", "trail ", "<|endoftext|> x", "a\n <|endoftext|> b<|endoftext|>c", "🙂🙂 ok,", "a b c"]


def _ids(tokenizer: str, text: str) -> np.ndarray:
    return np.array([*Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, 2], "<u4")


def test_words_encode_as_whole_texts_do(tokenizer, prose):
    texts = [*ODD, *prose]
    encoder = WordEncoder(open(tokenizer).read())
    ids, ends = zip(*encoder.batches(pa.array(texts), 2), strict=True)
    assert np.array_equal(np.concatenate(ids), np.concatenate([_ids(tokenizer, text) for text in texts]))
    assert sum(map(len, ends)) == len(texts)


def test_a_small_encoder_forgets_words_and_gives_the_same_ids(tokenizer, prose):
    text = open(tokenizer).read()
    small, usual = WordEncoder(text, generation=100, at_once=2000), WordEncoder(text)
    ids = [np.concatenate([ids for ids, _ in encoder.batches(pa.array([*ODD, *prose]), 2)]) for encoder in (small, usual)]
    assert np.array_equal(*ids) and len(small.known) + len(small.older) < len(usual.known)


def test_names_of_special_tokens_get_their_ids(tokenizer):
    ((ids, _),) = WordEncoder(open(tokenizer).read()).batches(pa.array(["x <|endoftext|> y"]), 2)
    assert np.array_equal(ids, _ids(tokenizer, "x <|endoftext|> y")) and 50256 in ids


def test_wavelet_matrix_answers_as_the_sequence_does():
    for top in (1, 2, 700, 50_000):
        numbers = np.random.default_rng(top).integers(0, top, 3000)
        matrix = WaveletMatrix.build(numbers)
        assert np.array_equal(matrix.numbers(), numbers)
        assert [matrix[i] for i in range(0, 3000, 97)] == numbers[::97].tolist()
        for number in {*numbers[:20].tolist(), top, top + 5}:
            places = np.flatnonzero(numbers == number)
            assert matrix.count(number) == len(places) and matrix.count(number, 100, 2001) == ((places >= 100) & (places < 2001)).sum()
            assert [matrix.find(number, n) for n in range(min(3, len(places)))] == places[:3].tolist()
            assert matrix.find(number, len(places)) == -1
    assert len(WaveletMatrix.build(np.zeros(0, np.int64)).numbers()) == 0


def test_token_files_hold_every_text_in_order(make_docs, prose, tokenizer):
    docs = make_docs([*prose, *ODD]).where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_round_trip(docs, tokenizer).collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = _ids(tokenizer, row.text or "")
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_loses_nothing_and_fills_sequences(make_docs, prose, tokenizer):
    docs = make_docs([*prose, *ODD])
    pieces = pack_documents(docs, tokenizer, capacity=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        texts[piece.doc_id].append(piece)
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    for row in docs.where("doc_id is not null and doc_id <> 4").collect():
        ids, at = _ids(tokenizer, row.text or ""), 0
        for number, piece in enumerate(sorted(texts[row.doc_id], key=lambda p: p.piece)):
            assert (piece.piece, piece.start) == (number, at)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            assert piece.length == 256 or number == 0
            at += piece.length
        assert at == len(ids)
    assert len(texts[4]) == 2
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.05 * total / 256 + 1


def test_two_pieces_replace_a_smaller_one_where_they_fit_tighter():
    fills = best_two_fit({6: 1, 3: 1, 2: 2}, 10)  # 6 + 3 leaves a gap of 1; 6 + 2 + 2 leaves none
    assert sorted(sorted(lengths) for lengths, n in fills for _ in range(n)) == [[2, 2, 6], [3]]

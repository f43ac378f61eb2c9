"""Token files, token counts and packing against the tokenizer libraries."""

import os
import random
import random
import zlib

import numpy as np
import pytest

from tallyflow.llm import packing, tokencounts, tokenfiles
from tallyflow.llm.wordids import WordIds, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(tokenfiles.VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(vocabulary.decode())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_the_library(vocabulary, library):
    encoder = WordIds(vocabulary)
    assert encoder.by_word and encoder.by_piece
    marks = [chr(c) for c in range(1, 0x3000) if chr(c).isspace()] + ["\x00", "́", "İ", "Σ", "ſ", "​", "'s", ".,", "<|"]
    for mark in marks:
        for text in (f"ab{mark}cd", f"Ab {mark}cd{mark} 12", mark):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids(library, text), repr(text)


def test_latin_texts_equal_the_library(vocabulary, library):
    encoder, pick = WordIds(vocabulary), random.Random(7)
    characters = [chr(code) for code in range(1, 256)] + list("  strevmld,.19") * 8
    for _ in range(3000):
        text = "".join(pick.choices(characters, k=pick.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids(library, text), repr(text)


def test_token_files_round_trip(spark, vocabulary, library, tmp_path):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("source", "part")
    path = str(tmp_path / "tokens")
    tokenfiles.write_token_files(docs.repartition(5), path, vocabulary)
    start = 0
    expected = {}
    for doc, text in enumerate(ODD_TEXTS):
        values = np.array([*ids(library, text), tokenfiles.END_ID], "<u4")
        expected[doc] = (start, len(values), zlib.crc32(values.tobytes()))
        start += len(values)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenfiles.token_file_digests(spark, path).collect()}
    assert found == expected
    assert {r.doc_id: r.start for r in tokenfiles.read_token_metadata(spark, path).collect()} == {k: v[0] for k, v in expected.items()}
    some = tokenfiles.read_token_ids(spark, path, 5, 6).collect()
    assert {r.doc_id: r.ids for r in some} == {i: [*ids(library, ODD_TEXTS[i]), tokenfiles.END_ID] for i in (5, 6)}


def test_token_files_of_an_empty_table(spark, vocabulary, tmp_path):
    tokenfiles.write_token_files(documents(spark, []), str(tmp_path / "none"), vocabulary)
    assert tokenfiles.token_file_digests(spark, str(tmp_path / "none")).count() == 0


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    choose = random.Random(1)
    parts = ["a", " ", "  ", "aa", "th", "the", " the", "\n", "é", "▁", "日", "<s>", "😀", "==", "--", "\t", "er", "ing", "<0x0A>"]
    texts = ODD_TEXTS + ["".join(choose.choices(parts, k=choose.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 5003, "x" + " " * 200 + "y", "abc" * 2000]
    model = tokenizer_file(tokencounts.VOCABULARY)
    library = SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in tokencounts.token_counts(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 4096), repr(text[:80])


def test_cuts_cover_a_document():
    for length in [*range(1, 9000, 7), 4096, 8192, 2048]:
        pieces = packing.cut_lengths(length)
        assert sum(pieces) == length and min(pieces) > 0 and max(pieces) <= 4096


def test_packing_places_every_token_once(spark, vocabulary, library):
    texts = ODD_TEXTS + [f"made up text {i} " * (i * 7 % 900) for i in range(150)]
    docs = documents(spark, texts).union(documents(spark, ["repeated id"])).repartition(4)
    used, held = {}, {}
    for r in packing.packed_pieces(packing.pack_documents(docs, vocabulary)).collect():
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
        held.setdefault(r.doc_id, []).append(r)
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    total = sum(length for pieces in used.values() for _, length in pieces)
    assert total > 0.98 * packing.CAPACITY * (len(used) - 1)
    for doc in range(1, len(texts)):
        values = np.array([*ids(library, texts[doc]), tokenfiles.END_ID], "<u4")
        pieces = sorted(held[doc], key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
        assert all(zlib.crc32(values[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert sum(r.length for r in pieces) == len(values) == pieces[0].doc_tokens


def test_sequences_hold_the_tokens_of_their_pieces(spark, vocabulary, library):
    texts = ODD_TEXTS + [f"made up text {i} " * (i * 7 % 900) for i in range(40)]
    whole = {i: [*ids(library, text), tokenfiles.END_ID] for i, text in enumerate(texts)}
    met = 0
    for r in packing.pack_documents(documents(spark, texts).repartition(3), vocabulary).collect():
        assert r.ids == [x for p in r.pieces for x in whole[p.doc_id][p.start:p.start + p.length]]
        assert len(r.ids) == r.length <= packing.CAPACITY
        met += r.length
    assert met == sum(map(len, whole.values()))


def test_packing_an_empty_table(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary).count() == 0


def test_vocabulary_folder_defaults_to_the_environment():
    assert tokenizer_file(tokenfiles.VOCABULARY) == tokenizer_file(tokenfiles.VOCABULARY, os.environ["TOKENIZER_DIR"])

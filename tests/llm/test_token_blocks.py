"""Token files: exact round trips, also with outliers, odd texts and repeated ids."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cdcvault.llm.jobs import tokenizer_file
from cdcvault.llm.token_blocks import Encoder, pack, token_documents, unpack, write_token_files
from cdcvault.session import scratch_folder


@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), max_size=900))
def test_packing_is_exact(values):
    ids = np.array(values, np.uint32)
    got, docs, lengths = unpack(pack(ids, np.array([7]), np.array([len(ids)])))
    assert got.tolist() == values and docs.tolist() == [7] and lengths.tolist() == [len(ids)]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(tokenizer_file()), Tokenizer.from_str(tokenizer_file())


# Made-up mixtures of what a tokenizer treats differently.
ODD = ["a", "Zb", "é", "²", "3", "'s", "'", ".", "_", " ", "  ", "\n", "\t", "\xa0", "中", "\u0301", "😀", "\x1c", "<|endoftext|>"]


@given(st.lists(st.lists(st.sampled_from(ODD), max_size=10).map("".join), max_size=4))
def test_pieces_give_the_tokenizers_ids(encoders, texts):
    ids, lengths = encoders[0].encode(texts, 2)
    want = [[*encoders[1].encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))


def test_encoder_does_not_keep_long_texts():
    encoder = Encoder(tokenizer_file())
    for i in range(20):
        # Made-up texts that the encoder can't cut, since they name a token of the tokenizer.
        encoder.encode([f"{i} <|endoftext|>" + " word" * 200_000], 2)
    assert sum(map(len, encoder.pieces)) < 14_000_000


def test_files_hold_every_document_in_order(spark):
    rows = [(9, "last one"), (1, None), (4, ""), (4, "repeated id"), (2, "word " * 3000), (-3, "x"), (None, "no id"), (None, None)]
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, tokenizer_file(), 2)
    start, tokenizer = 0, Tokenizer.from_str(tokenizer_file())
    want = []
    for doc, text in sorted(((d, t or "") for d, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_documents(spark, path).collect()), key=lambda r: r[1]) == want


def test_an_empty_table_gives_no_documents(spark):
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file(), 2)
    assert token_documents(spark, path).count() == 0

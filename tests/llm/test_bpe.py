"""Tests that BPE token IDs match tiktoken on unsplit texts and that decoding is lossless."""

import hashlib
import random
import struct

import pytest
import tiktoken

from hourcast.frames import create_local_df
from hourcast.llm import bpe
from hourcast.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    write_corpus,
)
from tests.support import column, to_records

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|> isn't special",
    generate_prose("long", 30_000),
    generate_prose("long", 9_000, "east"),
]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec.from_file()


@pytest.fixture(scope="module")
def whole_text_ids(codec):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_digests_match_whole_text_encoding(spark, tmp_path, whole_text_ids):
    rows = to_records(
        token_digests(
            spark, write_corpus(tmp_path, documents=make_document_rows(TEXTS))
        ),
        "doc_id",
    )
    for text, row in zip(TEXTS, rows, strict=True):
        ids = whole_text_ids(text)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )


@pytest.mark.parametrize("piece_chars", [1, 4])
def test_splitting_at_safe_boundaries_preserves_tokens(
    codec, whole_text_ids, piece_chars
):
    fragments = [*" \n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u3000\u200b'.,!9²é雨の、😀"]
    fragments += ["  ", "\n\n", "'s", "'ll", "re", "It", "12"]
    rng = random.Random(piece_chars)
    small_chunk_codec = bpe.Codec(codec.ranks, piece_chars)
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert small_chunk_codec.encode(text.encode()).tolist() == whole_text_ids(
            text
        ), repr(text)


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "7", "-"])
def test_long_run_without_boundary_round_trips(codec, unit):
    text = f"start{unit * 1_200_000}end".encode()
    assert codec.decode(codec.encode(text)) == text


@pytest.mark.parametrize("packed", [False, True])
def test_decode_restores_original_bytes(spark, codec, packed):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, TEXTS), codec, packed), codec
    )
    assert column(decoded_df, "decoded", "doc_id") == [
        (text or "").encode() for text in TEXTS
    ]


def test_decode_returns_raw_bytes_for_partial_character_and_null_for_unknown_ids(
    spark, codec, whole_text_ids
):
    id_lists = [whole_text_ids("😀")[:1], [], None, [1, None], [10**6], [-1]]
    rows = ({"n": n, "token_ids": ids} for n, ids in enumerate(id_lists))
    decoded_df = bpe.decode(
        create_local_df(spark, rows, {"n": "int", "token_ids": "array<int>"}), codec
    )
    assert column(decoded_df, "decoded", "n") == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_decode_returns_null_for_truncated_packed_ids(spark, codec, whole_text_ids):
    packed = struct.pack("<2I", *whole_text_ids("two words"))
    rows = ({"n": n, "token_ids": packed[:n]} for n in (0, 3, 4, 7, 8))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids binary").coalesce(1), codec
    )
    assert column(decoded_df, "decoded", "n") == [b"", None, b"two", None, b"two words"]


def test_digest_depends_on_ranks_not_insertion_order():
    original, reordered, swapped = map(
        bpe.Codec, [{b"a": 0, b"b": 1}, {b"b": 1, b"a": 0}, {b"a": 1, b"b": 0}]
    )
    assert original.digest == reordered.digest != swapped.digest


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec.from_file(str(tmp_path / "ranks"))

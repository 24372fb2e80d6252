"""Byte-level byte-pair encoding and decoding with tiktoken and a local rank file."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from hourcast.llm.columns import named, utf8, with_struct_fields
from hourcast.llm.tasks import map_texts, broadcast_model

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the rank file: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limit the file size because the ranks are broadcast. Published rank files are a few megabytes.
MAX_RANK_FILE_BYTES = 64 << 20

_PACKED_ID = np.dtype("<u4")

# Positions that no SPLIT_PATTERN match or lookahead crosses: where whitespace begins, and where a run of ASCII
# letters, kana or common Han, or a run of digits, is followed by a character of another class.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[^\S\x1c-\x1f])|(?<=[A-Za-zぁ-んァ-ヶ一-龥])(?=[!-@\[-`{-~、。，])|(?<=[0-9])(?=[!-/:-~])"
)

# Matches a whitespace run. Python also treats the separators 0x1C to 0x1F as whitespace, but SPLIT_PATTERN does not.
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])")


def split_at_token_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split text without changing its tokenization. All but the last chunk have at least ``chunk_size`` characters."""
    start = 0
    while boundary := len(text) - start > chunk_size and _SAFE_BOUNDARY.search(
        text, start + chunk_size
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class Codec:
    """A BPE tokenizer without special tokens. Texts are encoded in chunks of about ``piece_chars`` characters."""

    ranks: dict[bytes, int]
    piece_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str | None = None) -> "Codec":
        """Load a rank file on the driver. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{file} is too large to be a rank file")
        fields = file.read_bytes().split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                f"{file} is not a byte-level vocabulary: it lacks some single bytes"
            )
        return cls(ranks)

    @property
    def digest(self) -> str:
        """Content hash of the vocabulary, independent of its file path."""
        return hashlib.sha256(repr(sorted(self.ranks.items())).encode()).hexdigest()

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "whole", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_at_token_boundaries(text, self.piece_chars):
            # Very long whitespace runs bypass SPLIT_PATTERN because its lookahead overflows tiktoken's stack.
            offset = 0
            for run in (
                _SPACE_RUN.finditer(chunk) if len(chunk) > 2 * self.piece_chars else ()
            ):
                if len(run[0]) > self.piece_chars:
                    yield self._splitting.encode_to_numpy(
                        chunk[offset : run.start()], disallowed_special=()
                    )
                    yield self._whole.encode_to_numpy(run[0], disallowed_special=())
                    offset = run.end()
            yield self._splitting.encode_to_numpy(chunk[offset:], disallowed_special=())

    def encode(self, text: bytes) -> np.ndarray:
        return np.concatenate(
            list(self._encode_pieces(text.decode(errors="replace")))
        ).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        chunks = (
            ids[start : start + self.piece_chars].tolist()
            for start in range(0, len(ids), self.piece_chars)
        )
        try:
            return b"".join(map(self._splitting.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _serialize_ids(ids: np.ndarray, packed: bool) -> np.ndarray | bytes:
    return ids.astype(_PACKED_ID).tobytes() if packed else ids


def encode(
    docs: DataFrame, codec: Codec, packed: bool = False, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as an array of ints or, if ``packed``, as binary little-endian 32-bit integers.

    A null or empty text has no tokens. Special token strings are encoded as ordinary text. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def encode_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (_serialize_ids(ids, packed),) for ids in map(codec_bc.value.encode, texts)
        ]

    return with_struct_fields(
        docs, map_texts(encode_batch, f"token_ids {_ids_type(packed)}", utf8(text_col))
    )


def decode(df: DataFrame, codec: Codec, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` as raw bytes, since a slice of tokens may end mid-character.

    Accepts packed or unpacked ids. The result is null if the input is null or has a null, unknown or truncated id.
    """
    codec_bc = broadcast_model(df.sparkSession, codec)

    def decode_row(row: pa.Scalar) -> bytes | None:
        if not row.is_valid:
            return None
        if isinstance(row, pa.BinaryScalar):
            data = row.as_py()
            return (
                None
                if len(data) % _PACKED_ID.itemsize
                else codec_bc.value.decode(np.frombuffer(data, _PACKED_ID))
            )
        return (
            None
            if row.values.null_count
            else codec_bc.value.decode(row.values.to_numpy())
        )

    @arrow_udf("binary")
    def decode_batch(column: pa.Array) -> pa.Array:
        return pa.array(list(map(decode_row, column)), pa.binary())

    return with_struct_fields(df, struct(decode_batch(named(ids_col)).alias("decoded")))


def encode_and_decode(
    docs: DataFrame, codec: Codec, packed: bool = False, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass. Chaining them would re-encode for each use of the ids."""
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: list[bytes]) -> list[tuple]:
        return [
            (_serialize_ids(ids, packed), codec_bc.value.decode(ids))
            for ids in map(codec_bc.value.encode, texts)
        ]

    return with_struct_fields(
        docs,
        map_texts(
            round_trip, f"token_ids {_ids_type(packed)}, decoded binary", utf8(text_col)
        ),
    )

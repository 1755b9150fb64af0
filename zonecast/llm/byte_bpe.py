"""Byte-level BPE with a SentencePiece model built from a rank file.

The vocabulary (byte strings with merge ranks) becomes a SentencePiece BPE
model directly, without training: each byte string is written with one
printable character per byte, its score is its negative rank, and the text is
not normalised. The best-scored merge is then the lowest-ranked one, so the
ids are those of the rank file. Texts are split by the vocabulary's pattern
and every pre-token is encoded on its own. Decoding looks the ids up in the
same vocabulary, which restores the exact bytes.

Encoded texts are binary columns of little-endian unsigned 32-bit ids, the
layout training jobs read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.working import PretokenCache, read_table

ALL_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

CACHE_ENTRIES = 400_000
# One letter for each byte value.
STAND_INS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 text and rank per line), by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def stand_ins(token: bytes) -> str:
    """The letters for a byte string, so that any byte string is a valid piece."""
    return token.decode("latin-1").translate(STAND_INS)


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=stand_ins(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def class_members(name: str) -> str:
    """All characters of a class (``\\p{L}``, ``\\p{N}``, ``\\s``) as the tokenizer library has it.

    Asked to split only at one class, the library returns the characters of
    that class and skips all others.
    """
    single_bytes = {bytes([b]): b for b in range(256)}
    splitter = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
    return splitter.decode(splitter.encode_ordinary(ALL_CHARACTERS))


def _ranges(characters: str, last: str) -> str:
    """The characters up to ``last`` as ranges of a pattern's class."""
    codes = np.array([ord(c) for c in characters if c <= last])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def split_pattern(last: str) -> str:
    """Contractions, letters, digits, other signs (with one space before), white space.

    Letters, digits and white space are listed, because pattern libraries
    follow different Unicode versions. Valid for texts without characters
    beyond ``last``.
    """
    letters, digits, spaces = (_ranges(class_members(c), last) for c in (r"\p{L}", r"\p{N}", r"\s"))
    return (
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


class Encoder:
    """Encodes texts to packed ids, pre-token by pre-token."""

    def __init__(self, model: bytes, common_pattern: str, full_pattern: str):
        # Most texts hold only two-byte characters; their shorter lists match faster.
        self._common = re.compile(common_pattern)
        self._full = re.compile(full_pattern)
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._ids = PretokenCache(
            lambda pretokens: [
                np.array(ids, "<u4").tobytes()
                for ids in encode([stand_ins(p.encode("utf-8")) for p in pretokens], num_threads=1)
            ],
            CACHE_ENTRIES,
        )

    def split(self, text: str) -> list[str]:
        two_bytes_each = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._common if two_bytes_each else self._full).findall(text)

    def encode(self, text: str | None) -> bytes:
        return b"".join(self._ids.values_of(self.split(text))) if text else b""


def encoder_parts(ranks_path: str) -> tuple[bytes, str, str]:
    """What an ``Encoder`` is made of, small enough to broadcast."""
    return build_model(read_ranks(ranks_path)), split_pattern("\uffff"), split_pattern("\U0010ffff")


def decode_ids(ids: bytes | None, vocabulary: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(
    documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Every whole text as token ids: ``id_col``, columns to ``keep``, ``ids`` (packed), ``n_tokens``.

    A null or empty text has no ids. Strings that name special tokens are
    ordinary text. Rows are encoded each on their own, so repeated rows give
    repeated results; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder_parts(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in batches:
            *kept, texts = batch.columns
            ids = pa.array([encoder.encode(t.as_py()) for t in texts], pa.binary())
            yield pa.record_batch([*kept, ids], names=[id_col, *keep, "ids"])

    texts = documents.select(id_col, *keep, F.col(text_col).alias("text"))
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema[:-1])
    encoded = texts.mapInArrow(encode, f"{types}ids binary")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


def decode_texts(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes each row's packed ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(ids):
        return ids.map(lambda row: decode_ids(row, shared.value))

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_document_digests(spark: SparkSession, source: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show ids and restored bytes."""
    path = ranks_path or default_ranks_path()
    encoded = encode_texts(read_table(spark, source, "documents"), path)
    return decode_texts(encoded, path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Encoding texts into token ids and decoding them again.

Ids are stored as in common training files: little-endian unsigned 32-bit
integers, one after the other, in a binary column.
"""

from __future__ import annotations

import codecs
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.byte_pairs import PIECES, Remembered, read_ranks
from mobiscope.llm.tables import read
from mobiscope.llm.token_transducer import TokenTransducer
from mobiscope.llm.wordhash import pieces

DECODED_AT_ONCE = 4096
# Text worked on at once; its words take many times its size, but many new ones are encoded faster together.
PIECE_BYTES = 1 << 20


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the packed ids of the whole text under the rank file ``ranks``.

    The path is read on Spark's driver. Every string is ordinary text, none is
    special. A null or empty text has no ids. A column named ``token_ids`` is replaced.
    """
    content = Path(ranks).read_bytes()

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = piece_ids(content)
        for batch in texts:
            for part in pieces(pa.record_batch([batch], ["text"]), size=PIECE_BYTES):
                yield pa.array(known.pack(part["text"].to_pylist()), pa.binary())
        known.forget()

    return docs.withColumn("token_ids", F.arrow_udf(encode, "binary")(F.col(text_col)))


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of packed ids; null ids give an empty text, broken characters U+FFFD.

    An id that the rank file does not have is an error. A column named ``decoded`` is replaced.
    """
    content = Path(ranks).read_bytes()

    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {i: t for t, i in read_ranks(content).items()}
        for batch in ids:
            yield pa.array(["".join(decode_stream(x or b"", tokens)) for x in batch.to_pylist()], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that the ids give again, in one pass over the texts.

    Use it to prove that nothing was lost. The columns are those of ``encode_texts`` and ``decode_ids``.
    """
    content = Path(ranks).read_bytes()

    def both_ways(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, tokens = piece_ids(content), {i: t for t, i in read_ranks(content).items()}
        for batch in texts:
            for part in pieces(pa.record_batch([batch], ["text"]), size=PIECE_BYTES):
                packed = known.pack(part["text"].to_pylist())
                decoded = ["".join(decode_stream(x, tokens)) for x in packed]
                yield pa.StructArray.from_arrays(
                    [pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], ["token_ids", "decoded"]
                )
        known.forget()

    added = docs.withColumn("token_ids", F.arrow_udf(both_ways, "token_ids binary, decoded string")(F.col(text_col)))
    return added.withColumns({"decoded": F.col("token_ids.decoded"), "token_ids": F.col("token_ids.token_ids")})


class PieceIds(Remembered):
    """Packed ids by piece. A piece that the vocabulary holds whole is that token; the transducer cuts the others."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 300_000):
        super().__init__(lambda piece: next(self._pack_pieces([piece])), limit)
        self.ranks, self.transducer = ranks, TokenTransducer(ranks)

    def pack(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text. Pieces that are new are encoded together."""
        found = [PIECES.findall(t or "") for t in texts]
        self.prepare(set().union(*found), self._pack_pieces)
        return [b"".join(map(self.__getitem__, f)) for f in found]

    def _pack_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        data = [p.encode() for p in pieces]
        cut = self.transducer.encode_all([d for d in data if d not in self.ranks])
        return (struct.pack("<I", self.ranks[d]) if d in self.ranks else next(cut) for d in data)


@lru_cache(maxsize=2)
def piece_ids(content: bytes) -> PieceIds:
    """The pieces remembered for a rank file, by its content."""
    return PieceIds(read_ranks(content))


def decode_stream(packed: bytes, tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of packed ids, a block of tokens at a time; characters may span tokens and blocks."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    ids = np.frombuffer(packed, "<u4")
    for start in range(0, len(ids), DECODED_AT_ONCE):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[start : start + DECODED_AT_ONCE].tolist())))
    yield decoder.decode(b"", final=True)


def document_token_ids(spark, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document: number of tokens, and hashes of the packed ids and of the text decoded from them."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(read(spark, tables_dir, "documents", "doc_id", "text"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

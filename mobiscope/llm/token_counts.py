"""Token counts of texts without encoding them.

Most pieces of a text are words that the vocabulary holds whole. Which entries
of the vocabulary really come out as one token is proved once, by merging each
of them; matching pieces then count as one without any further work. Only the
remaining pieces are merged, each distinct one once per Python worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.byte_pairs import PIECES, Remembered, read_merge_table
from mobiscope.llm.tables import read
from mobiscope.llm.wordhash import pieces


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text under a byte-level BPE tokenizer file.

    ``tokenizer`` is the path of its JSON file on Spark's driver. No begin or
    end tokens are added; a special string inside a text is one token. A null
    text has none. A column named ``n_tokens`` is replaced.
    """
    content = Path(tokenizer).read_text(encoding="utf-8")

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = piece_counter(content)
        for batch in texts:
            for part in pieces(pa.record_batch([batch], ["text"])):
                yield pa.array([counter(t) if t else 0 for t in part["text"].to_pylist()], pa.int64())

    counted = F.arrow_udf(count, "long")
    return docs.withColumn("n_tokens", counted(F.col(text_col)))


@lru_cache(maxsize=2)
def piece_counter(content: str):
    """A function that counts the tokens of one text. It is made once per worker and tokenizer."""
    table = read_merge_table(content)
    counts = Remembered(lambda piece: len(table.merge(piece.encode())))
    whole = whole_tokens(content)
    if not table.special:
        return lambda text: sum(whole.get(p) or counts[p] for p in PIECES.findall(text))
    special = regex.compile("|".join(map(regex.escape, sorted(table.special, key=len, reverse=True))))

    def count(text: str) -> int:
        parts = special.split(text)
        return len(parts) - 1 + sum(whole.get(p) or counts[p] for part in parts for p in PIECES.findall(part))

    return count


@lru_cache(maxsize=2)
def whole_tokens(content: str) -> dict[str, int]:
    """The vocabulary's valid strings that are one piece and merge into one token, each with the count 1."""
    table = read_merge_table(content)
    found = {}
    for token in table.vocabulary:
        text = token.decode("utf-8", errors="ignore")
        if text.encode() == token and PIECES.fullmatch(text) and len(table.merge(token)) == 1:
            found[text] = 1
    return found


def document_token_counts(spark, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )

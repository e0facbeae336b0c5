"""Byte-level BPE encoding and decoding of long texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are
joined on the way up. Only tokens near a seam can change when two parts meet: the text
around it is encoded again in a window that grows until both its ends are places where
the split pattern always starts a new piece. Decoding joins the bytes of halves likewise.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, table_path

#: How texts are split before merging; the rank files were made with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters, or tokens, of the parts that are not halved further.
LEAF = 1024

#: White space after a letter, digit or ASCII sign: no piece of the pattern reaches across this place,
#: whatever stands around it.
_SEAM = re.compile(r"(?<=[^\W_]|[!-/:-@\[-`{-~])(?=[ \t\r\n])")


class Codec:
    """Encodes and decodes with one table of ranks (a line for each token: base64, space, rank)."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self._leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._bytes = {rank: token for token, rank in table.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text`` from those of its parts before and after ``middle``."""
        reach = 16
        while True:
            a, b = max(0, middle - reach), min(len(text), middle + reach)
            # A seam counts only where both characters beside it lie in the same part.
            before = [m.start() for m in _SEAM.finditer(text, a, middle)]
            after = next((m.start() for m in _SEAM.finditer(text, middle + 1, b)), None)
            if (before or a == 0) and (after or b == len(text)):
                break
            reach *= 2
        start, end = before[-1] if before else 0, after or len(text)
        kept = self._tokens_over(reversed(left), len(text[start:middle].encode()))
        dropped = self._tokens_over(right, len(text[middle:end].encode()))
        return left[: len(left) - kept] + self._leaf(text[start:end]) + right[dropped:]

    def _tokens_over(self, tokens, size: int) -> int:
        """How many of the first ``tokens`` cover exactly ``size`` bytes."""
        count = 0
        for token in tokens:
            if size <= 0:
                break
            size -= len(self._bytes[token])
            count += 1
        if size:
            raise AssertionError("a window must begin and end between tokens")
        return count

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF:
            return b"".join(map(self._bytes.__getitem__, tokens.tolist()))
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    """One codec for each Python worker and rank table."""
    return Codec(ranks)


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of the folder ``tokenizer_dir``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null counts as an empty text and gives no ids. Special tokens in a text are ordinary text.
    """
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(shared.value)
        return texts.map(lambda t: np.array(codec.encode(t or ""), "<u4").tobytes())

    return encode(text)


def decoded(spark: SparkSession, ids: Column | str, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        codec = _codec(shared.value)
        return packed.map(lambda p: codec.decode(np.frombuffer(p, "<u4")))

    return decode(ids)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each row's doc_id, token_ids (packed) and decoded bytes; rows may repeat, other columns are ignored."""
    spark = docs.sparkSession
    ids = docs.select("doc_id", encoded(spark, "text", ranks).alias("token_ids"))
    return ids.withColumn("decoded", decoded(spark, "token_ids", ranks))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each text's tokens, and the digest of what they decode to."""
    both = encode_and_decode(docs, read_ranks(tokenizer_dir))
    return both.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of all documents."""
    configure(spark)
    return token_digests(spark.read.parquet(table_path(base_dir, "documents")))

"""Byte-level BPE encoding that reuses chunks which documents share, and decoding.

Texts are cut where a hash of the eight bytes before a place takes certain values, so equal passages
are cut alike wherever they stand. Three passes over the documents, none of which shuffles texts:

1. Spark counts chunks by their hash. Those whose reuse saves most make up the dictionary, which
   has a bounded size however large the corpus is.
2. Each chunk of the dictionary is encoded once.
3. Documents take the tokens of these chunks from the dictionary and encode what lies between them.

Beside a join, tokens may differ from those of the whole text. So the text between two chunks is
encoded together with the edges of both, up to the first place where their tokens agree with any
encoding of the whole: one at which every text has a new token and the chunk's tokens have one too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, table_path
from .bpe import PATTERN
from .words import portions

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Average distance of cuts in bytes, a power of two.
CHUNK = 512
#: The dictionary holds at most so many chunks of at most so many bytes. All other text is encoded where it stands.
DICTIONARY = 1 << 14
LONGEST = 8 * CHUNK

#: After these letters and before these marks, every text has a new token, whatever stands around them.
_SEAM = re.compile(rb"(?<=[A-Za-z])(?=[ \t\r\n,.;:!?)])|(?<=[\xe5-\xe8][\x80-\xbf][\x80-\xbf])(?=\xe3\x80[\x81\x82]|\xef\xbc[\x8c\x9a\x9b\x9f])")
#: White space that is too long for the split pattern; all of it but the last character is one piece.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut where its content says so, never inside a character."""
    n = len(data)
    if n <= 8:
        return [data] if data else []
    windows = np.ndarray((n - 8,), "<u8", data, strides=(1,))  # the eight bytes before each place from 8 on
    places = np.flatnonzero((windows * _ROLL) >> np.uint64(65 - CHUNK.bit_length()) == 0) + 8
    edges = [0, *(p for p in places.tolist() if data[p] & 0xC0 != 0x80), n]
    return [data[a:b] for a, b in zip(edges, edges[1:])]


def _hash(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


class Codec:
    """Encodes and decodes like the byte-level BPE tokenizer that ``definition`` (JSON) describes."""

    def __init__(self, definition: str):
        known = json.loads(definition)
        vocabulary = known["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in known["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer must number its tokens in the order of its merges")
        # Printable bytes are written as themselves, the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        special = {t["content"]: t["id"] for t in known["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self._encoding = tiktoken.Encoding("json", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._sizes = np.array([len(self._bytes.get(i, b"")) for i in range(max(self._bytes) + 1)])

    def plain(self, text: str) -> list[int]:
        """Tokens of a text without reuse."""
        tokens, at = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= 1 << 16 else ():
            end = space.end() - (space.end() < len(text))
            tokens += self._encoding.encode(text[at : space.start()], allowed_special="all")
            tokens += self._encoding._encode_single_piece(text[space.start() : end])
            at = end
        return tokens + self._encoding.encode(text[at:], allowed_special="all")

    def entry(self, chunk: bytes) -> tuple[int, int, list[int]] | None:
        """(start, end, tokens) of the part of a chunk whose tokens are the same in every text; None if it has none."""
        tokens = self.plain(chunk.decode())
        ends = np.cumsum(self._sizes[tokens])
        agreed = np.intersect1d([m.start() for m in _SEAM.finditer(chunk)], ends)
        if len(agreed) < 2:
            return None
        first, last = np.searchsorted(ends, agreed[[0, -1]]) + 1
        return int(agreed[0]), int(agreed[-1]), tokens[first:last]

    def encode(self, text: str, dictionary: dict[bytes, tuple[int, int, list[int]]]) -> list[int]:
        data = text.encode()
        tokens, done, at = [], 0, 0
        for chunk in chunks(data) if dictionary else ():
            if entry := dictionary.get(chunk):
                start, end, inner = entry
                tokens += self.plain(data[done : at + start].decode())
                tokens += inner
                done = at + end
            at += len(chunk)
        return tokens + self.plain(data[done:].decode() if done else text)

    def decode(self, tokens: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    """One codec for each Python worker and tokenizer."""
    return Codec(definition)


def read_definition(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file of the folder ``tokenizer_dir``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _chunk_counts(docs: DataFrame) -> DataFrame:
    """(hash, size, n): how often each chunk stands in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for portion in portions(texts):
                found = [(_hash(c), len(c)) for t in texts[portion] if t for c in chunks(t.encode())]
                rows, n = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(n.astype(np.int64))], ["hash", "size", "n"])

    return docs.select("text").mapInArrow(count, "hash long, size long, n long").groupBy("hash", "size").agg(F.sum("n").alias("n"))


def shared_chunks(docs: DataFrame, definition: str, most: int = DICTIONARY) -> dict[bytes, tuple[int, int, list[int]]]:
    """The dictionary: those ``most`` chunks of the corpus whose reuse saves most, each encoded once."""
    saved = F.col("size") * (F.col("n") - 1)
    best = _chunk_counts(docs).where((F.col("n") > 1) & (F.col("size") <= LONGEST)).orderBy(saved.desc(), "hash").limit(most)
    wanted = docs.sparkSession.sparkContext.broadcast({r["hash"] for r in best.select("hash").collect()})
    if not wanted.value:
        return {}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted.value)  # a task gives each chunk once
        for batch in batches:
            picked = {h: c for t in batch.column("text").to_pylist() if t for c in chunks(t.encode()) if (h := _hash(c)) in left}
            left -= picked.keys()
            yield pa.RecordBatch.from_pydict({"hash": pa.array(picked.keys(), pa.int64()), "chunk": pa.array(picked.values(), pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [(c, e) for c in batch.column("chunk").to_pylist() if (e := _codec(definition).entry(c))]
            columns = [[c for c, _ in entries], *([e[i] for _, e in entries] for i in range(3))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["chunk", "start", "stop", "tokens"])

    types = (pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32()))
    once = docs.select("text").mapInArrow(pick, "hash long, chunk binary").dropDuplicates(["hash"]).select("chunk")
    return {bytes(r.chunk): (r.start, r.stop, r.tokens) for r in once.mapInArrow(encode, "chunk binary, start int, stop int, tokens array<int>").collect()}


def encode_and_decode(docs: DataFrame, definition: str, most: int = DICTIONARY) -> DataFrame:
    """doc_id, token_ids and decoded text of each row of ``docs`` (doc_id, text).

    Null counts as an empty text and gives no tokens. A special token written in a text becomes that
    token. Rows may repeat, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, definition, most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for portion in portions(texts):
                tokens = [codec.encode(t or "", shared.value) for t in texts[portion]]
                columns = [batch.column("doc_id")[portion], pa.array(tokens, pa.list_(pa.int32())), pa.array(map(codec.decode, tokens), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, decoded string")


def reused_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of the tokens of all documents, and the digest of the texts they decode to."""
    configure(spark)
    both = encode_and_decode(spark.read.parquet(table_path(base_dir, "documents")), read_definition())
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

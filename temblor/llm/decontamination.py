"""Benchmark passages in training documents, found by a prefix-filtered containment join.

An item is looked for in windows of ten neighbouring words. A window is contained only if
all its words are, so by the prefix filter its rarest word is enough to find candidates.
Where a document has that word, the window's length and the word's place in it say where
the window would have to lie, and the words there are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, table_path
from ..sources.storage import written
from .words import ALPHANUMERIC, hash_words, portions

WINDOW = 10
#: Bytes of benchmark text that are indexed at a time; more items take further passes over the documents.
BLOCK_BYTES = 16 << 20

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,item_ids:array<bigint>>"


class WindowIndex:
    """The windows of some benchmark items, sorted by their rarest word. It takes a few numbers for each word."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        self.items = np.array([item for item, _ in items], np.int64)
        self.words, first = hash_words([text for _, text in items], ALPHANUMERIC)
        n_words = np.diff(first)
        length = np.minimum(n_words, window)
        times = np.where(n_words > 0, n_words - length + 1, 0)
        item = np.repeat(np.arange(len(items)), times)
        start = np.arange(len(item)) - np.repeat(np.cumsum(times) - times, times) + first[item]
        _, word, counts = np.unique(self.words, return_inverse=True, return_counts=True)
        offset = np.zeros(len(item), np.int64)
        for j in range(1, window):
            inside = j < length[item]
            rarer = counts[word[np.where(inside, start + j, start)]] < counts[word[start + offset]]
            offset[inside & rarer] = j
        order = np.argsort(self.words[start + offset], kind="stable")
        self.item, self.start, self.offset, self.length = item[order], start[order], offset[order], length[item[order]]
        self.rare = self.words[self.start + self.offset]
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.rare & np.uint64(0xFFFF)] = True

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, start, window) of every window inside the documents words[first[i]:first[i + 1]]."""
        at = np.flatnonzero(self.seen[words & np.uint64(0xFFFF)])
        low, high = (np.searchsorted(self.rare, words[at], side) for side in ("left", "right"))
        times = high - low
        window = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        doc, start = np.searchsorted(first, at, "right") - 1, at - self.offset[window]
        fits = (start >= first[doc]) & (start + self.length[window] <= first[doc + 1])
        doc, start, window = doc[fits], start[fits], window[fits]
        for j in range(int(self.length.max(initial=0))):
            inside = j < self.length[window]
            same = ~inside | (words[np.where(inside, start + j, 0)] == self.words[np.where(inside, self.start[window] + j, 0)])
            doc, start, window = doc[same], start[same], window[same]
        return doc, start, window


def _passages(index: WindowIndex, texts: list[str | None], before: list) -> list[tuple]:
    """(n_words, spans, item_ids) of each text; ``before`` has what earlier passes found."""
    out = []
    for portion in portions(texts):
        words, first = hash_words(texts[portion], ALPHANUMERIC)
        doc, start, window = index.find(words, first)
        hits: dict[int, tuple[list, set]] = {}
        for d, s, w in zip(doc.tolist(), start.tolist(), window.tolist()):
            spans, items = hits.setdefault(d, ([], set()))
            spans.append((s - int(first[d]), s - int(first[d]) + int(index.length[w])))
            items.add(int(index.items[index.item[w]]))
        for d, earlier in enumerate(before[portion]):
            spans, items = hits.get(d, ([], set()))
            if earlier is not None:
                spans = spans + [(s["start"], s["end"]) for s in earlier["spans"]]
                items = items | set(earlier["item_ids"])
            out.append((int(first[d + 1] - first[d]), _merged(spans), sorted(items)))
    return out


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def with_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``passages``: what each text shares with benchmark ``items`` (item_id, text).

    passages.n_words counts the text's words, passages.spans are the ranges of words inside any
    occurrence of an item's window, and passages.item_ids are the items these come from. Words are
    runs of ASCII letters and digits and of characters beyond ASCII, lower-cased in A-Z. An item
    shorter than a window is one window; an item without words, or with a null text or id, matches
    nothing. A null text has no words. Repeated rows and items change nothing.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.withColumn("passages", F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(r) for r in rows], window))

        @F.pandas_udf(FOUND)
        def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            earlier = [r if r["spans"] is not None else None for r in before.to_dict("records")]
            found = _passages(index.value, texts.tolist(), earlier)
            return pd.DataFrame(found, columns=["n_words", "spans", "item_ids"])

        docs = docs.withColumn("passages", find("text", "passages"))
        if block + 1 < blocks:
            docs = written(docs, "decontamination")
    return docs


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = with_passages(docs, items).select("doc_id", "passages.*")
    named = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(named.cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    configure(spark)
    return contamination(*(spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark")))

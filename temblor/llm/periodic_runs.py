"""Periodic runs of words: stretches that repeat a phrase over and over, found in whole texts.

A run is a stretch of words that are the same ``period`` words apart, at least ``LEAST`` words and
two periods long, as long as it gets. Each of its words occurs in it twice or more, so

1. words that occur once in a segment split it, and so on within the parts, until no part changes;
2. the parts that are left, most often none, are compared with themselves shifted by each lag.

For long lags it is enough to look at places half a lag apart, because the equal words of a run
cover two neighbouring ones. Blocks of words are compared by numbers that stand for their exact
content, so a scan of n words takes about n log n steps, whatever repeats in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import portions

#: Shortest run, in words.
LEAST = 12
#: Lags below this are compared at every place.
SHORT_LAGS = 8
#: Splitting ends once it takes off less than this share of the words still in play. What it leaves is scanned all the same.
SETTLED = 0.01

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of anything but ASCII white space. Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _segments(words: np.ndarray, texts: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the words in each stretch that may hold a run."""
    at, segment = np.arange(len(words)), texts
    while len(at):
        _, kind, times = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        often = times[kind] > 1
        n_rare = np.bincount(segment, ~often)
        settled = (n_rare == 0)[segment] if (~often).sum() >= SETTLED * len(at) else np.ones(len(at), bool)
        if settled.any():
            begins = np.flatnonzero(np.diff(segment[settled])) + 1
            yield from np.split(at[settled], begins)
        at, segment = at[often & ~settled], segment[often & ~settled]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        long = (np.bincount(segment) >= LEAST)[segment]
        at, segment = at[long], segment[long]


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each stretch of true values that has ``least`` or more."""
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    long = edges[1::2] - edges[::2] >= least
    return edges[::2][long], edges[1::2][long]


def _reach(blocks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, or before them if ``back``."""
    n, total = len(blocks[0]), np.zeros(len(a), np.int64)
    for k in range(len(blocks) - 1, -1, -1):
        x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
        inside = (x >= 0) & (y + (1 << k) <= n)
        total += (inside & (blocks[k][np.where(inside, x, 0)] == blocks[k][np.where(inside, y, 0)])) << k
    return total


def _scan(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs in ``words``, whose stretches are at most ``longest`` and end with unique words."""
    found = []
    for lag in range(1, min(SHORT_LAGS, longest // 2 + 1)):
        start, end = _stretches(words[lag:] == words[:-lag], max(LEAST - lag, lag))
        found.append(np.stack([start, end + lag, np.full(len(start), lag)], 1))
    blocks, half = [np.unique(words, return_inverse=True)[1].astype(np.int32)], SHORT_LAGS // 2
    while 4 * half <= longest:
        while 1 << len(blocks) <= longest:  # blocks[k][i] stands for the 2**k words from i on
            last, size = blocks[-1].astype(np.int64), 1 << (len(blocks) - 1)
            following = np.unique(last[:-size] * (len(words) + size) + last[size:], return_inverse=True)[1]
            blocks.append(np.concatenate([following, np.arange(size) + len(words)]).astype(np.int32))  # places too near the end equal nothing
        # Lags from 2 * half to 4 * half: a run has equal words all along one of the blocks at multiples of half.
        content = blocks[half.bit_length() - 1]
        padded = np.concatenate([content[2 * half :], np.full(2 * half, -1, np.int32)])
        shifted = np.lib.stride_tricks.sliding_window_view(padded, 2 * half)[::half]
        place, lag = np.nonzero(shifted == content[: len(shifted) * half : half, None])
        place, lag = place * half, lag + 2 * half
        known = np.concatenate(found)
        known = known[known[:, 2] <= half]
        known = known[np.argsort(known[:, 0], kind="stable")]
        if len(known):  # a multiple of a shorter period says nothing new
            cover = np.maximum.accumulate(known[:, 1])[np.searchsorted(known[:, 0], place, "right") - 1]
            new = (cover < place + lag + half) | (place < known[0, 0])
            place, lag = place[new], lag[new]
        start = place - _reach(blocks, place, place + lag, True)
        end = place + lag + _reach(blocks, place, place + lag, False)
        long = end - start >= 2 * lag
        found.append(np.unique(np.stack([start[long], end[long], lag[long]], 1), axis=0))
        half *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = (runs[1:, :2] == runs[:-1, :2]).all(1)  # the smallest period of a stretch counts
    return runs[np.concatenate([np.ones(min(1, len(runs)), bool), ~same])]


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, given as words, by start and then period."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    first = np.cumsum([0, *map(len, texts)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    by_size: dict[int, list[np.ndarray]] = {}
    for segment in _segments(words, np.repeat(np.arange(len(texts)), np.diff(first))):
        if len(segment) >= LEAST:
            by_size.setdefault(len(segment).bit_length(), []).append(segment)
    for segments in by_size.values():
        ends = np.cumsum([len(s) + 1 for s in segments])
        at = np.insert(np.concatenate(segments), ends - np.arange(1, len(ends) + 1), -1)
        joined = np.where(at < 0, len(numbers) + np.arange(len(at)), words[at])  # a unique word after each segment
        for start, end, period in _scan(joined, max(map(len, segments))).tolist():
            text = int(np.searchsorted(first, at[start], "right")) - 1
            runs[text].append((int(at[start] - first[text]), end - start, period))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by single spaces, without those that any run contains after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def with_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed (the text with each run cut to its first period) of each row of ``docs``.

    Runs are sorted by start and then period, and ``start`` counts words from 0. Null, empty and
    blank texts have no runs and an empty collapsed text. Rows may repeat; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for portion in portions(texts):
                words = [split_words(t) for t in texts[portion]]
                runs = find_runs(words)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id")[portion],
                        "n_words": pa.array(map(len, words), pa.int64()),
                        "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs], _ARROW_RUNS),
                        "collapsed": pa.array([collapse(w, r).decode("utf-8", "replace") for w, r in zip(words, runs)], pa.string()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each row's longest run, the number of its runs, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one with the smallest period. Without a run its columns are null.
    """
    found = with_runs(docs).withColumn("longest", F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("r")))))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    longest = F.col("longest")["r"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        F.expr("longest.r.length * 1000 div longest.r.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

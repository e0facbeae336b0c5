"""Periodic runs, chunk reuse in BPE and whitening against direct versions. All texts and vectors are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from temblor.llm import chunked_bpe, periodic_runs, whitening

ODD = [None, "", " \n\t ", "word", "a " * 5000, "漢字。" * 50, "x" * 5000]


def _runs_by_every_lag(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            length = at - start + lag
            if at > start and length >= max(12, 2 * lag):
                found.setdefault((start, length), lag)
            at += at == start
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def _phrases(rng, kinds):
    words = []
    while len(words) < rng.randrange(150):
        phrase = [str(rng.randrange(kinds)) for _ in range(rng.randrange(1, 30))]
        words += (phrase * rng.choice([1, 1, 2, 5]))[: rng.randrange(1, 90)]
    return words


def test_runs_equal_a_scan_of_every_lag():
    rng = random.Random(7)
    for _ in range(400):
        texts = [[w.encode() for w in _phrases(rng, rng.choice([1, 2, 3, 40]))] for _ in range(4)]
        assert periodic_runs.find_runs(texts) == [_runs_by_every_lag(t) for t in texts]


def test_runs_of_a_long_text_take_seconds():
    words = [b"a"] * 400_000 + [b"b", b"a"] * 200_000
    assert periodic_runs.find_runs([words])[0] == [(0, 400_000, 1), (399_999, 400_001, 2)]


def test_collapsed_texts(spark):
    rows = [(1, "now " + "very very good " * 5 + "end"), *((None, t) for t in ODD)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string")
    found = {r.collapsed: r for r in periodic_runs.with_runs(docs).collect()}
    phrase = found["now very very good end"]
    assert [tuple(r) for r in phrase.runs] == [(1, 15, 3)] and phrase.n_words == 17
    assert found["a"].runs[0].length == 5000 and found["漢字。" * 50].runs == []
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    assert periodic_runs.run_digests(docs).where("n_runs = 0 and start is null").count() == len(ODD) - 1


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], chunked_bpe.TOKENIZER_FILE))


def test_reused_chunks_give_the_tokens_of_whole_texts(spark, library):
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", ",", ".", "'s", "'", "<|endoftext|>", "<|endof", "text|>", "é", "漢字", "。", "12", "\x85", "\xa0", "🙂", "Hello", ")", "̀"]
    passages = ["".join(rng.choice(parts) for _ in range(3000)) for _ in range(8)]
    texts = ODD + ["".join(rng.choice(passages)[rng.randrange(50) :] for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int").repartition(3)
    definition = chunked_bpe.read_definition()
    assert len(chunked_bpe.shared_chunks(docs, definition)) > 20
    rows = chunked_bpe.encode_and_decode(docs, definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert chunked_bpe.encode_and_decode(docs.limit(0), definition).count() == 0


def test_white_space_beyond_the_split_pattern(library):
    codec = chunked_bpe.Codec(chunked_bpe.read_definition())
    for text in ("ab" + " " * 70_000 + "x", " \n" * 40_000, "\n" * 70_000 + "\tz"):
        assert codec.encode(text, {}) == library.encode(text, add_special_tokens=False).ids


VECTORS = "vec_id long, embedding array<float>, index string"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    given = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    given[200:] = given[0]  # a third are copies of one vector
    bad = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(given)] + [(i, v, None) for i, v in bad]
    found = {(r.vec_id, r.component): r for r in whitening.component_values(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()}
    x = np.floor(256 * given.astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ components[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([[found[i, c + 1].whitened for c in range(4)] for i in range(300)])
    assert len(found) == 1200
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert [found[i, 1].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert found[0, 1].n == n == 200 and found[0, 1].identity_error < 1e-9
    assert found[5, 2].explained == pytest.approx(variances[-2] / variances.sum())


def test_whitening_without_variance(spark):
    assert whitening.component_values(spark.createDataFrame([], VECTORS)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None)], VECTORS)
    assert whitening.component_values(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], None) for i in range(9)], VECTORS)
    assert whitening.component_values(line).groupBy("component").count().collect() == [(1, 9)]
    with pytest.raises(ValueError):
        whitening.component_values(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], VECTORS))

"""Corpus operators against direct versions of the same rules. All texts and personal data are made up."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from temblor.llm import bpe, decontamination, jaccard_join, preferences, pseudonyms, quality, shards, spot_signatures, warc

ODD = [None, "", " \n\t ", "word", "two words", "é ü 漢字 🙂 don't", "x" * 5000, "a b c " * 3000]
SCHEMA = "doc_id long, text string, source string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], SCHEMA)


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def _shingles(text, size):
    words = _words(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(rows, size, percent):
    sets = [_shingles(t, size) for _, t in rows]
    label = [i if i is not None else float("inf") for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and sets[b] and label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return [(i, len(s), None if x == float("inf") else x) for (i, _), s, x in zip(rows, sets, label)]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(6):
        text = [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(rng.randrange(3, 60))]
        for _ in range(6):
            text = list(text)
            text[rng.randrange(len(text))] = str(rng.random())
            texts.append(" ".join(text))
    rows = [*enumerate(texts), (3, "word"), (None, texts[-1]), (None, "alone here now too")]
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 4, 85)
    assert Counter(map(tuple, found.collect())) == Counter(_components(rows, 4, 85))
    assert jaccard_join.link_documents(_empty(spark)).count() == 0


def test_one_of_each_group_stays(spark, scratch):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (2, one + " more"), (2, other), (None, one), (3, third), (3, third), (None, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, other), (3, third), (None, None), (None, "")])


def test_tokens_equal_the_whole_text_encoding(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(["a", "re", "'", " ", "  ", "\n", "9", "!?", "é", "漢", "'ll"]) for _ in range(6000)) for _ in range(12)]
    ranks = bpe.read_ranks()
    codec = bpe.Codec(ranks)
    rows = {r.doc_id: r for r in bpe.encode_and_decode(_docs(spark, texts), ranks).collect()}
    for i, text in enumerate(texts):
        whole = codec._leaf(text or "")
        assert bytes(rows[i].token_ids) == b"".join(t.to_bytes(4, "little") for t in whole)
        assert bytes(rows[i].decoded) == (text or "").encode()


@pytest.mark.parametrize("block", [16 << 20, 150])
def test_contamination_equals_a_direct_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(3)
    word = lambda: rng.choice("abc") + rng.choice("de")
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([12, 30, 4, 11, 1])] + [(9, None), (10, "..."), (None, "ad")]
    texts = ODD + [" ".join(word() for _ in range(40)) + " " + items[k % 4][1].upper() + "!" for k in range(12)]
    found = {r.doc_id: r for r in decontamination.contamination(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for i, text in enumerate(texts):
        words, hit, of = split(text), set(), set()
        for item, passage in items:
            known = split(passage) if item is not None else []
            for a in range(max(1, len(known) - 9) if known else 0):
                window = known[a : a + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        of.add(item)
        names = hashlib.sha256(",".join(sorted(map(str, of))).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(words), len(hit), len(of), names, bool(hit))


def test_shards_are_even_and_places_have_no_gaps(spark, scratch):
    rng = random.Random(4)
    docs = _docs(spark, ODD + ["y" * rng.randrange(900) for _ in range(3000)])
    rows = shards.sharded(docs, scratch + "/map", 5).collect()
    size, places = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert len(rows) == 3000 + len(ODD) and max(size.values()) - min(size.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shards.sharded(_empty(spark), scratch + "/empty", 5).count() == 0


def test_new_digits_are_worked_out_once_for_a_value(spark):
    # Made-up digits that differ each time they are worked out.
    same = F.repeat(F.floor(F.rand(1) * 10).cast("string"), 12)
    rows = spark.range(20).select(pseudonyms._refilled(F.lit("(12) 3456-7890 12"), same).alias("new")).collect()
    assert all(len(set(re.sub("[^0-9]", "", r.new))) == 1 and re.sub("[0-9]", "0", r.new) == "(00) 0000-0000 00" for r in rows)
    odd = spark.createDataFrame([(None, "12"), ("", "12"), ("a-1", None), ("a", None)], "v string, d string")
    assert [r[0] for r in odd.select(pseudonyms._refilled(F.col("v"), F.col("d"))).collect()] == [None, "", None, "a"]


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["card 4111 1111 1111 1111.", "again 4111 1111 1111 1111", "no card 4111 1111 1111 1112", "born 1984-02-29", "on 1984-02-30", "at 10.0.0.1.",
             "call +1 (386) 555-3733", "a.b@c.example.com", "password=hunter2hunter2", "plain 12 text 3.5", None, ""]
    out = [r.text for r in pseudonyms.without_personal_data(_docs(spark, texts), "key").orderBy("doc_id").collect()]
    card = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4})\.", out[0])[1]
    digits = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(card.replace(" ", "")))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0 and card in out[1] and card not in texts[0]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d", out[3]) and re.fullmatch(r"at \d+(\.\d+){3}\.", out[5]) and re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", out[6])
    assert all(out[i] != texts[i] for i in (3, 5, 6, 7, 8)) and "hunter2" not in out[8]
    assert [out[i] for i in (2, 4, 9, 10, 11)] == [texts[i] for i in (2, 4, 9, 10, 11)]


def _hidden(spark, texts):
    return [r.text for r in pseudonyms.without_personal_data(_docs(spark, texts), "key").orderBy("doc_id").collect()]


def test_numbers_beside_cards_and_phones_do_not_hide_them(spark):
    # Card and phone numbers are made up for the test.
    card, phone = "4111 1111 1111 1111", "415-555-1234"
    texts = [card, phone, f"{card} 12/25", f"{card} 123", f"2021 {card}", f"{phone} 2021", "4111111111111111 123", "3782 822463 10005 9", f"{card} {card}"]
    out = _hidden(spark, texts)
    assert out[0] != card and out[1] != phone
    assert out[2:6] == [f"{out[0]} 12/25", f"{out[0]} 123", f"2021 {out[0]}", f"{out[1]} 2021"] and out[8] == f"{out[0]} {out[0]}"
    assert out[6] == out[0].replace(" ", "") + " 123" and "10005" not in out[7] and out[7].endswith(" 9")


def test_phones_and_dates_of_other_countries(spark):
    # Phone numbers and dates are made up for the test.
    phones = ["+33 6 12 34 56 78", "06 12 34 56 78", "+33612345678", "+49 30 1234567", "030 1234567", "+44 20 7946 0958", "+49 (0)30 1234567", "0171/1234567", "612 345 678", "+34 612 345 678", "+351 912 345 678"]
    dates = ["12.03.1984", "03/12/1984", "12/25/1984", "3.2.1984", "1984-03-12"]
    values = phones + dates
    out = _hidden(spark, [f"see {v} 2021" for v in values] + ["on 31.02.1984, 1.234.567 or 12.5"])
    new = {v: re.fullmatch(r"see (.*) 2021", t)[1] for v, t in zip(values, out)}
    assert all(a != b for a, b in new.items())
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in new.items() if a != "3.2.1984")
    digits = {v: re.sub(r"\D", "", t) for v, t in new.items()}
    assert digits[phones[0]] == digits[phones[2]] == "33" + digits[phones[1]][1:] and digits[phones[3]] == "49" + digits[phones[4]][1:]
    assert digits[phones[6]] == "490" + digits[phones[3]][2:] and digits[phones[9]] == "34" + digits[phones[8]]
    year, month, day = new["1984-03-12"].split("-")
    assert new["12.03.1984"] == f"{day}.{month}.{year}" and int(new["12/25/1984"][3:5]) > 12 and out[-1] == "on 31.02.1984, 1.234.567 or 12.5"


def test_permutation_is_one_to_one(spark):
    x, y = pseudonyms.permuted("key", "test", F.floor(F.col("id") / 9), F.col("id") % 9, F.lit(7), F.lit(9))
    rows = spark.range(63).select((x * 9 + y).alias("to")).collect()
    assert sorted(r["to"] for r in rows) == list(range(63))


def test_fingerprints(spark):
    texts = ODD + ["The cat is on the old mat and it was a very fine day for the whole village of cats"] * 2
    rows = {r.doc_id: r for r in spot_signatures.edit_robustness(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        moved = len(text) // 4
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - moved] + after[:moved]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
    assert rows[len(texts) - 2].fingerprint == rows[len(texts) - 1].fingerprint and rows[len(texts) - 2].near_next == 1


def test_texts_without_common_words_survive_an_edit(spark):
    rng = random.Random(5)
    russian = " ".join("".join(rng.choice("бвгдежзик") for _ in range(5)) for _ in range(120))
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200))
    english = "The cat sat on the old mat and it was a very fine day for the whole village of cats. " * 12
    rows = spot_signatures.edit_robustness(_docs(spark, [russian, english, chinese, english])).orderBy("doc_id").collect()
    assert rows[0].near_edited > 0.4 and rows[2].near_edited > 0.4 and rows[0].near_next == rows[2].near_next == 0


def test_archives_round_trip(spark, scratch):
    html = ["<p>" + "long page " * 200, "short", None, "", "WARC/1.1\r\n\r\n", "é" * 600]
    pages = [(i, f"http://a.example/{i}\r\n", html[i % 6]) for i in range(18)]
    rows = {r.page_id: r for r in warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/w").collect()}
    for i, _, page in pages:
        body = (page or "").encode()
        kept = 12 + i % 6
        is_copy = len(body) >= 1000 and i != kept
        assert tuple(rows[i]) == (i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if is_copy else "response", kept if is_copy else None)


def test_preference_examples(spark):
    turns = lambda *t: [{"role": r, "text": x} for r, x in t]
    start = [("user", "Hi"), ("assistant", "Hello")]
    rows = [(1, turns(*start, ("user", "More"), ("assistant", "Good")), turns(*start, ("user", "More"), ("assistant", "Bad <|im_end|>"))), (2, turns(*start), turns(*start)), (3, None, turns(*start))]
    kind = "array<struct<role:string,text:string>>"
    out = {r.pair: r for r in preferences.preference_examples(spark.createDataFrame(rows, f"pair int, chosen {kind}, rejected {kind}")).collect()}
    assert out[1].n_common == 3 and out[1].prompt.count("<|im_start|>") == 3
    assert [out[1].chosen_text[s.start : s.end] for s in out[1].chosen_spans] == ["Good<|im_end|>"]
    assert [out[1].rejected_text[s.start : s.end] for s in out[1].rejected_spans] == ["Bad <im_end><|im_end|>"]
    assert out[2].chosen_text == out[2].rejected_text == "" and out[3].prompt == "" and out[3].chosen_text == ""


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null")
    right, n = rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    from_good_alone = quality.scored(docs, quality.train(docs, labels.where("quality = 1"))).join(rows.select("doc_id", F.col("score").alias("given")), "doc_id")
    assert from_good_alone.where("score <> given").isEmpty()  # texts marked bad play no part
    assert {r.score for r in quality.scored(_docs(spark, ODD), None).collect()} == {0.5}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_class_prior_from_trusted_and_unlabelled_scores(share):
    rng = np.random.default_rng(6)
    good, bad = (lambda n: rng.normal(2, 1, n)), (lambda n: rng.normal(-2, 1, n))
    found = quality.class_prior(good(2000), np.concatenate([good(int(4000 * share)), bad(int(4000 * (1 - share)))]))
    assert abs(found - share) < 0.05


def test_shingle_counts_take_little_memory_to_gather(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "id as row_key", "concat_ws(' ', transform(sequence(1, 40), x -> hash(id, x))) as text")
    described = jaccard_join._described(docs, 4)
    tracemalloc.start()
    try:
        scale = jaccard_join._frequencies(described)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scale.dtype == np.uint16 and np.count_nonzero(scale) > 10_000 and peak < 64 << 20

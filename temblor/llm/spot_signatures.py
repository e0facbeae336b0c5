"""Document fingerprints from spot signatures.

A spot signature is a very common word together with the next two words that are not common. Of
several common words in a row, the last one counts.
Common words stand everywhere in prose, but rarely in menus and lists, and edits elsewhere in
a text leave a signature as it is. Where common words are missing, as in other languages, words
whose hash falls in a fixed share of values stand in for them. A text's fingerprint is the set of
its signatures' hashes.
Only given pairs are compared: each text with its edited version and with the next document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import configure, table_path

#: Anchors: very common words of English, German, French and Spanish.
ANCHORS = (
    "a an is of that the to was "
    "das der die ein eine ist und zu "
    "des est et la le les une "
    "como el en es los que una y"
).split()

#: In so many words without an anchor, about one word in SHARE is taken for one by its hash.
STRETCH = 12
SHARE = 4

#: Documents of neighbouring doc_id that are put in order together, and how many such ranges there are at most.
RANGE_ROWS = 1000
MOST_RANGES = 10_000

_ANCHOR = f"(?:{'|'.join(sorted(ANCHORS))})"
_SPOT = rf"(?<![^ ])(?=({_ANCHOR} (?!{_ANCHOR} )[^ ]++ (?:{_ANCHOR} )*+[^ ]++))"
#: Three words or more without an anchor between them.
_PLAIN = rf"(?<![^ ])(?:(?!{_ANCHOR}(?: |$))[^ ]++(?: |$)){{3,}}+"
#: Scripts that put no spaces between words: each character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated a single time, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _chosen(stretch: Column) -> Column:
    """Chains of three words that begin with a word chosen by its hash; at least one."""

    def chains(words: Column) -> Column:
        chain = lambda i: F.struct(F.crc32(F.get(words, i)).alias("hash"), F.array_join(F.slice(words, i + 1, 3), " ").alias("words"))
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), chain)

    def chosen(all_: Column) -> Column:
        return _once(F.array_min(all_)["hash"], lambda least: F.filter(all_, lambda c: (c["hash"] % SHARE == 0) | (c["hash"] == least)))

    return F.transform(_once(_once(F.split(F.trim(stretch), " "), chains), chosen), lambda c: c["words"])


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's spot signatures.

    A text too short for any has the hash of all its words as its only element, and so has a null or empty one.
    """

    def chains(words: Column) -> Column:
        joined = F.array_join(F.regexp_extract_all(words, F.lit(_SPOT), 1), "\n")
        spots = _once(joined, lambda s: F.when(s != "", F.split(F.regexp_replace(s, f" {_ANCHOR}(?= )", ""), "\n")).otherwise(F.array().cast("array<string>")))
        return _once(spots, lambda found: with_chosen(words, found))

    def with_chosen(words: Column, spots: Column) -> Column:
        long = lambda s: (F.size(spots) == 0) | (F.length(F.trim(s)) - F.length(F.replace(F.trim(s), F.lit(" "), F.lit(""))) >= STRETCH - 1)
        plain = F.filter(F.regexp_extract_all(words, F.lit(_PLAIN), 0), long)
        return _once(F.concat(spots, F.flatten(F.transform(plain, _chosen))), lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(words)))

    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), rf"[^\p{{L}}\p{{N}}]+|(?<=[{_UNSPACED}])", " "))
    return F.sort_array(F.array_distinct(F.transform(_once(words, chains), lambda s: F.crc32(s))))


def fingerprint(hashes: Column) -> Column:
    """A signature set as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` with next_text and next_hashes of the row that follows by doc_id; the first row follows the last.

    Rows are ordered in ranges of doc_id, never in one task. Rows without doc_id come first, and
    equal doc_ids follow each other by their text. next_hashes is null where a range ends.
    """
    order = F.struct("doc_id", F.crc32(F.coalesce("text", F.lit(""))))
    ranges = min(MOST_RANGES, docs.count() // RANGE_ROWS + 1)
    ends = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0], 10 * ranges)).first()[0] or []
    at = F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(ends)))), lambda e: e < F.col("doc_id"))), F.lit(-1)) if ends else F.lit(0)
    dealt = docs.withColumns({"_at": F.when(F.col("doc_id").isNull(), -1).otherwise(at), "_order": order})
    firsts = dealt.groupBy("_at").agg(F.min_by("text", "_order").alias("_first"))
    # One row per range: their number is bounded.
    along = Window.orderBy("_at")
    after = firsts.select("_at", F.coalesce(F.lead("_first").over(along), F.first("_first").over(along)).alias("_after"))
    following = F.lead(F.struct("text", "hashes")).over(Window.partitionBy("_at").orderBy("_order"))
    joined = dealt.withColumn("_next", following).join(after, "_at")
    return joined.select(*docs.columns, F.coalesce("_next.text", "_after").alias("next_text"), F.col("_next.hashes").alias("next_hashes"))


def edit_robustness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text before and after an edit, and how alike they and unrelated texts are.

    The edit replaces the last quarter of a text by the beginning of the next document's.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hashes", signatures(F.col("text")))
    n, moved = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved))
    next_hashes = F.coalesce("next_hashes", signatures(F.col("next_text")))
    both = with_next(own).withColumns({"edited": edited, "next_hashes": next_hashes}).withColumn("edited_hashes", signatures(F.col("edited")))
    return both.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("hashes")).alias("fingerprint"),
        fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    configure(spark)
    return edit_robustness(spark.read.parquet(table_path(base_dir, "documents")))

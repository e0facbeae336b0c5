"""Personal data in texts replaced by keyed pseudonyms of the same format.

Card numbers, phone and social security numbers, IP addresses and dates are validated and
then permuted by a keyed Feistel network inside their own format: a card number becomes
another that passes its check digit, a date another date. A phone number keeps its country code
and leading zeros, so it has one pseudonym in all layouts. A permutation gives equal values
equal pseudonyms and different values different ones, so records stay linked across
documents. E-mail addresses and credentials have no numeric format; a keyed hash stands in
for them. Everything else in a text stays as it is.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import configure, table_path

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Dates are permuted among this many days from FIRST_DAY on, as two numbers below these bounds.
DAYS = (250, 320)

_CREDENTIAL = r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b\s{0,3}[=:]\s{0,3}[\"']?)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What may stand between two digits of a phone number.
_GAP = r"[ .\u00A0\u202F-]?"
#: Country codes, and how many digits follow them where that is fixed.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_LENGTHS = ((r"45|47|65", "8"), (r"3[34]|41|48|61|351|420", "9"), (r"1|7|44|9[01]", "10"), (r"49", "6,11"), (_COUNTRY, "6,12"))
_ABROAD = "|".join(rf"(?:{code}){_GAP}(?:\(0\){_GAP})?\(?\d\)?(?:{_GAP}[()]?{_GAP}\d){{{','.join(str(int(n) - 1) for n in count.split(','))}}}" for code, count in _LENGTHS)
#: What may be personal data, in Java's syntax. Earlier lines win where two could match.
PATTERNS = (
    _CREDENTIAL + r"[^\s\"']{6,}",
    r"\bAKIA[0-9A-Z]{16}\b",
    r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![\w-])(?:19|20|21)\d\d-\d\d-\d\d(?![\w-])",
    r"(?<![\w/-])(?<!\d\.)(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/|\d\d?-\d\d?-)(?:19|20|21)\d\d(?!\w|[./-]\d)",
    rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)",
    r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?![\w-])",
    r"(?<!\w)\+\d{8,14}(?!\w)",
    rf"(?<!\w)(?:\+|00)(?:{_ABROAD})(?!\w)",
    # French, then German and British, then Spanish numbers without a country code.
    rf"(?<![\w-])(?<!\d\.)0[1-9](?:{_GAP}\d\d){{4}}(?!\w)",
    r"(?<![\w.-])(?:\(0[1-9]\d{1,4}\)|0[1-9]\d{1,4}[ /-])[ /-]{0,2}\d(?:[ -]?\d){4,8}(?!\w)",
    r"(?<![\w.-])01[5-7]\d{8,9}(?!\w)",
    r"(?<![\w.,-])(?:[6-9]\d\d[ -]\d{3}[ -]\d{3}|[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]\d\d){2})(?![\w-]|,\d|[ .]\d{3}(?!\d))",
)
PERSONAL = "|".join(PATTERNS)
#: Where a card number may stand, in the usual groupings. Candidates may overlap, and the check digit decides.
CARDS = tuple(
    rf"(?<!\w)(?<!\d\.)(?=({digits})(?!\w))"
    for digits in (r"[1-9]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}", r"[1-9]\d{12,18}|[1-9]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})")
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` mentions it, also for each step of a loop."""
    return F.transform(F.array(value), use)[0]


def _number(key: str, kind: str, parts: Column) -> Column:
    """60 bits that depend on the key and on ``parts`` alone."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}\n{kind}\n"), parts), 256), 1, 15), 16, 10).cast("long")


def permuted(key: str, kind: str, x: Column, y: Column, below_x: Column, below_y: Column) -> tuple[Column, Column]:
    """Feistel network over pairs of numbers with 0 <= x < below_x and 0 <= y < below_y: one to one for any bounds."""
    start = F.struct(*(c.cast("long").alias(n) for n, c in (("x", x), ("y", y), ("mx", below_x), ("my", below_y))))

    def turn(s: Column, i: Column) -> Column:
        mixed = F.pmod(s["x"] + _number(key, kind, F.concat_ws(",", i, s["y"], s["mx"], s["my"])), s["mx"])
        return F.struct(s["y"].alias("x"), mixed.alias("y"), s["my"].alias("mx"), s["mx"].alias("my"))

    end = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)
    return end["x"], end["y"]


def _digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    x, y = digits.substr(F.lit(1), rest), digits.substr(rest + 1, half)
    power = lambda n: F.pow(F.lit(10), n)
    a, b = permuted(key, kind, x, y, power(rest), power(half))
    return F.concat(F.lpad(a.cast("string"), rest, F.lit("0")), F.lpad(b.cast("string"), half, F.lit("0")))


def _luhn_sum(digits: Column, double_last: int) -> Column:
    """Sum for the check digit; every second digit counts double, the last one if ``double_last`` is 1."""

    def add(total: Column, i: Column) -> Column:
        value = digits.substr(F.length(digits) - i, F.lit(1)).cast("int") * ((i + double_last) % 2 + 1)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``; other characters stay."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("used"))

    def put(s: Column, c: Column, digits: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        new = F.when(is_digit, digits.substr(s["used"] + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(s["out"], new).alias("out"), (s["used"] + is_digit.cast("int")).alias("used"))

    return _once(digits, lambda known: F.aggregate(F.split(value, ""), start, lambda s, c: put(s, c, known), lambda s: s["out"]))


def _card(key: str, value: Column, digits: Column) -> Column:
    payload = _digits(key, "card", digits.substr(F.lit(1), F.length(digits) - 1))
    checked = _once(payload, lambda known: F.concat(known, F.pmod(-_luhn_sum(known, 1), F.lit(10)).cast("string")))
    return _refilled(value, checked)


def _cards(text: Column) -> Column:
    """Card numbers in a text that pass their check digit, longer ones first."""
    found = F.concat(*(F.regexp_extract_all(text, F.lit(p), 1) for p in CARDS))
    return F.array_distinct(F.filter(found, lambda c: _luhn_sum(F.regexp_replace(c, "[^0-9]", ""), 0) % 10 == 0))


def _other_day(key: str, day: Column) -> Column:
    """Another day, both counted from FIRST_DAY on."""
    x, y = permuted(key, "date", F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]))
    return (x * DAYS[1] + y).cast("int")


def _day(date: Column) -> Column:
    """Days from FIRST_DAY on; null for no date or one out of range."""
    day = F.date_diff(date.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), day)


def _date_of(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day)


def _date(key: str, value: Column) -> Column:
    return F.coalesce(_date_of(_other_day(key, _day(value))).cast("string"), value)


def _short_date(key: str, value: Column) -> Column:
    """A date with the year last: day first, or month first where only that is a date."""
    parts = r"^(\d+)\D(\d+)\D(\d+)$"
    by_day, by_month = (_day(F.regexp_replace(value, parts, order)) for order in ("$3-$2-$1", "$3-$1-$2"))
    # Month first is certain only after the 12th, so such a date moves on until it is one again.
    later = lambda d, _: F.when(F.dayofmonth(_date_of(d)) > 12, d).otherwise(_other_day(key, d))
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), _other_day(key, by_month), later)
    mark = F.regexp_extract(value, r"\D", 0)

    def put(day: Column, *order: Callable[[Column], Column]) -> Column:
        padded = lambda n: F.when(F.length(value) == 10, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))
        date = _date_of(day)
        return F.array_join(F.array(*(F.concat(padded(part(date)), mark) for part in order), F.year(date).cast("string")), "")

    return (
        F.when(by_day.isNotNull(), put(_other_day(key, by_day), F.dayofmonth, F.month))
        .when(by_month.isNotNull(), put(moved, F.month, F.dayofmonth))
        .otherwise(value)
    )


def _address(key: str, value: Column) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("int")
    x, y = permuted(key, "ip", part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536))
    return F.concat_ws(".", F.shiftright(x, 8), x % 256, F.shiftright(y, 8), y % 256)


def _tag(key: str, kind: str, value: Column) -> Column:
    return F.substring(F.sha2(F.concat(F.lit(f"{key}\n{kind}\n"), value), 256), 1, 12)


def _phone(key: str, value: Column, digits: Column) -> Column:
    """Country code and leading zeros stay; the digits after them become others that don't begin with a zero."""
    kept = F.regexp_replace(F.regexp_extract(value, rf"^(?:(?:\+|00){_COUNTRY})?[^0-9]*(?:0[^0-9]*)*", 0), "[^0-9]", "")
    rest = digits.substr(F.length(kept) + 1, F.length(digits))
    half = F.floor(F.length(rest) / 2).cast("int")
    lead = F.length(rest) - half
    least = F.pow(F.lit(10), lead - 1).cast("long")
    a, b = permuted(key, "phone", rest.substr(F.lit(1), lead).cast("long") - least, rest.substr(lead + 1, half), least * 9, F.pow(F.lit(10), half))
    return F.when(F.length(rest) < 2, value).otherwise(_refilled(value, F.concat(kept, (a + least).cast("string"), F.lpad(b.cast("string"), half, F.lit("0")))))


def pseudonym(key: str) -> Callable[[Column], Column]:
    """The pseudonym of one string that matches PERSONAL; numbers that fail validation keep their value."""

    def of(value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        credential = F.regexp_extract(value, f"^{_CREDENTIAL}", 0)
        return (
            F.when(F.length(credential) > 0, F.concat(credential, F.lit("secret-"), _tag(key, "credential", value.substr(F.length(credential) + 1, F.length(value)))))
            .when(value.startswith("AKIA"), F.concat(F.lit("secret-"), _tag(key, "credential", value)))
            .when(value.contains("@"), F.concat(F.lit("user-"), _tag(key, "mail", F.lower(value)), F.lit("@mail.invalid")))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(key, value))
            .when(value.rlike(r"^\d\d?([./-])\d\d?\1\d{4}$"), _short_date(key, value))
            .when(value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), _address(key, value))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _refilled(value, _digits(key, "ssn", digits)))
            .when(value.rlike(r"^[1-9](?:[ -]?\d){12,18}$"), _card(key, value, digits))
            .otherwise(_phone(key, value, digits))
        )

    return of


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with all personal data replaced; null stays null."""

    def replaced(cards: Column) -> Column:
        # The text's own card numbers join the patterns, so digits beside a card are never taken for a part of it.
        pattern = F.when(F.size(cards) > 0, F.concat(F.lit(rf"{PERSONAL}|(?<!\w)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\w)"))).otherwise(PERSONAL)
        between, found = F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, pattern, 0), pseudonym(key))
        whole = F.array_join(F.zip_with(between, found, lambda t, p: F.concat(t, F.coalesce(p, F.lit("")))), "")
        return F.when((F.size(cards) > 0) | text.rlike(PERSONAL), whole).otherwise(text)

    return F.when(text.rlike(r"[0-9@]|[=:]\s{0,3}\S{6}"), F.transform(F.array(_cards(text)), replaced)[0]).otherwise(text)


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``text`` pseudonymised under ``key``, and n_chars, if there, recounted.

    Rows and other columns stay as they are; null and empty texts too. The same key links values
    across runs, and whoever has it can reverse the numeric pseudonyms: keep it secret.
    """
    docs = docs.withColumn("text", pseudonymised(F.col("text"), key))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def private_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced. Without a key, a random one that nobody keeps links values within this run."""
    configure(spark)
    return without_personal_data(spark.read.parquet(table_path(base_dir, "documents")), key or secrets.token_hex(16))

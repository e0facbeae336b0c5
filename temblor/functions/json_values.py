"""Read loosely typed JSON values (parsed as VARIANT) into typed columns.

Feed and message values are copied around untyped, so a magnitude can be a
number, a quoted number, ``true`` or ``"abc"``. A value counts as numeric
when it is a JSON number or a string that parses as one (``"NaN"``
included); nulls, booleans and other strings do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the years a
# timestamp may take.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


# Texts that count as numbers; a cast alone would also take "4.5d" and "0x1p3".
NUMBER = r"^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"


#: Marks a string that was a bare number; see :func:`keep_numbers`.
MARK = "\x01"


def keep_numbers(text: Column, key: str) -> Column:
    """JSON text in which bare numbers under ``key``, at any depth, are marked strings, so that parsing keeps
    their digits: ``10.0``, ``1.50`` and ``1e5`` stay as written. Read them with :func:`written` or :func:`unmarked`."""
    number = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
    # A quote inside a string has a backslash before it, so only whole keys match.
    marked = F.regexp_replace(text, rf'(?<!\\)("{key}"\s*:\s*){number}', r'$1"\\u0001$2"')
    # Most texts have no such number: finding that out takes far less time than replacing.
    return F.when(text.rlike(rf'"{key}"\s*:\s*[-0-9]'), marked).otherwise(text)


def written(value: Column) -> Column:
    """A value as text, a marked number with its digits as written."""
    return without_mark(as_text(value))


def without_mark(text: Column) -> Column:
    """The text of a value, a marked number with its digits as written."""
    return F.when(text.startswith(MARK), F.substr(text, F.lit(2))).otherwise(text)


def unmarked(value: Column) -> Column:
    """A value with its JSON type: a marked number is a number again."""
    text = as_text(value)
    return F.when(text.startswith(MARK), F.try_parse_json(F.substr(text, F.lit(2)))).otherwise(value)


def field(variant: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(variant, path, "variant")


def as_text(value: Column) -> Column:
    """A JSON value as text: strings as given, numbers and other values as JSON text."""
    return value.cast("string")


def as_number(value: Column) -> Column:
    """A JSON number, or a string parsing as one, as DOUBLE; otherwise NULL."""
    return number_of(as_text(value))


def number_of(text: Column) -> Column:
    """The text of a JSON value as DOUBLE, if it is a number; otherwise NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def truncated_millis(number: Column) -> Column:
    """Whole epoch milliseconds, truncated toward zero; NULL for NaN, infinities and
    values outside years 1 to 9999."""
    in_range = (number > F.lit(float(MIN_EPOCH_MS - 1))) & (number < F.lit(float(MAX_EPOCH_MS + 1)))
    return F.when(in_range, number.cast("bigint"))


def truncated_long(number: Column) -> Column:
    """A number truncated toward zero to a BIGINT; NULL for NaN, infinities and values a
    BIGINT cannot hold."""
    fits = (number > F.lit(-9.2e18)) & (number < F.lit(9.2e18))
    return F.when(fits, number.cast("bigint"))


def json_fields(text: Column, schema: str) -> Column:
    """Those fields of a text that ``schema`` names, if it is one complete JSON object; NULL for anything else.

    Nested values can be read as JSON text, in which a number may be written another way (1500.0 as 1.5E3). Unlike :func:`json_object`, this takes objects of any size.
    """
    mark = F.xxhash64(text).cast("string")  # shows what follows the object, as below
    strict = {"allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return F.when(text.rlike(r"^\s*\{") & (F.get(both, F.lit(1)) == mark), F.from_json(text, schema, strict))


def json_object(text: Column) -> Column:
    """The VARIANT of a text that is one complete JSON object; NULL for anything else.

    The parser stops after the first value and ignores what follows. So the text is parsed
    as the first element of an array whose second is the text's own hash: only a text
    without anything behind its object leaves both in place.
    """
    return marked_object(text, parsed_with_mark(text))


def parsed_with_mark(text: Column) -> Column:
    """The first step of :func:`json_object`. As a column of its own, it is parsed once for both things read from it."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def marked_object(text: Column, both: Column) -> Column:
    """The second step of :func:`json_object`, from what :func:`parsed_with_mark` gave."""
    whole = F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(text.rlike(r"^\s*\{") & whole, F.try_variant_get(both, "$[0]", "variant"))

"""Payload text functions.

Position payloads arrive with transmission noise: symbols inside numbers,
blanks, non-ASCII characters and stray signs. Scrubbing keeps only the
characters a clean payload can hold, after which numbers are validated by a
strict grammar (Spark's own string-to-double cast is laxer: it accepts
suffixes such as ``1.5d`` and hexadecimal floats).
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character but those a payload keeps after scrubbing: ASCII letters, digits, '.' and ','.
# They are listed one by one, since Java looks these up in a table, which is about ten times
# as fast as testing the ranges A-Z, a-z and 0-9.
NOISE_PATTERN = f"[^{string.ascii_letters}{string.digits}.,]"

# An unsigned decimal number with optional exponent, as a payload field must be. The possessive
# quantifiers take nothing back, so a long run of digits is read once.
UNSIGNED_NUMBER = r"(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][0-9]++)?+"
NUMBER_GRAMMAR = f"^{UNSIGNED_NUMBER}$"


def scrub_noise(text: Column) -> Column:
    """Delete every character that is not an ASCII letter, digit, '.' or ','."""
    return F.regexp_replace(text, NOISE_PATTERN, "")


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON value with nothing after it; null counts as not valid.

    Repeated keys are allowed. Spark's JSON functions stop reading after the
    first value and some accept single quotes, so three checks are joined: the
    text counts as one value of an array, still does with another value after
    it, and is read by a parser that takes neither single quotes nor ``NaN``.
    """
    strict = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    bad = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "_bad string, other int", strict)["_bad"]
    return F.coalesce(alone & followed & bad.isNull(), F.lit(False))


def parse_unsigned_number(field: Column) -> Column:
    """A payload field as a finite double, or null when it breaks the grammar.

    Values such as ``1e999`` pass the grammar but overflow to infinity; they
    are treated as bad numbers too.
    """
    value = field.try_cast("double")
    return F.when(
        field.rlike(NUMBER_GRAMMAR) & (value < F.lit(float("inf"))), value
    )

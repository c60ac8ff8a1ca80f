"""Column expressions for processing log text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
WILDCARD = "<*>"

# Matches well-formed UTF-8 multi-byte sequences (RFC 3629) in text with one character per byte.
_UTF8_MULTIBYTE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def trim(text: Column | str) -> Column:
    """Strip ASCII whitespace from both ends; Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match an entire trimmed string, with ``.`` excluding only LF."""
    return rf"(?d)\A(?:{pattern})\z"


def extract_first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match, or null if there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def any_phrase_sql(column: str, phrases: Iterable[str]) -> str:
    """Build SQL that checks if ``column`` contains any of the lowercase phrases, ignoring case.

    Phrase rules are SQL strings so that catalog views and DataFrames can share them.
    """
    return " OR ".join(f"contains(lower({column}), '{phrase}')" for phrase in phrases)


def first_phrase_sql(
    column: str, rules: Iterable[tuple[str, str]], default: str | None
) -> str:
    """Build SQL returning the name of the first matching ``(phrase, name)`` rule, ignoring case."""
    cases = " ".join(
        f"WHEN {any_phrase_sql(column, [phrase])} THEN '{name}'"
        for phrase, name in rules
    )
    return (
        f"CASE {cases} END" if default is None else f"CASE {cases} ELSE '{default}' END"
    )


def mask_variables(message: Column | str) -> Column:
    """Replace each token containing a digit or slash with ``<*>``, preserving whitespace."""
    # Each match starts where the previous one ended and skips constant tokens in a single step.
    # The range "/-9" covers the slash and all digits.
    return F.regexp_replace(
        message, r"\G((?:[^/-9]*\s)?+)[^/-9]*[/-9]\S*", f"$1{WILDCARD}"
    )


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark's decoders substitute U+FFFD, which is indistinguishable from a U+FFFD in the input.
    """
    latin1_text = F.decode(content, "ISO-8859-1")
    cleaned = F.regexp_replace(
        latin1_text, rf"({_UTF8_MULTIBYTE_PATTERN})|[\x80-\xFF]", "$1"
    )
    raw_text = content.cast("string")
    return F.when(F.is_valid_utf8(raw_text), raw_text).otherwise(
        F.encode(cleaned, "ISO-8859-1").cast("string")
    )

"""String expressions for tokenization, line splitting and output formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    encode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    substr,
    substring,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# A word is a run of Unicode letters; padding is U+0000 through U+0020 (control characters and the space).
WORD_PATTERN = r"\p{L}+"
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of words, preserving order and case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether a Java regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters. Non-breaking spaces are preserved."""
    # Trimming by a set of characters is slow, and most fields have nothing to trim.
    is_trimmed = least(text, substring(text, -1, 1)) >= "!"
    return when(is_trimmed, text).otherwise(btrim(text, lit(TRIM_CHARS)))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only spaces and control characters."""
    return ~text.rlike(r"[^\x00-\x20]")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1).cast("bigint")


def drop_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte-order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def file_lines(body: Column) -> Column:
    """Split file content into an array of lines on CR, LF or CRLF. A trailing terminator adds no empty line."""
    return regexp_extract_all(
        drop_byte_order_mark(body), lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"), 1
    )


def format_count(word: Column | str, count: Column | str) -> Column:
    """Format an output line as ``word: count``."""
    return concat_ws(": ", word, count)


def format_fields(fields: Mapping[str, Column]) -> Column:
    """Format ``fields``, in order, as ``name: value, name: value``. Null values are rendered as ``null``."""
    pairs = [
        concat(lit(f"{name}: "), coalesce(value.cast("string"), lit("null")))
        for name, value in fields.items()
    ]
    return concat_ws(", ", *pairs)

"""String helpers for raw device input, which may have arbitrary whitespace padding and letter case."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, nullif, translate

# Unicode White_Space plus the separators U+001C to U+001F. Spark's default trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly all values start with a visible ASCII character, and a range check is much cheaper than a trim.
    return text.isNull() | (~text.between("!", "~") & (trimmed(text) == ""))


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quoted(name: str) -> str:
    """Quote a column name for Spark, since file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"

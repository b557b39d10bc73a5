"""Parse raw input strings into typed values.

Spark's casts are more lenient than the input format (a bare `2024` casts to a timestamp), so each parser
validates the format first. Parsers return null for invalid input and never fail the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from gaugeworks.functions.text import WHITE_SPACE
from gaugeworks.schema import VALUE_TYPE

_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Values below this magnitude round to zero at ten decimal places.
_UNDERFLOW_THRESHOLD = 1e-11


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise an empty string."""
    return regexp_extract(
        text, rf"\A[{WHITE_SPACE}]*+({pattern})[{WHITE_SPACE}]*+\z", 1
    )


def parse_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp with a space or `T` separator and up to six fractional digits."""
    return _extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_value(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent to ten places. Its magnitude must be below 1e18."""
    number = _extract_full_match(text, _NUMBER_PATTERN)
    # The decimal cast rejects `0e99` and takes minutes on `1e-99999999`, although both round to zero.
    rounds_to_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(number.try_cast("double")) < _UNDERFLOW_THRESHOLD
    )
    return when(rounds_to_zero, lit(0).cast(VALUE_TYPE)).otherwise(
        number.try_cast(VALUE_TYPE)
    )


def parse_flag(text: Column) -> Column:
    """Return true only for `true` (case-insensitive, without trimming). Anything else, including null, is false."""
    return coalesce(text.rlike(r"(?i)\Atrue\z"), lit(False))

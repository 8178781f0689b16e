"""Free-text normalization for matching customer records across spelling variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalized values that represent a missing name and must not be used as match keys.
PLACEHOLDER_NAMES = ("", "null", "unknownvalue")


def normalize_name(column: str) -> Column:
    """Lowercase a name and remove spaces, dots and commas; placeholders become null."""
    normalized = F.translate(F.lower(column), " .,", "")
    return F.when(~normalized.isin(*PLACEHOLDER_NAMES), normalized)


def normalize_phone(column: str) -> Column:
    """Remove non-digit characters from a phone number; null if no digits remain."""
    return F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit(""))

"""Text and ID column expressions shared by all operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

MAX_ID = 2**63 - 1

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Return a column as valid UTF-8. Nulls become empty strings and invalid bytes become replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def id_sort_key(col_name: str) -> Column:
    """Return a sort key that orders documents by ID, with nulls last."""
    return coalesce(col(col_name).cast("long"), lit(MAX_ID))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")

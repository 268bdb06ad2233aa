"""Text normalization for titles, tags, comments and author names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def tag_set(tags: Column) -> Column:
    """Trim, lowercase, deduplicate and sort a tag array, dropping null and empty tags."""
    cleaned = F.filter(
        F.transform(tags, lambda tag: F.lower(F.trim(tag))), lambda tag: tag != ""
    )
    return F.coalesce(F.sort_array(F.array_distinct(cleaned)), F.array())


def canonical_message(text: Column) -> Column:
    """Lowercase and trim comment text, collapsing each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def known_author() -> Column:
    """Return ``comment_author``, or null if it is empty and the author is therefore unknown."""
    return F.nullif(F.col("comment_author"), F.lit(""))

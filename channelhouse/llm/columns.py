"""Column expressions shared by several operators. All of them run in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
MAX_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the faster built-in ``lower`` when the text is all ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def id_sort_key(name: str = "doc_id") -> Column:
    """Return an ascending sort key for an id column, with nulls last."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(MAX_ID))


def wrap_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def unwrap_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo ``wrap_row`` and add ``result_columns``, replacing input columns of the same name."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    rows = rows.select(
        "row", *(column.alias(name) for name, column in result_columns.items())
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough), *result_columns
    )

"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters, for use in a regex character class: space, tab, and line and page breaks.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so an array expression referenced
    in one would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_columns``, avoiding name collisions."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    replaced = {name.lower() for name in extra_columns}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in names], *extra_columns
    )

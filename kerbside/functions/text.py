"""Small text and collection helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    nullif,
    rlike,
    size,
    trim,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text for case-insensitive comparison."""
    return lower(trim(text))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def size_or_zero(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return greatest(size(collection), lit(0))


def null_to_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))

"""String column expressions. Trimming only ever removes leading and trailing spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when


def column(name: Column | str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    trimmed = trim(column(text))
    return when(trimmed != "", trimmed)


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(column(text)), lit("")) == ""


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return true if ``pattern`` matches the whole text, including any trailing line feed. The result is never null."""
    return coalesce(column(text).rlike(rf"\A(?:{pattern})\z"), lit(False))

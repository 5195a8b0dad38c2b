"""Validation and cleanup expressions for scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as text. Never returns null."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def repair_misdecoded(text: Column) -> Column:
    """Repair UTF-8 text that was decoded as Latin-1 (``Â£`` instead of ``£``). Return null for any other text."""
    is_latin_1 = (F.octet_length(text) > F.length(text)) & ~text.rlike(r"[^\x00-\xFF]")
    raw_bytes = F.encode(F.when(is_latin_1, text), "ISO-8859-1")
    return F.try_validate_utf8(raw_bytes.cast("string"))


def fix_mojibake(text: Column) -> Column:
    """Repair incorrectly decoded text, leaving other text unchanged."""
    return F.coalesce(repair_misdecoded(text), text)


def words(text: Column) -> Column:
    """Tokenize the text into words, defined as sequences of Unicode letters and combining marks."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)

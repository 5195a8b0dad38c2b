"""Expressions that parse records and fields from a column containing whole CSV files.

Spark's CSV reader cannot number the records in a file, reject a single file based on its header, or distinguish
too few fields from too many, so files of unknown quality are parsed with these expressions instead. The regex
quantifiers never backtrack, which keeps matching linear and avoids JVM stack overflows on long fields.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = '(?:[^"]+|"")*+'
# A quote only opens a quoted field at the start of a field. Anywhere else it is a literal character.
_STRAY_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]+|{_STRAY_QUOTE}|"{_QUOTED_TEXT}"?+|\r(?!\n))++'
_FIELD = f'(?:"{_QUOTED_TEXT}"?+)?+(?>[^,]*)'


def has_header(text: Column, column_names: Sequence[str]) -> Column:
    """Check whether the first line exactly matches ``column_names``, ignoring a leading BOM. Never returns null."""
    return F.coalesce(
        text.rlike(rf"^\x{{FEFF}}?{re.escape(','.join(column_names))}(?:\r?\n|\z)"),
        F.lit(False),
    )


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends in an unterminated quoted field."""
    return text.rlike(f'^(?:[^"]+|{_STRAY_QUOTE}|"{_QUOTED_TEXT}")*+"')


def has_more_fields_than(record: Column, count: int) -> Column:
    """Check whether the record has more than ``count`` fields, including empty ones."""
    has_enough_commas = F.substring_index(record, ",", count) != record
    return has_enough_commas & record.rlike(f"^(?:{_FIELD},){{{count}}}")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def parse_field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    quoted_text, trailing_text = (
        F.regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def split_into_chunks(text: Column, offset: Column, chunk_size: int) -> Column:
    """Split a substring that starts at ``offset`` in a larger text at that text's chunk boundaries.

    Boundaries fall every ``chunk_size`` characters. Returns an array of structs with the 1-based chunk number
    (``piece_no``) and its ``text``. Null or empty text produces a single element.
    """
    end_offset = offset + F.greatest(F.length(text), F.lit(1))

    def build_chunk(index: Column) -> Column:
        start = F.greatest(index * chunk_size, offset)
        stop = (index + 1) * chunk_size
        chunk_text = F.substr(
            text, (start - offset + 1).cast("int"), (stop - start).cast("int")
        )
        return F.struct((index + 1).alias("piece_no"), chunk_text.alias("text"))

    return F.transform(
        F.sequence(
            F.floor(offset / chunk_size), F.floor((end_offset - 1) / chunk_size)
        ),
        build_chunk,
    )

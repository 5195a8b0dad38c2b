"""Match the title variants that shops use for the same book.

Each title is normalized to a match key, and titles sharing a key count as one book, avoiding pairwise comparisons.
Volume and series numbers are preserved in the key because they distinguish different books.
"""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.text import has_text, fix_mojibake
from shelfscan.operators.lookup import Lookup
from shelfscan.sources.scratch import materialize

# Standalone format and edition terms, in lowercase and without accents.
FORMAT_WORDS = (
    "abridged",
    "box set",
    "boxed set",
    "hardback",
    "hardcover",
    "illustrated",
    "large print",
    "paperback",
    "reedition",
    "reissue",
    "reprint",
    "revised",
    "signed",
    "unabridged",
)
# Terms that identify a volume within a series, so they are never part of an edition note.
VOLUME_WORDS = ("band", "book", "part", "tome", "vol", "volume")

_FORMAT = f"(?:{'|'.join(FORMAT_WORDS)})".replace(" ", r"\s+")
_QUALIFIER = (
    rf"(?!(?:{'|'.join(VOLUME_WORDS)})\b)(?:[^\W\d]+(?:['’]s)?|\d+(?:st|nd|rd|th))"
)
_EDITION_NOTE = re.compile(
    rf"""  (?: (?<=[(\[<,:;"–—]) | (?<=\s-) | (?<=\d\s) ) \s*+               # set off from what comes before,
           (?: (?:{_QUALIFIER}\s+){{0,4}} (?:edition|ausgabe)                # 2nd revised edition
             | {_FORMAT} (?:\s+(?:and\s+)?{_FORMAT})*                        # signed hardcover
             | ages\s+\d+ (?:\s*(?:->|-|–|to)\s*\d+|\+)?                     # ages 8-12
           ) (?=\s*+(?:[()\[\]<>,:;"\\–—-]|\Z))                              # and from what follows
         | ;\s+with\s.*                                                      # ; with a new preface
         | \A\s*\#1\s                                                        # a best-seller badge
    """,
    re.DOTALL | re.VERBOSE,
)
_LATIN_ACCENT = re.compile(
    "(?<=[a-z])[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]+"
)
_SEPARATORS = re.compile(r"""[\s!"'(),\-./:;<>?\[\\\]_«»‘’“”–—…]+""")


def _normalize_title(title: str) -> str:
    casefolded = _LATIN_ACCENT.sub(
        "", unicodedata.normalize("NFKD", title).casefold()
    ).replace("&", " and ")
    candidates = (
        _SEPARATORS.sub(" ", text).strip()
        for text in (_EDITION_NOTE.sub(" ", casefolded), casefolded)
    )
    return unicodedata.normalize("NFC", next(filter(None, candidates), title))


def title_key(title: Column) -> Column:
    """Build a match key that ignores mojibake, case, Latin accents, punctuation, spacing and edition notes.

    Uses a Python Arrow UDF because Spark has no built-in function for Unicode normalization.
    """

    def normalize_batch(titles: pa.Array) -> pa.Array:
        encoded = titles.dictionary_encode()
        return pa.array(
            map(_normalize_title, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return F.arrow_udf(normalize_batch, "string")(
        F.make_valid_utf8(fix_mojibake(title))
    )


def match_title_variants(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct title, with its book's ``title_key`` and ``canonical_title``.

    The canonical title is the book's most frequent variant, with any mojibake repaired.
    """
    variants = (
        raw_df.filter(has_text("title"))
        .groupBy("title")
        .agg(F.count("*").alias("n_rows"))
    )
    keyed_df = materialize(
        variants.withColumn("title_key", title_key(variants["title"]))
    )
    books = keyed_df.groupBy("title_key").agg(
        F.min(F.struct(-keyed_df["n_rows"], "title"))["title"].alias("canonical_title"),
        F.count("*").alias("n_variants"),
    )
    books = books.withColumn("canonical_title", fix_mojibake(books["canonical_title"]))
    matched = Lookup(books, ["title_key"]).join_to(keyed_df, ["title"])
    return matched.select(
        "title", "title_key", "canonical_title", "n_rows", "n_variants"
    )

"""String column expressions: document composition, query cleanup and links.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of body characters (code points) that go into a story's document.
BODY_CHARS = 500
# Separator between the parts of a story's document.
PART_SEPARATOR = " | "
# Label put in front of a story's URL inside its document.
URL_LABEL = "URL: "
# Characters trimmed from both ends of a typed query: space, tab and newlines.
QUERY_TRIM_CHARS = " \t\n\r"
# Discussion-page prefix used when none is configured.
DEFAULT_PERMALINK_PREFIX = "https://forum.example/item?id="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or the empty string; any other text, spaces included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def truncate_text(c: Column | str, chars: int = BODY_CHARS) -> Column:
    """First ``chars`` code points of the text; markup and case are kept."""
    return F.substring(_col(c), 1, chars)


def search_content(
    title: Column | str,
    url: Column | str,
    text: Column | str,
    body_chars: int = BODY_CHARS,
) -> Column:
    """The text embedded for a story: title, ``URL: url`` and the body excerpt.

    Parts that are NULL or empty are skipped, so the result is never NULL and
    is the empty string when every part is missing.
    """
    return F.concat_ws(
        PART_SEPARATOR,
        blank_to_null(title),
        F.concat(F.lit(URL_LABEL), blank_to_null(url)),
        blank_to_null(truncate_text(text, body_chars)),
    )


def trim_query(c: Column | str) -> Column:
    """Query text without leading or trailing spaces, tabs and newlines."""
    return F.btrim(_col(c), F.lit(QUERY_TRIM_CHARS))


def join_words(words: Column | str) -> Column:
    """The words of an array as one query text, joined by one space."""
    return F.array_join(_col(words), " ")


def permalink(id_col: Column | str, prefix: str = DEFAULT_PERMALINK_PREFIX) -> Column:
    """Discussion link: the prefix followed by the id exactly as stored."""
    return F.concat(F.lit(prefix), F.coalesce(_col(id_col).cast("string"), F.lit("")))


def display_url(
    url: Column | str, id_col: Column | str, prefix: str = DEFAULT_PERMALINK_PREFIX
) -> Column:
    """The story's own URL, or its discussion link when the URL is NULL or empty."""
    return F.coalesce(blank_to_null(url), permalink(id_col, prefix))


def similarity_pct(similarity: Column | str) -> Column:
    """Similarity x 100 with one decimal, rounding the exact double half to even.

    ``format_number`` rounds the exact binary value with HALF_EVEN; its
    thousands separators are removed for values of 1000 and more.
    """
    pct = _col(similarity).cast("double") * F.lit(100.0)
    return F.regexp_replace(F.format_number(pct, 1), ",", "")


def word_tokens(c: Column | str) -> Column:
    """Lower-cased runs of letters and digits, as an array of strings."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{N}]+)"), 1)

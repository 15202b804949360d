"""Line splitting and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.fields import split_collapsed, split_fields


def split_lines(text: Column | str) -> Column:
    """Split a document into lines on CRLF, CR or LF."""
    line_feed = F.lit("\n")
    # Normalizing line endings first is twice as fast as splitting on a regex.
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    return F.split(normalized, "\n")


def pieces(line: Column | str) -> Column:
    """Split a line on single spaces, ignoring trailing spaces.

    An empty line, a leading space and a double space each produce an empty token, so the line
    can be reconstructed from its tokens.
    """
    return split_fields(line, " ")


def words(line: Column | str) -> Column:
    """Split a line on spaces into non-empty tokens, preserving case, tabs and punctuation."""
    return split_collapsed(line, " ")


def alphanumeric_tokens(line: Column | str) -> Column:
    """Extract maximal sequences of Unicode letters, marks and decimal digits."""
    return F.regexp_extract_all(line, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def word_bigrams(tokens: Column | str) -> Column:
    """Return the bigrams of a token array as (first_word, second_word) structs."""
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(tokens, 1, n_bigrams).alias("first_word"),
        F.slice(tokens, 2, n_bigrams).alias("second_word"),
    )

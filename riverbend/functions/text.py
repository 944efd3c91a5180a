"""Tokenizer and word normalization as Spark column expressions.

Text is split into pieces at six delimiter characters; each piece is then trimmed of
control and space characters and lowercased. Splitting comes first, so a piece made only of
control characters (``"\\n"`` in ``"a.\\n"``) still yields a token: the empty word.

Everything here compiles to JVM expressions (``regexp_extract_all``, ``btrim``, ``lower``),
so tokenizing stays inside whole-stage code generation with no Python in the hot path.
Spark's ``lower`` applies the full, locale-independent Unicode mapping (final sigma, and
U+0130 to ``i`` plus U+0307), which is the normalization the word counts are defined by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six token delimiters: comma, exclamation mark, apostrophe, space, full stop, semicolon.
DELIMITERS = ",!' .;"

# A raw piece is a maximal run of non-delimiter characters.
PIECE_PATTERN = "[^,!' .;]+"

# Characters stripped from both ends of a piece: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# The same two steps written as Spark SQL, for registered SQL functions.
PIECES_SQL = "regexp_extract_all({text}, '[^,!'' .;]+', 0)"
TRIM_CHARS_SQL = "'" + "".join(f"\\u{code:04x}" for code in range(0x21)) + "'"
NORMALIZE_SQL = "lower(btrim({piece}, " + TRIM_CHARS_SQL + "))"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_pieces(text: Column | str) -> Column:
    """Pieces of ``text`` between delimiters, empty pieces dropped; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(PIECE_PATTERN), 0)


def normalize_piece(piece: Column | str) -> Column:
    """Trim U+0000..U+0020 from both ends, then lowercase (full Unicode mapping)."""
    return F.lower(F.btrim(_col(piece), F.lit(TRIM_CHARS)))


def tokens(text: Column | str) -> Column:
    """Array of normalized tokens of ``text`` in order; null for null text."""
    return F.transform(raw_pieces(text), normalize_piece)


def token_count(text: Column | str) -> Column:
    """Number of tokens of ``text``; 0 for null text."""
    return F.coalesce(F.size(raw_pieces(text)), F.lit(0))

"""Word tokens for linear models.

A token is a maximal run of letters and digits (any script, accents kept, a
CJK run is one token) or a single character that is neither a letter, a
digit nor white space.  Text is lower-cased first, so case never matters.
Tokenising is one JVM regular expression, evaluated inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: letter/digit runs, or one character outside letters, digits and
# Unicode White_Space.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{IsWhite_Space}]"

# The same pattern for RE2-based engines (used by SQL checks); it spells out
# the Unicode White_Space characters, which RE2's \s does not cover.
WORD_TOKEN_PATTERN_RE2 = (
    r"[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Content tokens a 256-position model sees once its start and end markers
# are counted.
DEFAULT_MAX_LENGTH = 256


def content_limit(max_length: int) -> int:
    """Number of content tokens that fit beside the start and end markers."""
    return max(max_length - 2, 0)


def word_tokens(text: Column | str) -> Column:
    """All word tokens of ``text`` in text order; null text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN_PATTERN), 0)


def passages(tokens: Column | str, size: int) -> Column:
    """Tokens cut into arrays of ``size``, the last possibly shorter; no tokens give one empty passage."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    last = F.greatest(F.floor((F.size(tokens) - 1) / size), F.lit(0)).cast("int")
    return F.when(tokens.isNotNull(), F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(tokens, i * size + 1, size)))


def counted_tokens(text: Column | str, max_length: int = DEFAULT_MAX_LENGTH) -> Column:
    """The tokens a model counts: the first ``max_length - 2`` word tokens."""
    return F.slice(word_tokens(text), 1, content_limit(max_length))

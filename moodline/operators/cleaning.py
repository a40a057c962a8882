"""Optional text cleaning, as a browser applies it before sending a request.

Scoring jobs never clean text on their own: the service scores text exactly
as received, empty strings included.  These operators are for callers that
want the browser's behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import browser_trim


def trim_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Trim surrounding white space (tab, LF, VT, FF, CR, space separators, U+2028/9, U+FEFF)."""
    return df.withColumn(text, browser_trim(text))


def drop_blank(df: DataFrame, text: str = "text") -> DataFrame:
    """Trim, then drop rows whose text is null or empty."""
    return trim_text(df, text).where(F.length(F.col(text)) > 0)

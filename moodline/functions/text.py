"""Browser-side text rules: trimming, blank detection and result-card formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a browser's String.prototype.trim removes: tab, LF, VT, FF, CR,
# every Unicode space separator (Zs), LINE SEPARATOR, PARAGRAPH SEPARATOR and
# the byte-order mark.
BROWSER_SPACE = r"[\t\n\x{0B}\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
_TRIM_PATTERN = f"^{BROWSER_SPACE}+|{BROWSER_SPACE}+\\z"

POSITIVE_FACE = "\U0001F60A"
NEGATIVE_FACE = "\U0001F61E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(time)) / 86400).cast("int"))


def browser_trim(text: Column | str) -> Column:
    """Remove surrounding white space as a browser's trim() does; inner text is kept."""
    return F.regexp_replace(_col(text), _TRIM_PATTERN, "")


def display_label(label: Column | str, positive: str = "positive") -> Column:
    """Result-card headline: a smiling face for the positive class, else a sad one."""
    lab = _col(label)
    return F.when(lab == positive, F.concat(F.lit(POSITIVE_FACE + " "), F.upper(lab))).otherwise(
        F.concat(F.lit(NEGATIVE_FACE + " "), F.upper(lab))
    )


def percent_text(pct: Column | str) -> Column:
    """A percentage with exactly one decimal and a percent sign, e.g. '92.4%'."""
    return F.format_string("%.1f%%", _col(pct))

"""Column expressions for payload text: decoding, printable form, cleaning.

All of these are built-in Spark expressions, so they compile into the scan's
whole-stage code and never leave the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point outside printable ASCII (U+0020-U+007E).
NONPRINTABLE = r"[^\x20-\x7E]"

# Characters trimmed from both ends of a free-text span: separators and the
# length-prefix debris ($ and *) that binary payloads leave behind.
SPAN_DEBRIS = " |*$"

# One stray capital in front of an item name, left over from a length prefix
# (as in "BGarden hose"): a capital followed by a capital and a lower-case letter.
LEADING_LENGTH_CAPITAL = r"^[A-Z]([A-Z][a-z])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary) -> Column:
    """Bytes read as UTF-8; each maximal ill-formed sequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def char_count(binary) -> Column:
    """Characters of the bytes as a text cast counts them.

    A byte C2-DF, E0-EF or F0-F4 starts a character of 2, 3 or 4 bytes whatever
    follows; any other byte is one character. For valid UTF-8 this is the number
    of code points. This is the landing stream's ``message_size_bytes``.
    """
    return F.length(_col(binary).cast("string"))


def printable(text) -> Column:
    """Each code point outside printable ASCII replaced by one pipe; length kept."""
    return F.regexp_replace(_col(text), NONPRINTABLE, "|")


def strip_nul(text) -> Column:
    """The text with every U+0000 removed and nothing else changed."""
    return F.replace(_col(text), F.lit("\x00"), F.lit(""))


def _null_if_empty(text) -> Column:
    """NULL for ''; unlike ``nullif``, it holds the expression of ``text`` once."""
    return F.get(F.filter(F.array(text), lambda v: v != ""), F.lit(0))


def clean_text(span) -> Column:
    """Pipes to spaces, debris trimmed from both ends, space runs collapsed; '' is NULL."""
    s = F.translate(_col(span), "|", " ")
    s = F.btrim(s, F.lit(SPAN_DEBRIS))
    s = F.trim(F.regexp_replace(s, " +", " "))
    return _null_if_empty(s)


def clean_items(span) -> Column:
    """clean_text, then one stray leading capital dropped (BGarden hose -> Garden hose)."""
    c = clean_text(span)
    return _null_if_empty(F.trim(F.regexp_replace(c, LEADING_LENGTH_CAPITAL, "$1")))

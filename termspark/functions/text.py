"""Term sanitizing and white-space helpers.

The sanitizer lower-cases, deletes filter characters, strips white space
at both ends and collapses runs of U+0020, in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation except the apostrophe, then TAB and LF: the default filter.
DEFAULT_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'

# Unicode White_Space plus the separators U+001C..U+001F: what is stripped at the ends.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sanitize(
    term: Column, filters: str = DEFAULT_FILTERS, replace: str = "", lower: bool = True
) -> Column:
    """Sanitized form of a term; one value in, one out, possibly ``""``."""
    text = F.lower(term) if lower else term
    if replace == "":
        # translate deletes every matching character that has no partner.
        text = F.translate(text, filters, "")
    elif filters:
        char_class = "[" + "".join("\\x{%x}" % ord(c) for c in filters) + "]"
        text = F.regexp_replace(text, char_class, replace.replace("\\", "\\\\").replace("$", "\\$"))
    text = F.btrim(text, F.lit(STRIP_CHARS))
    return F.regexp_replace(text, " {2,}", " ")


def rstrip_space(text: Column) -> Column:
    """Remove trailing white space (as :data:`STRIP_CHARS`) on the right only."""
    return F.rtrim(text, F.lit(STRIP_CHARS))

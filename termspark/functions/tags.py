"""Part-of-speech and sentence markers.

A token carries tag ``T`` if it ends with ``_T`` or is exactly ``_T_``.
Tags are case-sensitive, and nothing may follow the match: the regexes end
with ``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The part-of-speech tags of the corpus format.
POS_TAGS = ["NOUN", "VERB", "ADJ", "ADV", "PRON", "DET", "ADP", "NUM", "CONJ", "PRT"]
# The syntactic root and sentence boundary markers.
MARKER_TAGS = ["ROOT", "START", "END"]
TAGS = POS_TAGS + MARKER_TAGS

_ALT = "|".join(TAGS)
# Group 1: a bare marker ``_T_``; group 2: a suffix ``..._T``.
TAG_TOKEN_REGEX = rf"^_({_ALT})_\z|_({_ALT})\z"
# The same rule applied to a whole term whose tokens are separated by single spaces.
TAG_TERM_REGEX = rf"(?:^| )_(?:{_ALT})_(?= |\z)|_(?:{_ALT})(?= |\z)"


def is_tagged(token: Column) -> Column:
    """True if the token carries a tag."""
    return token.rlike(TAG_TOKEN_REGEX)


def token_tag(token: Column) -> Column:
    """The tag a token carries, or the empty string."""
    return F.concat(
        F.regexp_extract(token, TAG_TOKEN_REGEX, 1), F.regexp_extract(token, TAG_TOKEN_REGEX, 2)
    )


def has_tag(tokens: Column) -> Column:
    """True if any token is tagged; false for an empty or missing list."""
    return F.coalesce(F.exists(tokens, is_tagged), F.lit(False))


def term_has_tag(term: Column) -> Column:
    """``has_tag`` of ``split(term, ' ')`` as one regex over the term.

    Only valid when the tokens are exactly the term split at single
    spaces, as at ingest; it avoids the interpreted array lambda.
    """
    return term.rlike(TAG_TERM_REGEX)


def untagged(tokens: Column) -> Column:
    """Rows none of whose tokens is tagged (an empty list qualifies)."""
    return ~has_tag(tokens)

"""Column expressions for posting text: stripping, cleaning, phrase tests, terms.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation (or, for the array lambdas, in the JVM) and work unchanged on
streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Python's str.strip()/str.isspace(): tab to CR,
# the four information separators, space, NEL and every Unicode separator.
# Java's \s and Spark's trim() cover far fewer (trim only removes ' ').
WHITE_SPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_WHITE_SPACE_CLASS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# Text cleaning patterns, applied in this order after lower-casing, each
# replaced by one space: an HTML-like tag that does not cross a line feed, a URL
# up to the next white-space character, then any run of characters outside a-z.
TAG_PATTERN = r"<[^>\n]*>"
URL_PATTERN = r"(?:http|www\.)" + NON_WHITE_SPACE_CLASS + "+"
NON_LETTER_PATTERN = r"[^a-z]+"

# Where a web link starts: at its scheme, or at a free-standing "www.". The host after it is only looked at, so that links may overlap.
LINK_PATTERN = r"(?i)(?:https?://|(?<![a-z0-9.-])(?=www\.))(?=([a-z0-9.-]*))"

# Phrases that mark urgent or too-good-to-be-true wording. Matching is a plain
# substring test on lower-cased text, so "unlimited" matches "limited".
URGENCY_PHRASES = (
    "urgent",
    "immediate",
    "asap",
    "hurry",
    "limited",
    "act now",
    "no experience",
    "work from home",
    "earn money",
    "easy money",
    "guaranteed",
    "weekly pay",
    "quick money",
    "high pay",
    "bonus",
    "100%",
    "free training",
    "daily pay",
)

# Fields joined into the text a model reads, in this order.
COMBINED_TEXT_FIELDS = ("title", "company_profile", "description", "requirements", "benefits")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.regexp_replace(_col(c), r"\A" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + r"+\z", "")


def has_text(c) -> Column:
    """1 when the value holds a non-white-space character, else 0 (NULL gives 0)."""
    return F.coalesce(_col(c).rlike(NON_WHITE_SPACE_CLASS), F.lit(False)).cast("int")


def stripped_length(c) -> Column:
    """Characters left after stripping white space; NULL counts as ''."""
    return F.length(strip_ws(F.coalesce(_col(c), F.lit("")))).cast("int")


def clean_text(c) -> Column:
    """Lower-case; drop tags, URLs and everything but a-z; collapse spaces. NULL gives ''."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    text = F.regexp_replace(text, TAG_PATTERN, " ")
    text = F.regexp_replace(text, URL_PATTERN, " ")
    text = F.regexp_replace(text, NON_LETTER_PATTERN, " ")
    return F.trim(text)


def joined_text(*cols) -> Column:
    """Fields joined by single spaces, NULL read as ''."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def combined_text(fields=COMBINED_TEXT_FIELDS) -> Column:
    """Cleaned text of the given fields joined by spaces."""
    return clean_text(joined_text(*fields))


def contains_any(text: Column, phrases=URGENCY_PHRASES) -> Column:
    """1 when ``text`` contains any of the phrases as a substring, else 0."""
    # As the one item of an array, the text is put together once, not once per phrase.
    return F.exists(F.array(text), lambda t: reduce(Column.__or__, [t.contains(p) for p in phrases])).cast("int")


def urgency_flag(*cols, phrases=URGENCY_PHRASES) -> Column:
    """Phrase test on the lower-cased fields joined by spaces (NULL as '')."""
    return contains_any(F.lower(joined_text(*cols)), phrases)


def link_hosts(*cols) -> Column:
    """Distinct hosts that the links in the given fields lead to, in lower case and without ``www.``; a host has a dot."""
    found = F.flatten(F.array(*[F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(LINK_PATTERN), F.lit(1)) for c in cols]))
    trimmed = F.transform(found, lambda host: F.regexp_replace(F.lower(host), r"^[.-]+|[.-]+$", ""))
    return F.array_distinct(F.filter(F.transform(trimmed, lambda host: F.regexp_replace(host, r"^www\.", "")), lambda host: host.contains(".")))


def tokens(cleaned: Column) -> Column:
    """Words of two or more letters of an already cleaned text."""
    return F.filter(F.split(cleaned, " "), lambda t: F.length(t) >= 2)


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    return F.zip_with(F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def terms(cleaned: Column) -> Column:
    """Unigrams followed by bigrams of a cleaned text."""
    toks = tokens(cleaned)
    return F.concat(toks, bigrams(toks))

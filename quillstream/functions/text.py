"""Message cleaning and text features, as native Spark column expressions.

Cleaning must agree exactly with the producer's rules, because the cleaned text is the
grouping key. Java's ``\\S``, ``\\b`` and ``.`` differ from Unicode-aware Python regexes, so
the character classes are spelled out here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls TAB..CR, the four
# information separators, SPACE, NEL, NBSP, OGHAM SPACE, EN QUAD..HAIR SPACE, LINE and
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A retweet mark: "RT:" not preceded by a letter, digit or underscore (case-sensitive).
RETWEET_PATTERN = "(?<![\\p{L}\\p{N}_])RT:"
# A link as the cleaner removes it: "http" plus a non-space run, or "www", any one
# character except LF, then a non-space run.
URL_PATTERN = f"http[^{WHITESPACE_CLASS}]+|www[^\\n][^{WHITESPACE_CLASS}]+"
# A hashtag: '#' and a maximal run of letters, digits and underscores.
HASHTAG_PATTERN = "#([\\p{L}\\p{N}_]+)"
# A link for host statistics: a scheme or "www." and the non-space run after it.
LINK_PATTERN = f"(?:https?://|www\\.)[^{WHITESPACE_CLASS}]*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The regex steps run only on lines holding their trigger text; a byte search is far
# cheaper than a regex scan, and most lines have no retweet mark or link.


def strip_retweet(c) -> Column:
    c = _col(c)
    return F.when(c.contains("RT:"), F.regexp_replace(c, RETWEET_PATTERN, "")).otherwise(c)


def strip_hash_sign(c) -> Column:
    return F.replace(_col(c), F.lit("#"), F.lit(""))


def strip_urls(c) -> Column:
    c = _col(c)
    return F.when(c.contains("http") | c.contains("www"), F.regexp_replace(c, URL_PATTERN, "")).otherwise(c)


def strip_quotes_and_newlines(c) -> Column:
    """Remove ASCII double quotes and line feeds, inserting nothing."""
    return F.replace(F.replace(_col(c), F.lit('"'), F.lit("")), F.lit("\n"), F.lit(""))


def trim_text(c) -> Column:
    """Trim Unicode whitespace at both ends (``F.trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c) -> Column:
    """Full cleaning, in order: retweet marks, '#', links, quotes and LF, outer whitespace.

    Inner double spaces, case and empty results are kept. The order matters: ``R#T:``
    survives as ``RT:`` and ``ht#tp://a.b`` is removed as a link.
    """
    return trim_text(strip_quotes_and_newlines(strip_urls(strip_hash_sign(strip_retweet(c)))))


def content_hash(c) -> Column:
    """Stable text key: lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def is_retweet(c) -> Column:
    return _col(c).rlike(RETWEET_PATTERN)


def hashtags(c) -> Column:
    """Lower-cased tags of a line, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t))


def link_hosts(c) -> Column:
    """Hosts of the links in a line: text after the scheme (or from 'www.') up to the
    first '/', '?', '#', ':' or the end, lower-cased."""
    links = F.regexp_extract_all(_col(c), F.lit(LINK_PATTERN), 0)
    return F.transform(
        links,
        lambda u: F.lower(F.regexp_extract(F.regexp_replace(u, "^https?://", ""), "^[^/?#:]*", 0)),
    )


def words(c) -> Column:
    """Lower-cased maximal runs of non-whitespace."""
    parts = F.split(trim_text(c), f"[{WHITESPACE_CLASS}]+")
    return F.filter(F.transform(parts, lambda w: F.lower(w)), lambda w: w != "")


def code_points(c) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))

"""Column expressions for cleaning and normalising text.

Every function takes and returns a ``Column`` and stays inside the JVM, so
Catalyst can fold, push down and code-generate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the sanitiser: printable ASCII, code points 0x20-0x7E.
NON_PRINTABLE_ASCII = r"[^\x20-\x7E]"

# Pattern of a plausible email address, as the topic contracts require.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Pattern of an absolute URI with a scheme, as the topic contracts require.
URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://\S+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(c: Column | str) -> Column:
    """Delete every character outside printable ASCII (0x20-0x7E).

    Newlines, tabs, control bytes, accented letters and emoji vanish; nothing
    is replaced. Six-character JSON escapes such as ``\\u00e9`` are plain
    ASCII and survive, so a JSON parser still sees the letter.
    """
    return F.regexp_replace(_col(c), NON_PRINTABLE_ASCII, "")


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any kind (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_email(c: Column | str) -> Column:
    """Email key: trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(c))


def norm_email_strict(c: Column | str) -> Column:
    """Email key that refuses obfuscated addresses written with ' at '."""
    e = norm_email(c)
    return F.when(~e.contains(" at "), e)


def collapse_ws(c: Column | str) -> Column:
    """Trim, lower-case and collapse inner white-space runs to one space."""
    return F.lower(F.regexp_replace(strip_ws(c), r"\s+", " "))


def url_host(c: Column | str) -> Column:
    """Host of a URL or bare domain, or null when it has no dot.

    Lower-cases, drops a scheme (the text up to the first ``://``), a leading
    ``www.`` and everything from the first ``/``, ``?``, ``#`` or ``:``.
    """
    h = F.lower(_col(c))
    h = F.regexp_replace(h, r"^.*?://", "")
    h = F.regexp_replace(h, r"^www\.", "")
    h = F.regexp_replace(h, r"[/?#:].*$", "")
    return F.when(h.contains("."), h)


def email_domain(c: Column | str) -> Column:
    """Part of an email after the last ``@``, trimmed and lower-cased."""
    e = _col(c)
    return F.when(e.contains("@"), F.lower(strip_ws(F.substring_index(e, "@", -1))))


def domain_key(website: Column | str, email: Column | str) -> Column:
    """Company key of a lead: the website host, else the email's domain."""
    return F.coalesce(url_host(website), email_domain(email))


def words(c: Column | str) -> Column:
    """Distinct lower-cased maximal runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0))


def html_to_text(c: Column | str) -> Column:
    """Readable text of an HTML page.

    Script and style elements go with their content, each ending at the first
    closing tag of its kind, so tag-like text inside a script goes with it.
    Comments and the doctype go; every other tag becomes a space; white-space
    runs collapse to one space and the result is trimmed. Title text stays.
    """
    h = _col(c)
    h = F.regexp_replace(h, r"(?is)<script\b.*?</script\s*>", " ")
    h = F.regexp_replace(h, r"(?is)<style\b.*?</style\s*>", " ")
    h = F.regexp_replace(h, r"(?s)<!--.*?-->", " ")
    h = F.regexp_replace(h, r"(?is)<!doctype[^>]*>", " ")
    h = F.regexp_replace(h, r"(?s)<[^>]*>", " ")
    return F.trim(F.regexp_replace(h, r"\s+", " "))

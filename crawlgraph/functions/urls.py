"""URL column functions, all JVM-side so they stay inside whole-stage codegen.

URLs are compared verbatim everywhere: case, fragments, ports and trailing
slashes make different pages. Only the host is normalised (lower-cased).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme, optional user info, then a bracketed IPv6 literal or a run of
#: characters up to the port, path, query or fragment. Group 1 is the host.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

#: Whole-string, case-insensitive http(s) check; ``.`` excludes line breaks,
#: and ``\z`` (not ``$``) refuses a trailing newline.
HTTP_URL_PATTERN = r"(?i)\Ahttps?://.*\z"

#: The very end of a text; ``$`` would also match before a final line break.
END = r"(?![\s\S])"

#: Dotted-quad IPv4 host.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}" + END

#: A capture date as stored by the parser: exactly 14 ASCII digits.
DATE14_PATTERN = r"^[0-9]{14}" + END


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL; ``''`` when there is none, null for a null URL.

    User info and port are dropped, a bracketed IPv6 host keeps its brackets
    and ``www.`` is kept. No trimming, percent-decoding or punycode.
    """
    return F.lower(F.regexp_extract(_col(url), HOST_PATTERN, 1))


def is_http_url(url: Column | str) -> Column:
    """True when the whole string is an http(s) URL without line breaks."""
    return _col(url).rlike(HTTP_URL_PATTERN)


def is_ip_host(host: Column | str) -> Column:
    """True for IPv4 dotted quads and bracketed IPv6 literals."""
    h = _col(host)
    return h.rlike(IPV4_PATTERN) | h.startswith("[")


def document_key(url: Column | str, digest: Column | str) -> Column:
    """Exported document key ``url + ' ' + digest``; null if either part is null."""
    return F.concat(_col(url), F.lit(" "), _col(digest))


def is_date14(date: Column | str) -> Column:
    """True when a date string is exactly 14 ASCII digits."""
    return F.coalesce(_col(date).rlike(DATE14_PATTERN), F.lit(False))


def non_empty(c: Column | str) -> Column:
    """True when a string is neither null nor empty."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def media_type(type_col: Column | str) -> Column:
    """Media type up to its first ``;``, trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(F.substring_index(_col(type_col), ";", 1)))

"""Lenient URL parsing, since crawled URLs are often malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def url_host(url: Column) -> Column:
    """Return the lowercase host without user, port or trailing dot, or an empty string if none."""
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, 1)
    return F.rtrim(F.lower(host), F.lit("."))


def url_segments(url: Column) -> Column:
    """Return the non-empty path segments."""
    path = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, 2)
    return F.array_remove(F.split(path, "/"), "")

"""Column expressions for a URL's host and path. Both are empty if the URL is null or has no `://`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)

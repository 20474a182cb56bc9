"""Column functions on URLs, all inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# After the first "://": the host, then the path, neither reaching into query or fragment.
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null and for text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def path(url: Column) -> Column:
    """Path of a URL up to ``?`` or ``#``; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def sort_key(url: Column) -> Column:
    """Key that sorts captures by reversed host: ``com,example,www)/path?query``; empty for null."""
    labels = F.reverse(F.split(host(url), r"\."))
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*((?s:.*))$", 1), F.coalesce(url, F.lit("")))
    return F.concat(F.array_join(labels, ","), F.lit(")"), rest)

"""Column expressions for parsing URLs. Malformed URLs never raise an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url_col: str, group: int) -> Column:
    part = F.regexp_extract(F.col(url_col).cast("string"), HOST_AND_PATH_PATTERN, group)
    return F.coalesce(part, F.lit(""))


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return lower_ascii(_extract_url_part(url_col, 1)).alias("host")


def extract_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if absent."""
    return _extract_url_part(url_col, 2).alias("path")

"""File name parsing. Paintings are stored as `<Artist_Name>_<number>.<extension>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Captures the text before the last underscore that is followed by a digit.
ARTIST_LABEL_PATTERN = "(?s)^(.+)_[0-9]"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def artist_label(file_name: str = "file_name") -> Column:
    """Extract the artist label from a file name, preserving case and accents; null if there is no match."""
    return expr(f"nullif(regexp_extract({file_name}, '{ARTIST_LABEL_PATTERN}', 1), '')")


def extension(file_name: str = "file_name") -> Column:
    """Return the lowercase text after the last dot, or null if there is no dot."""
    return expr(
        f"IF(contains({file_name}, '.'), lower(substring_index({file_name}, '.', -1)), NULL)"
    )


def is_visible_nonempty_file(
    file_name: str = "file_name", size: str = "size_bytes"
) -> Column:
    """Check that a file is neither empty nor hidden (prefixed with `_` or `.`)."""
    return expr(
        f"{size} > 0 AND NOT startswith({file_name}, '_') AND NOT startswith({file_name}, '.')"
    )


def uri_file_name(uri: str = "origin") -> Column:
    """Return the last segment of a URI, percent-decoded once.

    Plus signs are preserved. If the name contains a malformed escape or escapes that are not valid
    UTF-8, the entire name is returned undecoded.
    """
    name = f"substring_index({uri}, '/', -1)"
    escaped = f"replace({name}, '+', '%2B')"
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask existing U+FFFD characters before checking.
    masked = f"regexp_replace({escaped}, '(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}', '_')"
    return expr(
        f"""CASE WHEN NOT contains({name}, '%') OR {name} RLIKE '%(?![0-9A-Fa-f]{{2}})' THEN {name}
                 WHEN contains(try_url_decode({masked}), '{_REPLACEMENT_CHARACTER}') THEN {name}
                 ELSE try_url_decode({escaped}) END"""
    )

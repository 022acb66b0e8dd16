"""Title format conversion and namespace prefix handling.

Page tables store titles with underscores and no namespace prefix. Links store them with spaces and, outside
namespace 0, with a prefix such as ``Category:``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_title(title: Column | str) -> Column:
    """Convert a title to display format by replacing underscores with spaces."""
    return F.replace(title, F.lit("_"), F.lit(" "))


def title_key(title: Column | str) -> Column:
    """Convert a title to page table format by replacing spaces with underscores."""
    return F.replace(title, F.lit(" "), F.lit("_"))


def has_prefix(title: Column | str) -> Column:
    """Return whether the title has a non-empty prefix before its first colon."""
    return F.instr(title, ":") > 1


def strip_title_prefix(title: Column | str) -> Column:
    """Return the text after the first colon, or the whole title if it has none."""
    return F.substr(title, F.instr(title, ":") + 1)


def strip_namespace(translation: Column, source_title: Column) -> Column:
    """Strip the namespace prefix from a translation that has more colons than its source title."""
    colon = F.lit(":")
    has_extra_colon = F.regexp_count(translation, colon) > F.regexp_count(
        source_title, colon
    )
    return F.when(
        has_prefix(translation) & has_extra_colon, strip_title_prefix(translation)
    ).otherwise(translation)


def in_content_namespace() -> Column:
    """Return a predicate for pages in namespace 0."""
    return F.col("namespace_id") == 0


def is_article() -> Column:
    """Return a predicate for pages in namespace 0 that are not redirects."""
    return in_content_namespace() & ~F.col("is_redirect")

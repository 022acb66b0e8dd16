"""Patterns and parsers for MediaWiki SQL dumps: file names, statements, tuples and quoted strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_TABLE = "page"
LINK_TABLE = "langlinks"

# Matches a full dump file name, capturing the language and the table.
DUMP_NAME_PATTERN = rf"(?s)(.+)wiki-latest-({PAGE_TABLE}|{LINK_TABLE})\.sql(?:\.gz)?"

INSERT_PREFIX = "INSERT INTO"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Possessive quantifiers keep matching linear and avoid stack overflows on megabyte-long lines.
_STRING_CONTENT_PATTERN = r"(?:[^'\\]++|\\.)*+"
_STRING_PATTERN = f"'{_STRING_CONTENT_PATTERN}'"
_PAGE_PREFIX_PATTERN = rf"\([0-9]++,-?[0-9]++,{_STRING_PATTERN},"
_FIELD_PATTERN = rf"(?:{_STRING_PATTERN}|[^',()]++)"

# Page id, namespace, title, and the remaining fields up to the next parenthesis, so no other tuple is consumed.
PAGE_TUPLE_PATTERN = rf"(?s){_PAGE_PREFIX_PATTERN}[^()]*+"
# Page id, target language, target title.
LINK_TUPLE_PATTERN = rf"(?s)\([0-9]++,{_STRING_PATTERN},{_STRING_PATTERN}\)"
# A well-formed page tuple, including its closing parenthesis.
FULL_PAGE_TUPLE_PATTERN = (
    rf"(?s){_PAGE_PREFIX_PATTERN}{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\)"
)

# Capture a page's redirect flag or length as group 1. Recent dumps omit the restrictions field after the title.
_BEFORE_REDIRECT_PATTERN = rf"(?s)\A{_PAGE_PREFIX_PATTERN}(?:'[^']*+',)?+"
REDIRECT_FIELD_PATTERN = rf"{_BEFORE_REDIRECT_PATTERN}([01]),"
LENGTH_FIELD_PATTERN = rf"{_BEFORE_REDIRECT_PATTERN}(?:[^,]*+,){{6}}([0-9]++),"


def extract_dump_lang(file_name: Column | str) -> Column:
    """Extract the language from a dump file name, or an empty string for any other file."""
    return F.regexp_extract(file_name, rf"\A{DUMP_NAME_PATTERN}\z", 1)


def extract_dump_table(file_name: Column | str) -> Column:
    """Extract the table name from a dump file name, or an empty string for any other file."""
    return F.regexp_extract(file_name, rf"\A{DUMP_NAME_PATTERN}\z", 2)


def decode_utf8_ignore_invalid(line_bytes: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Spark can only replace invalid bytes with U+FFFD, so any U+FFFD already in the input is escaped while
    the inserted ones are removed.
    """
    raw = line_bytes.cast("string")
    escapes = [("~", "~0"), (_REPLACEMENT_CHAR, "~1")]
    text = raw
    for char, escaped in escapes:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit(_REPLACEMENT_CHAR), F.lit(""))
    for char, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(text)


def _split_part(text: Column, separator: str, position: int) -> Column:
    return F.substring_index(
        F.substring_index(text, separator, position), separator, -1
    )


def extract_number_field(dump_tuple: Column, position: int, data_type: str) -> Column:
    """Extract a tuple's leading numeric field at 1-based ``position``, or null if it overflows ``data_type``."""
    return _split_part(_split_part(dump_tuple, "(", 2), ",", position).try_cast(
        data_type
    )


def extract_string_field(dump_tuple: Column, position: int) -> Column:
    """Extract a tuple's n-th quoted string (1-based), unescaping only quotes and backslashes.

    Nearly all tuples contain no escapes and can be split on quotes, which is several times faster than a regex.
    """
    escaped = F.regexp_extract_all(
        dump_tuple, F.lit(f"(?s)'({_STRING_CONTENT_PATTERN})'"), 1
    )[position - 1]
    unescaped = F.regexp_replace(escaped, r"""\\(['"\\])""", "$1")
    return F.when(dump_tuple.contains("\\"), unescaped).otherwise(
        _split_part(dump_tuple, "'", 2 * position)
    )

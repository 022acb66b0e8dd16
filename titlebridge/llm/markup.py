"""Tokenise HTML into tags and text in linear time, even when it is malformed.

The standard library's parser takes quadratic time on unterminated tags and comments, so one page could stall a task.
Here they extend to the end of the page, as in a browser.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits: that already exceeds every code point, and int() rejects thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def iter_html_events(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield parse events: ``TEXT`` with entity-decoded text, ``START`` with a tag and attributes, ``END`` with a tag.

    Comments, declarations and the contents of ``script``, ``style`` and ``textarea`` elements are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), {}
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            yield END, tag, {}
        elif tag:
            attributes = _ATTRIBUTE_PATTERN.findall(match["attributes"])
            yield START, tag, {
                name.lower(): "".join(values) for name, *values in attributes
            }
            if match["attributes"][-2:] in _SELF_CLOSING_SUFFIXES:
                yield END, tag, {}
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield TEXT, _decode_entities(html[pos:]), {}

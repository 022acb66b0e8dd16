"""Parse an HTML page into a tree of block elements and text blocks, and classify boilerplate from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

from titlebridge.llm import markup

# Tags grouped by their role in a page. All other tags are inline and belong to the enclosing block.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup address summary".split()
)
PROSE_TAGS |= set("table caption thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = set("nav aside footer menu dialog search".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("div section article main header form fieldset center details".split())
)
_FORM_CONTROL_TAGS = set("select textarea button label".split())
_NON_CONTENT_TAGS = _FORM_CONTROL_TAGS | set(
    "title script style noscript template svg canvas object iframe audio video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Boilerplate keywords in classes, ids and roles. The "topical" ones are ambiguous: they may also be an article's topic.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo|nav|navbar|menubar|breadcrumbs?|pagination|topbar|masthead|footer|contentinfo"
    r"|sidebar|comments?|replies|popup|newsletter|subscribe"
    r"|(?P<topical>banner|navigation|menu|complementary|widgets?|related|share|sharing|social|cookies?|consent|notice"
    r"|alert|dialog|modal|copyright)"
)
# A name with one of these prefixes describes an element's contents or topic rather than its type.
_MODIFIER_WORDS = {"has", "with", "no", "tag", "category"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SENTENCE_TERMINATORS = tuple(".!?…。！？")


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NO = 0
    # The name has a boilerplate keyword that could also be a topic, e.g. "share-bar" versus "market-share".
    HINTED = 1
    NAMED = 2
    DECLARED = 3


@dataclass(eq=False, slots=True)
class Element:
    """An element spanning text blocks ``[first, stop)``. Elements with equal paths from the root share a ``path`` id."""

    parent: "Element | None"
    tag: str
    path: int = 0
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    in_article: bool = False
    first: int = 0
    stop: int = 0
    cells: int = 0


@dataclass(eq=False, slots=True)
class TextBlock:
    """A contiguous run of text. ``plain`` is the same text without inline elements that are named as boilerplate."""

    element: Element
    text: str
    plain: str
    link_length: int

    @property
    def is_prose(self) -> bool:
        """Whether the block is in a prose element rather than directly in a generic container such as ``div``."""
        return self.element.tag in PROSE_TAGS

    @property
    def is_sentence(self) -> bool:
        return self.element.tag not in HEADING_TAGS and self.text.rstrip(
            "\"'”’»)"
        ).endswith(_SENTENCE_TERMINATORS)


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


def _words(name: str) -> list[str]:
    return list(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _classify_name(
    name: str, names_a_kind: bool, is_page_level: bool = False
) -> BoilerplateLevel:
    """Classify a name by its boilerplate keywords.

    A matching name is ``NAMED`` if at least two of these hold, and ``HINTED`` otherwise: it has an unambiguous keyword,
    it consists only of keywords, and it describes the element's type (``names_a_kind``).
    """
    words = _words(name)
    matches = [
        _BOILERPLATE_WORD_PATTERN.fullmatch(
            "masthead" if word == "header" and is_page_level else word
        )
        for word in words
    ]
    if not any(matches) or words[0] in _MODIFIER_WORDS:
        return BoilerplateLevel.NO
    has_unambiguous_keyword = any(match and not match["topical"] for match in matches)
    return (
        BoilerplateLevel.NAMED
        if has_unambiguous_keyword + all(matches) + names_a_kind >= 2
        else BoilerplateLevel.HINTED
    )


def _classify_element(
    tag: str, attributes: dict, is_page_level: bool = False
) -> BoilerplateLevel:
    """Return the highest boilerplate level among an element's id, classes and roles.

    Ids, and classes on headings, sections and articles, often just repeat the topic. Other classes and roles describe
    the element's type.
    """
    is_section_or_heading = tag in HEADING_TAGS or tag in ("section", "article")
    describes_type = {"id": False, "class": not is_section_or_heading, "role": True}
    names = (
        (name, is_type)
        for attribute, is_type in describes_type.items()
        for name in attributes.get(attribute, "").split()
    )
    return max(
        (_classify_name(*name, is_page_level) for name in names),
        default=BoilerplateLevel.NO,
    )


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())


class Page:
    """A parsed HTML page: its ``title``, its text ``blocks`` in document order, and its ``elements`` in pre-order."""

    def __init__(self, html: str):
        self.elements = [Element(None, "body")]
        self.blocks = []
        self._element = self.elements[0]
        self._open = Counter()
        self._paths = {}
        self._title = []
        self._pieces = []
        self._plain_pieces = []
        self._link_length = 0
        self._in_link = self._in_code = False
        self._unseen_tag = None
        self._open_unseen = Counter()
        self._named_tag = None
        self._open_named = 0
        self._around_named = None
        for event_type, value, attributes in markup.iter_html_events(html):
            if event_type == markup.TEXT:
                self._text(value)
            elif event_type == markup.START:
                self._start(value, attributes)
            else:
                self._end(value)
        while self._element:
            self._leave()
        self.title = _collapse_whitespace(self._title)

    def _end_block(self) -> None:
        if text := _collapse_whitespace(self._pieces):
            plain = (
                text
                if len(self._plain_pieces) == len(self._pieces)
                else _collapse_whitespace(self._plain_pieces)
            )
            self.blocks.append(
                TextBlock(self._element, text, plain, min(self._link_length, len(text)))
            )
            parent = self._element.parent
            # A leading heading such as "3 comments" marks its parent element as boilerplate.
            if (
                self._element.tag in HEADING_TAGS
                and parent.first == len(self.blocks) - 1
            ):
                if _classify_name(text, names_a_kind=False) == BoilerplateLevel.NAMED:
                    parent.furniture = max(parent.furniture, BoilerplateLevel.NAMED)
        self._pieces, self._plain_pieces, self._link_length = [], [], 0

    def _leave(self) -> str:
        self._end_block()
        closed_element = self._element
        closed_element.stop, self._element = len(self.blocks), closed_element.parent
        self._in_link = self._in_code = False
        self._open_named *= closed_element is not self._around_named
        self._open[closed_element.tag] -= 1
        return closed_element.tag

    def _enter(self, tag: str, attributes: dict) -> None:
        self._end_block()
        while self._element.tag == "p" or self._element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        parent = self._element
        is_page_level = not any(
            self._open[ancestor] for ancestor in ("article", "main", "section")
        )
        boilerplate_level = _classify_element(tag, attributes, is_page_level)
        if (
            tag in _BOILERPLATE_TAGS
            and parent.tag != "blockquote"
            or _is_hidden(attributes)
        ):
            boilerplate_level = BoilerplateLevel.DECLARED
        elif tag == "form" or tag == "header" and is_page_level or self._open_named:
            boilerplate_level = BoilerplateLevel.NAMED
        # Divs can only be distinguished by class or id, and the columns of a layout table only by position.
        parent.cells += tag == "td"
        name_words = (
            _words(attributes.get("class") or attributes.get("id", ""))
            if tag == "div"
            else ()
        )
        path_key = (
            parent.path,
            tag,
            parent.cells,
            boilerplate_level >= BoilerplateLevel.NAMED,
            *name_words,
        )
        path_id = self._paths.setdefault(path_key, len(self._paths) + 1)
        self._element = Element(
            parent,
            tag,
            path_id,
            boilerplate_level,
            parent.in_article or tag == "article",
            len(self.blocks),
        )
        self.elements.append(self._element)
        self._open[tag] += 1

    def _start(self, tag: str, attributes: dict) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._enter(tag, attributes)
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS and (
            tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag not in _VOID_TAGS:
            self._start_inline(tag, attributes)

    def _start_inline(self, tag: str, attributes: dict) -> None:
        self._in_code |= tag == "code"
        if tag == "a":
            href = attributes.get("href")
            # An in-page anchor link inside a heading counts as plain text.
            self._in_link = href is not None and not (
                href.startswith("#") and self._element.tag in HEADING_TAGS
            )
        if self._open_named:
            self._open_named += tag == self._named_tag
        # Inside source code, a class such as "comment" is only for syntax highlighting.
        elif (
            not (self._in_code or self._open["pre"])
            and _classify_element(tag, attributes) == BoilerplateLevel.NAMED
        ):
            self._named_tag, self._open_named, self._around_named = (
                tag,
                1,
                self._element,
            )

    def _end(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = None
        elif self._open[tag]:
            self._unseen_tag = None
            while self._leave() != tag:
                pass
        else:
            self._in_link &= tag != "a"
            self._in_code &= tag != "code"
            self._open_named -= self._open_named > 0 and tag == self._named_tag

    def _text(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._plain_pieces += [data] * (not self._open_named)
            self._link_length += self._in_link * len(data)
        elif self._unseen_tag == "title":
            self._title.append(data)

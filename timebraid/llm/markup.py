"""Tokenize raw HTML into a well-nested stream of block tags and text, and classify elements by role."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from enum import Enum
from functools import lru_cache
from typing import NamedTuple

# Limit token nesting to bound recursion. Paragraphs, headings and elements with a role get a slightly higher limit.
MAX_DEPTH = 64
_MAX_ROLE_DEPTH = MAX_DEPTH + 16
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag names, grouped by how they are handled.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("html head body hr".split())
_HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select object canvas audio video".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody"},
    "th": {"td", "th", "tr", "tbody"},
    "tr": {"tr", "tbody"},
    "thead": {"tbody"},
}
# Words that commonly appear in the class, id and role attributes of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disclaimer foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# In a name such as "has-sidebar", these words indicate that the element itself is not boilerplate.
_MODIFIERS = frozenset({"has", "with", "without"})

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|(?<!\d)\d\d?(?!\d)")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


class Role(Enum):
    """The kind of content an element likely holds, inferred from its tag and attributes."""

    ARTICLE = "the article"
    MAIN = "the part of the page with the article"
    PLAIN = "anything"
    SUSPECT = "page furniture, unless it wraps the article"
    FURNITURE = "page furniture"


class Text(NamedTuple):
    """A block of decoded text and the approximate number of its characters inside links."""

    content: str
    link_chars: int


# A start tag is represented by its label: the tag name and the words of its class, id and role, joined by dots.
Token = str | Text
END_TAG = "/"


def tokenize(page: str) -> Iterator[Token]:
    """Yield the page's tokens, with an ``END_TAG`` for every start tag even if the markup is malformed.

    Inline elements are merged into their block. One line break becomes a space, and two end the block. Comments,
    scripts, styles and embedded objects are dropped. Plain containers nested beyond ``MAX_DEPTH`` only separate
    blocks, but at any depth an end tag closes its matching element and boilerplate is still marked.
    """
    elements = _OpenElements()
    buffer, previous_tag = _TextBuffer(), ""
    for text, is_end_tag, tag, label in _scan_tags(page):
        if text:
            buffer.add(text)
        is_blank_line = tag == previous_tag == "br" and not text.strip()
        previous_tag = tag
        if is_blank_line:
            yield from elements.enclose(buffer.take())
        elif tag in _INLINE_TAGS or tag == "br":
            buffer.inline(tag, label, is_end_tag)
        elif tag and tag not in _VOID_TAGS:
            yield from elements.enclose(buffer.take())
            yield from elements.end(elements.ended_by(tag, is_end_tag))
            if not is_end_tag and tag not in _BREAK_TAGS:
                yield from elements.start(tag, label)
    yield from elements.enclose(buffer.take())
    yield from [END_TAG] * elements.depth


@lru_cache(maxsize=1 << 14)
def role_of(label: str) -> Role:
    """Infer an element's role from its label."""
    tag, *words = label.split(".")
    if tag in _BOILERPLATE_TAGS or "hidden" in words:
        return Role.FURNITURE
    if tag == "main":
        return Role.MAIN
    if tag in ("header", "form", "button") or (
        _BOILERPLATE_WORDS.intersection(words) and _MODIFIERS.isdisjoint(words)
    ):
        return Role.SUSPECT
    return Role.ARTICLE if tag == "article" else Role.PLAIN


class _OpenElements:
    """The stack of open elements. ``depth`` counts those that emitted a start token."""

    def __init__(self):
        self.depth = 0
        # Entries are (tag, whether it emitted a token, label of any enclosing boilerplate that emitted none).
        self._stack: list[tuple[str, bool, str]] = [("", False, "")]
        self._counts: Counter[str] = Counter()

    def start(self, tag: str, label: str) -> list[Token]:
        role = role_of(label)
        boilerplate_label = self._stack[-1][2]
        is_semantic = role is not Role.PLAIN or tag == "p" or tag in HEADINGS
        has_token = self.depth < (_MAX_ROLE_DEPTH if is_semantic else MAX_DEPTH)
        if not has_token and (
            role is Role.FURNITURE or (role is Role.SUSPECT and not boilerplate_label)
        ):
            boilerplate_label = label
        self._stack.append((tag, has_token, boilerplate_label))
        self._counts[tag] += 1
        self.depth += has_token
        return [label] * has_token

    def ended_by(self, tag: str, is_end_tag: bool) -> int:
        """Return how many of the innermost elements the tag closes, explicitly or implicitly."""
        if is_end_tag and not self._counts[tag]:
            return 0
        for num_closed, (open_tag, _, _) in enumerate(reversed(self._stack)):
            if is_end_tag and open_tag == tag:
                return num_closed + 1
            if (
                not is_end_tag
                and open_tag != "p"
                and open_tag not in HEADINGS
                and tag not in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
            ):
                break
        return num_closed

    def end(self, count: int) -> list[Token]:
        previous_depth = self.depth
        for _ in range(count):
            tag, has_token, _ = self._stack.pop()
            self._counts[tag] -= 1
            self.depth -= has_token
        return [END_TAG] * (previous_depth - self.depth)

    def enclose(self, texts: list[Text]) -> list[Token]:
        boilerplate_label = self._stack[-1][2]
        return (
            [boilerplate_label, *texts, END_TAG]
            if boilerplate_label and texts
            else texts
        )


class _TextBuffer:
    """A buffer for the text seen since the last block tag."""

    def __init__(self):
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # The inline boilerplate tag whose text is being skipped, and the nesting depth of tags with that name.
        self._muting_tag, self._muting_depth = "", 0

    def add(self, text: str) -> None:
        if not self._muting_depth:
            decoded = (
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pieces.append(decoded)
            self._link_chars += len(decoded.strip()) if self._in_link else 0

    def inline(self, tag: str, label: str, is_end_tag: bool) -> None:
        if tag == "br":
            self.add(" ")
        elif self._muting_depth and tag == self._muting_tag:
            self._muting_depth += -1 if is_end_tag else 1
        elif (
            not is_end_tag
            and not self._muting_depth
            and role_of(label) is not Role.PLAIN
        ):
            self._muting_tag, self._muting_depth = tag, 1
        elif tag == "a":
            self._in_link = not is_end_tag and label.endswith(".href")

    def take(self) -> list[Text]:
        content = " ".join("".join(self._pieces).split())
        texts = [Text(content, min(self._link_chars, len(content)))] if content else []
        self._pieces, self._link_chars, self._muting_depth = [], 0, 0
        # A link may wrap a block, but an unclosed link must not turn the rest of the page into link text.
        self._in_link &= not texts
        return texts


def _scan_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, label)`` for each run of text and the tag that follows it."""
    position = 0
    while match := _TAG.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, name, attributes = match.groups("")
        tag = name.lower()
        if tag in _HIDDEN_TAGS:
            if not slash and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    page, position
                )
                position = end_match.end() if end_match else len(page)
            tag = ""
        yield text, bool(slash), tag, (
            _build_label(tag, attributes) if attributes else tag
        )
    yield page[position:], False, "", ""


def _build_label(tag: str, attributes: str) -> str:
    """Build a tag's label, omitting numbers of over two digits, which identify instances rather than element types."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    # A heading's id is usually a slug of its title, so it says nothing about its role.
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    words = {
        word.lower()
        for name in label_attrs
        if name in attrs
        for word in _NAME_WORD.findall(attrs[name])
    }
    words.discard("hidden")
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        words.add("hidden")
    return ".".join([tag, *sorted(words), *(["href"] if "href" in attrs else [])])

"""Identify the wrapper slots that contain the main article.

Prose is text that varies between pages, is not mostly links, and is outside any element named or
captioned as boilerplate. The article is the region where prose is concentrated. Slots are weighted
by their average text length across the site, so short articles resolve to the same slots as long ones.
"""

import re
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

from timebraid.llm.markup import HEADINGS, Role, role_of
from timebraid.llm.wrappers import (
    GROUP,
    TEXT,
    Term,
    iter_blocks,
    content_digest,
    hash_path,
)

# Template text must be fixed, and identical on the current page and at least this many sample pages.
_MIN_TEMPLATE_PAGES = 4
_MAX_LINK_SHARE = 0.7
# Minimum shares of a region's prose for selecting the article: any container (dominant), a container with
# article markup or the headline (marked), or the region itself based on its direct child paragraphs (loose).
_DOMINANT_SHARE = 0.5
_MARKED_SHARE = 0.25
_LOOSE_SHARE = 0.1
# Down-weight repeated, structured containers: they are more often comments or teasers than article content.
_RECORD_WEIGHT = 0.25

_PARAGRAPHS = frozenset({TEXT, "p", "pre", "blockquote", "ul", "ol", "dl", "figure"})
# Captions that commonly introduce a section of comments, links or ads.
_BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*((reader |user )?comments?|responses|replies|kommentare|commentaires|comentarios|advertisement"
    r"|sponsored|related( articles| posts| stories)?)[\W\d]*",
    re.IGNORECASE,
)


class _Region(NamedTuple):
    """An element or slot with non-prose content removed, plus its prose weight and whether it has a headline."""

    tag: str
    role: Role
    parts: list["_Region"]
    prose: float
    headline: bool
    slot: Term | None = None

    def walk(self) -> Iterator["_Region"]:
        """Yield this region and its descendants in pre-order."""
        stack = [self]
        while stack:
            current = stack.pop()
            stack += reversed(current.parts)
            yield current


def extract_article_blocks(aligned: Term) -> list[str]:
    """Return the current page's text blocks that align with the article's slots, in page order."""
    children = list(
        _iter_content_regions(
            aligned, "", _mean_chars_per_page(aligned), in_article=False
        )
    )
    page = _Region(
        "", Role.PLAIN, children, sum(child.prose for child in children), False
    )
    slots = [
        node.slot
        for region in _narrow_to_article(page)
        for node in region.walk()
        if node.slot
    ]
    return [
        text
        for _, text in sorted(block for slot in slots for block in iter_blocks(slot))
    ]


def propagate_template_text(wrapper: Term) -> Term:
    """Copy template text to rarely seen text slots with the same label path.

    A typical page may align with either slot, and its template text must be removed in both cases.
    """

    def iter_text_slots(term: Term, parent_path: int) -> Iterator[tuple[int, Term]]:
        path = hash_path(term, parent_path)
        for child in term.parts:
            yield from (
                [(path, child)] if child.label == TEXT else iter_text_slots(child, path)
            )

    def propagate(term: Term, parent_path: int) -> Term:
        if term.label != TEXT:
            return term._replace(
                parts=tuple(
                    propagate(child, hash_path(term, parent_path))
                    for child in term.parts
                )
            )
        if term.pages >= _MIN_TEMPLATE_PAGES or not (
            template := templates_by_path.get(parent_path)
        ):
            return term
        chars, link_chars = (
            count * template.pages // term.pages
            for count in (term.chars, term.link_chars)
        )
        return template._replace(
            optional=term.optional,
            repeated=term.repeated,
            chars=chars,
            link_chars=link_chars,
        )

    sorted_slots = sorted(iter_text_slots(wrapper, 0), key=lambda item: item[1].lead)
    templates_by_path = {
        path: slot for path, slot in sorted_slots if _has_template(slot)
    }
    return propagate(wrapper, 0)


def _iter_content_regions(
    term: Term, parent_tag: str, page_chars: float, in_article: bool
) -> Iterator[_Region]:
    """Yield a term's content regions, skipping boilerplate and slots that are empty on the current page."""
    if term.label == GROUP:
        for child in term.parts:
            yield from _iter_content_regions(child, parent_tag, page_chars, in_article)
    elif term.label == TEXT:
        if term.blocks and (_is_prose(term) or (in_article and parent_tag in HEADINGS)):
            yield _Region(
                TEXT,
                Role.PLAIN,
                [],
                _mean_chars_per_page(term),
                parent_tag == "h1",
                term,
            )
    elif (role := role_of(term.label)) is not Role.FURNITURE:
        tag = term.label.partition(".")[0]
        in_content = in_article or tag in ("article", "main")
        children = [
            node
            for child in term.parts
            for node in _iter_content_regions(child, tag, page_chars, in_content)
        ]
        weight = (
            _RECORD_WEIGHT
            if term.repeated and tag in ("div", "li", "article") and len(children) > 1
            else 1
        )
        prose = weight * sum(child.prose for child in children)
        region = _Region(
            tag, role, children, prose, any(child.headline for child in children)
        )
        if (
            role is not Role.SUSPECT and not _has_boilerplate_caption(term, tag)
        ) or _wraps_article(region, page_chars):
            yield from [region] if children else []
        elif "header" in term.label:
            yield from _headlines_in_header(region, in_article)


def _has_template(slot: Term) -> bool:
    return slot.is_fixed and slot.lead >= _MIN_TEMPLATE_PAGES


def _is_prose(slot: Term) -> bool:
    is_template = _has_template(slot) and slot.digest == content_digest(slot)
    return not is_template and slot.link_chars <= _MAX_LINK_SHARE * slot.chars


def _has_boilerplate_caption(element: Term, tag: str) -> bool:
    if (
        tag not in ("div", "section")
        or len(children := list(filter(_has_page_text, element.parts))) < 2
    ):
        return False
    caption = (
        children[0]
        if children[0].label == TEXT
        else next(filter(_has_page_text, children[0].parts))
    )
    return bool(caption.blocks) and all(
        _BOILERPLATE_CAPTION.fullmatch(text) for _, text in iter_blocks(caption)
    )


def _has_page_text(term: Term) -> bool:
    """Return whether the term has text on the current page; some terms occur only on other pages."""
    return bool(term.blocks) or any(map(_has_page_text, term.parts))


def _wraps_article(region: _Region, page_chars: float) -> bool:
    """Return whether the region contains the article; even a form or ``sidebar-left`` can wrap the whole page."""
    nodes = list(region.walk())
    has_body = any(node.slot and not node.headline for node in nodes)
    return any(node.role is Role.MAIN for node in nodes) or (
        region.headline
        and has_body
        and region.tag != "header"
        and region.prose >= _MARKED_SHARE * page_chars
    )


def _headlines_in_header(header: _Region, in_article: bool) -> list[_Region]:
    """Return a header's headlines that are inside an article or known to vary, to exclude the site title."""
    headlines = (region for region in header.walk() if region.tag == "h1")
    return [
        headline
        for headline in headlines
        if in_article or _max_slot_pages(headline) >= _MIN_TEMPLATE_PAGES
    ]


def _max_slot_pages(region: _Region) -> int:
    return max(node.slot.pages for node in region.walk() if node.slot)


def _narrow_to_article(region: _Region) -> list[_Region]:
    """Find the article by descending into article markup, or else into the container with most of the prose."""
    if region.role is Role.ARTICLE or not region.parts:
        return [region]
    marked_regions = [
        node
        for child in region.parts
        for node in child.walk()
        if _is_marked_article(node, region)
    ]
    if marked_regions:
        return _narrow_to_article(
            max(marked_regions, key=attrgetter("headline", "prose"))
        )

    headings = [child for child in region.parts if child.tag in HEADINGS]
    direct_prose = sum(
        child.prose for child in region.parts if child.tag in _PARAGRAPHS
    )
    containers = [
        child for child in region.parts if any(node.parts for node in child.parts)
    ]
    best = max(
        containers,
        key=lambda child: (_has_headline_and_prose(child, region), child.prose),
        default=None,
    )
    if best and _has_headline_and_prose(best, region) and best.prose > direct_prose:
        return _narrow_to_article(best)
    is_article = direct_prose >= _LOOSE_SHARE * region.prose or (
        direct_prose and headings
    )
    if is_article or not best or best.prose < _DOMINANT_SHARE * region.prose:
        return [region]
    titles = (
        []
        if best.headline
        else [node for node in region.walk() if node.tag == "h1"] or headings
    )
    return [*titles, *_narrow_to_article(best)]


def _is_marked_article(region: _Region, ancestor: _Region) -> bool:
    """Return whether the region is marked as main content or as a substantial article.

    Teasers and comments also use article markup, but have no headline and little prose.
    """
    is_substantial = region.headline or region.prose >= _MARKED_SHARE * ancestor.prose
    return region.role is Role.MAIN or (region.role is Role.ARTICLE and is_substantial)


def _has_headline_and_prose(region: _Region, parent: _Region) -> bool:
    """Return whether the region has a headline and a body with at least ``_MARKED_SHARE`` of the parent's prose."""
    body_prose = sum(
        node.prose for node in region.walk() if node.slot and not node.headline
    )
    return region.headline and body_prose >= _MARKED_SHARE * parent.prose


def _mean_chars_per_page(term: Term) -> float:
    """Sum the mean characters per page over the slots that are populated on the current page."""
    return (
        term.chars / (term.pages + 1)
        if term.blocks
        else sum(map(_mean_chars_per_page, term.parts))
    )

"""Union-free regular expressions over HTML tokens, inferred by aligning the pages of one site.

Each page is first parsed into its own expression, with adjacent repeats merged. Two expressions
are then aligned level by level. Differing text nodes become a slot, a sequence that the other side
repeats becomes one occurrence of that repeated group, and any other unmatched term becomes optional.
Terms that only differ in position are deduplicated, so a wrapper grows with layout variety, not page count.
"""

import json
import zlib
from collections.abc import Container, Iterable, Iterator, Sequence
from typing import NamedTuple

from xxhash import xxh64_intdigest

from timebraid.llm.markup import END_TAG, Text, Token

TEXT = "#text"
GROUP = "#group"

_MAX_GROUP_LENGTH = 4
_LOOK_AHEAD = 12
_LEFT, _BOTH, _RIGHT = range(3)
# Without a class or an id these tags are too generic to identify an element, so their content is compared.
_GENERIC_TAGS = frozenset({"div", "table", "tbody", "tr", "td"})


class Term(NamedTuple):
    """An expression node: an element with child ``parts``, a ``GROUP`` of parts, or a ``TEXT`` node.

    A text node tracks its total ``chars`` and ``link_chars``, and the number of ``pages`` it was learned
    from. Its content is chosen by majority vote: ``digest`` identifies the current candidate, and ``lead``
    is that candidate's net vote count. ``blocks`` holds the text blocks of the current page.
    """

    label: str
    parts: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    chars: int = 0
    link_chars: int = 0
    pages: int = 0
    digest: int | None = None
    lead: int = 0
    blocks: tuple = ()

    @property
    def is_fixed(self) -> bool:
        """Whether the text is fixed rather than a slot: always if over 75% of pages agree, never at 50% or less."""
        return 2 * self.lead > self.pages

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        if self.label == TEXT:
            body = "#fixed" if self.is_fixed else "#slot"
        elif self.label != GROUP:
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "+", "?", "*")[2 * self.optional + self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def parse_page(tokens: Iterable[Token]) -> Term:
    """Parse the tokens of one page into an expression."""
    labels, levels = [], [[]]
    for position, token in enumerate(tokens):
        if isinstance(token, Text):
            block = (position, token.content)
            _append_and_merge_repeats(
                levels[-1],
                Term(
                    TEXT,
                    chars=len(token.content),
                    link_chars=token.link_chars,
                    blocks=block,
                ),
            )
        elif token == END_TAG:
            element = Term(labels.pop(), tuple(levels.pop()))
            if element.parts:
                _append_and_merge_repeats(levels[-1], element)
        else:
            labels.append(token)
            levels.append([])
    return Term(GROUP, tuple(levels[0]))


def as_example(page: Term) -> Term:
    """Convert a page to a training example by replacing its text content with digests."""
    if page.label != TEXT:
        return page._replace(parts=tuple(map(as_example, page.parts)))
    return page._replace(pages=1, digest=content_digest(page), lead=1, blocks=())


def content_digest(text: Term) -> int:
    """Return the CRC32 digest of a text node's content on the current page."""
    return zlib.crc32(
        "\n".join(block for _, block in sorted(iter_blocks(text))).encode()
    )


def generalize(one: Term, other: Term, repeated: bool = False) -> Term:
    """Merge two terms with the same label into an expression that matches both, up to reordered parts."""
    return Term(
        one.label,
        (
            tuple(_align_sequences(one.parts, other.parts))
            if one.parts or other.parts
            else ()
        ),
        one.optional or other.optional,
        one.repeated or other.repeated or repeated,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.pages + other.pages,
        (one if one.lead >= other.lead else other).digest,
        (
            one.lead + other.lead
            if one.digest == other.digest
            else abs(one.lead - other.lead)
        ),
        (
            (one.blocks, other.blocks)
            if one.blocks and other.blocks
            else one.blocks or other.blocks
        ),
    )


def iter_blocks(text: Term) -> Iterator[tuple[int, str]]:
    """Yield each block's position and content. Blocks are stored as nested pairs to avoid copying on merge."""
    stack = [text.blocks] if text.blocks else []
    while stack:
        pair = stack.pop()
        if isinstance(pair[0], int):
            yield pair
        else:
            stack += pair


def hash_path(term: Term, parent_hash: int) -> int:
    """Hash the label path to a term, given its parent's path hash. Groups are not part of the path."""
    return (
        parent_hash
        if term.label == GROUP
        else xxh64_intdigest(term.label.encode(), parent_hash) >> 1
    )


def element_paths(term: Term, parent_hash: int = 0) -> set[int]:
    """Return the path hashes of the term and all its descendant elements."""
    path = hash_path(term, parent_hash)
    return {path}.union(
        *(element_paths(part, path) for part in term.parts if part.parts)
    )


def remove_elements(term: Term, paths: Container[int], parent_hash: int = 0) -> Term:
    """Remove the elements at ``paths`` (see ``element_paths``) and prune any ancestors left empty."""
    path = hash_path(term, parent_hash)
    parts = (
        ()
        if path in paths
        else (remove_elements(part, paths, path) for part in term.parts)
    )
    return term._replace(
        parts=tuple(part for part in parts if part.parts or part.label == TEXT)
    )


def to_json(wrapper: Term) -> str:
    """Serialize a learned wrapper to JSON for storage in a column."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by ``to_json``."""

    def build_term(label: str, parts: list, *fields) -> Term:
        return Term(label, tuple(build_term(*part) for part in parts), *fields[:-1])

    return build_term(*json.loads(text))


def _append_and_merge_repeats(terms: list[Term], term: Term) -> None:
    """Append a term in place, merging the end of the list into the preceding terms if it repeats them."""
    if terms and _is_repetition(terms[-1], term):
        terms[-1] = generalize(terms[-1], term, repeated=True)
        return
    if terms and terms[-1].label == GROUP and _is_repetition(terms[-1].parts[-1], term):
        *leading, last = terms[-1].parts
        terms[-1] = terms[-1]._replace(
            parts=(*leading, generalize(last, term, repeated=True))
        )
        return
    terms.append(term)
    for size in range(2, min(_MAX_GROUP_LENGTH, len(terms) - 1) + 1):
        suffix = Term(GROUP, tuple(terms[-size:]))
        preceding = terms[-size - 1]
        prev_group, span = (
            (preceding, 1)
            if preceding.label == GROUP
            else (Term(GROUP, tuple(terms[-2 * size : -size])), size)
        )
        if _is_repetition(prev_group, suffix):
            terms[-size - span :] = [generalize(prev_group, suffix, repeated=True)]
            return


def _align_sequences(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    """Align and merge two sequences. A term at a different position in each is kept once, with combined counts."""
    alignment = list(_iter_aligned_terms(left, right))
    terms = [term for term, _ in alignment]
    unmatched_left: dict[tuple[str, ...], list[int]] = {}
    for index, (term, side) in enumerate(alignment):
        if side == _LEFT:
            unmatched_left.setdefault(_term_signature(term), []).append(index)
    for index, (term, side) in enumerate(alignment):
        candidates = (
            unmatched_left.get(_term_signature(term), []) if side == _RIGHT else []
        )
        for left_index in candidates:
            if _has_similar_content(terms[left_index], term):
                terms[left_index], terms[index] = (
                    generalize(terms[left_index], term),
                    None,
                )
                candidates.remove(left_index)
                break
    return [term for term in terms if term]


def _iter_aligned_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term, int]]:
    """Yield each aligned term with its source side. On a mismatch, skip ahead to the nearest match."""
    i = j = 0
    while i < len(left) and j < len(right):
        skips = (
            (skip, total - skip)
            for total in range(_LOOK_AHEAD)
            for skip in range(total + 1)
        )
        matches = (
            (a, b, match)
            for a, b in skips
            if (match := _match_at(left, i + a, right, j + b))
        )
        skip_left, skip_right, match = next(matches, (1, 1, None))
        yield from _mark_unmatched_optional(
            left[i : i + skip_left], right[j : j + skip_right]
        )
        i, j = i + skip_left, j + skip_right
        if match:
            merged, consumed_left, consumed_right = match
            i, j = i + consumed_left, j + consumed_right
            yield merged, _BOTH
    yield from _mark_unmatched_optional(left[i:], right[j:])


def _mark_unmatched_optional(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term, int]]:
    return [
        (_make_optional(term), side)
        for side, terms in ((_LEFT, left), (_RIGHT, right))
        for term in terms
    ]


def _term_signature(term: Term) -> tuple[str, ...]:
    return (
        tuple(part.label for part in term.parts)
        if term.label == GROUP
        else (term.label,)
    )


def _make_optional(term: Term) -> Term:
    return term if term.optional else term._replace(optional=True)


def _match_at(
    left: Sequence[Term], i: int, right: Sequence[Term], j: int
) -> tuple[Term, int, int] | None:
    """Return the merged term and the number of terms consumed per side, or None if these positions don't match."""
    if i >= len(left) or j >= len(right):
        return None
    one, other = left[i], right[j]
    if _has_similar_content(one, other):
        return generalize(one, other), 1, 1
    if one.label == GROUP and _has_similar_content(
        one, group := Term(GROUP, right[j : j + len(one.parts)])
    ):
        return generalize(one, group), 1, len(group.parts)
    if other.label == GROUP and _has_similar_content(
        group := Term(GROUP, left[i : i + len(other.parts)]), other
    ):
        return generalize(group, other), len(group.parts), 1
    return None


def _is_repetition(one: Term, other: Term) -> bool:
    """Return whether adjacent terms on a page are occurrences of the same pattern."""
    return _has_similar_content(one, other, overlap=1.0)


def _has_similar_content(one: Term, other: Term, overlap: float = 0.5) -> bool:
    if one.label != other.label:
        return False
    if one.label == GROUP:
        pairs = zip(one.parts, other.parts)
        return len(one.parts) == len(other.parts) and all(
            _has_similar_content(a, b, overlap) for a, b in pairs
        )
    if one.label not in _GENERIC_TAGS:
        return True
    left_labels = _get_text_labels(one)
    right_labels = _get_text_labels(other)
    return len(left_labels & right_labels) >= overlap * len(left_labels | right_labels)


def _get_text_labels(term: Term) -> set[tuple[str, bool]]:
    """Return a ``(label, is_mostly_links)`` pair for each element in the term that directly contains text."""
    labels = {
        (term.label, 2 * part.link_chars > part.chars)
        for part in term.parts
        if part.label == TEXT
    }
    return labels.union(*(_get_text_labels(part) for part in term.parts if part.parts))

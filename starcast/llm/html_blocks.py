"""Segment an HTML page into blocks of visible text, annotated with features from the markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

# Page zones, ordered from least to most likely to contain the main content. FURNITURE is boilerplate.
FURNITURE, PLAIN, MAIN, ARTICLE = range(N_ZONES := 4)
# How strongly a class, id or role indicates boilerplate, from a partial match (`reader-comments`) to a full match.
WEAK, FIRM, WHOLE = range(3)
NO_SECTION = -1

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1[^>]*>?|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Standard HTML elements, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section td".split()
)
_BLOCK_BOUNDARY_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu ol p pre "
    "summary table th tr ul".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote figure p pre section table".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords commonly found in the classes, ids and roles of boilerplate elements.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTEXT_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS
_CONTEXT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.I)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# Names such as `has-sidebar` or `tag-social` describe the article rather than identify a page component.
_MODIFIER_PREFIXES = ("has-", "has_", "with-", "no-", "tag-", "category-")


@dataclass(frozen=True, eq=False)
class BoilerplateHint:
    """An element whose name suggests boilerplate. `outer` is the hint of the nearest such ancestor, if any."""

    position: int
    strength: int
    outer: BoilerplateHint | None


class Block(NamedTuple):
    """A run of text between two block boundaries. Blocks in the same article or wrapper share a `container`.

    Blocks in sibling sections share `section_of`, the sections' parent container. It is NO_SECTION for other blocks.
    """

    tag: str
    text: str
    n_tokens: int
    mostly_links: bool
    zone: int
    container: int
    section_of: int
    in_main: bool
    is_nested: bool
    hint: BoilerplateHint | None

    @property
    def tokens(self) -> str:
        """The tag followed by the block's words, separated by spaces."""
        return f"<{self.tag}> {self.text}"

    @property
    def is_declared(self) -> bool:
        """Whether the markup places the block in an article or in the page's main content."""
        return self.zone >= MAIN


class _ElementContext(NamedTuple):
    """Context inherited by an element's text. The first two fields rank how likely it is to be boilerplate."""

    is_furniture: bool = False
    n_firm_hints: int = 0
    zone: int = PLAIN
    container: int = 0
    section_of: int = NO_SECTION
    in_main: bool = False
    is_nested: bool = False
    hint: BoilerplateHint | None = None


@dataclass
class _Element:
    name: str
    block_tag: str
    in_link: bool
    place: _ElementContext


def parse_page_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Unclosed and unmatched tags are tolerated,
    and parsing takes linear time in the page length.
    """
    blocks: list[Block] = []
    stack = [_Element("", "body", False, _ElementContext())]
    open_counts = defaultdict(int)
    parts = _MARKUP_PATTERN.split(page)
    fragments = [(parts[0], stack[0])]

    def close_element(name: str) -> None:
        while open_counts[name]:
            open_counts[closed_name := stack.pop().name] -= 1
            if closed_name == name:
                break

    # The split yields five items per markup match: its four capture groups and the text that follows.
    for position, closing_slash, name, attributes, text in zip(
        count(1), parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if name:
            if (
                is_boundary := (name := name.lower()) in _BLOCK_BOUNDARY_TAGS
            ) and fragments:
                blocks += _block(fragments)
                fragments = []
            if closing_slash:
                close_element(name)
            elif name not in _VOID_TAGS and (
                is_boundary or name == "a" or not attributes.endswith("/")
            ):
                if is_boundary and stack[-1].block_tag == "p":
                    close_element("p")
                if name in _SIBLING_CLOSED_TAGS and name in (
                    stack[-1].name,
                    stack[-1].block_tag,
                ):
                    close_element(name)
                stack.append(_opened(name, attributes, position, stack[-1]))
                open_counts[name] += 1
        if text:
            fragments.append((text, stack[-1]))
    return blocks + _block(fragments) if fragments else blocks


def _opened(name: str, attributes: str, position: int, parent: _Element) -> _Element:
    has_context_attrs = attributes and _CONTEXT_ATTRIBUTE_PATTERN.search(attributes)
    context = parent.place
    if has_context_attrs or name in _CONTEXT_TAGS:
        matches = _ATTRIBUTE_PATTERN.findall(attributes) if has_context_attrs else ()
        context = _derive_element_context(
            name,
            {key.lower(): "".join(value) for key, *value in matches},
            position,
            context,
        )
    return _Element(
        name,
        name if name in _BLOCK_BOUNDARY_TAGS else parent.block_tag,
        parent.in_link or name == "a",
        context,
    )


def _derive_element_context(
    name: str, attributes: dict[str, str], position: int, parent: _ElementContext
) -> _ElementContext:
    _, n_firm_hints, zone, container, section_of, in_main, is_nested, hint = parent
    if name == "main" or attributes.get("role") == "main":
        zone = max(zone, MAIN)
        hint = None
        n_firm_hints = 0
        in_main = True
    elif name not in ("html", "body") and zone != FURNITURE:
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        zone = (
            FURNITURE
            if is_hidden or name in _BOILERPLATE_TAGS
            else ARTICLE if name == "article" else zone
        )
        if strengths := list(_iter_hint_strengths(name, attributes, parent.zone)):
            hint = BoilerplateHint(position, max(strengths), hint)
            n_firm_hints = n_firm_hints + (max(strengths) > WEAK)
    if name == "section" and section_of == NO_SECTION:
        section_of = container
    if name == "article" or (name in _CONTAINER_TAGS and parent.zone != ARTICLE):
        container = position
        is_nested = is_nested or parent.zone == ARTICLE
    return _ElementContext(
        zone == FURNITURE,
        n_firm_hints,
        zone,
        container,
        section_of,
        in_main,
        is_nested,
        hint,
    )


def _iter_hint_strengths(
    name: str, attributes: dict[str, str], parent_zone: int
) -> Iterator[int]:
    """Yield a hint strength for each of the element's tag, class, id and role names with a boilerplate keyword.

    The last word determines the meaning of a compound name: `reader-comments` is a comment section,
    but `comments-open` is not. The id of a heading or section is weak evidence, because it is an
    anchor derived from the content.
    """
    if name == "form":
        yield WHOLE
    labels = [
        (key, label)
        for key in ("class", "id", "role")
        for label in attributes.get(key, "").split()
    ]
    if not labels and name != "header":
        return
    tokenized_labels = [
        (key, _words(label))
        for key, label in [("tag", name), *labels]
        if not label.startswith(_MODIFIER_PREFIXES)
    ]
    is_site_level = parent_zone < MAIN and all(
        _ARTICLE_NAMES.isdisjoint(words) for _, words in tokenized_labels
    )
    for key, words in tokenized_labels:
        matches = [
            word in _BOILERPLATE_NAMES or (word == "header" and is_site_level)
            for word in words
        ]
        if not any(matches):
            continue
        if key == "id" and name in (_HEADING_TAGS if all(matches) else _PROSE_TAGS):
            yield WEAK
        else:
            yield (
                WHOLE
                if all(matches)
                else (
                    FIRM
                    if matches[-1] or (parent_zone < MAIN and name not in _PROSE_TAGS)
                    else WEAK
                )
            )


def _words(label: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(label)]


def _block(fragments: list[tuple[str, _Element]]) -> list[Block]:
    """Merge text fragments into one block, or none if blank. Inline boilerplate mixed with other text is dropped."""
    if len(fragments) > 1:
        nonblank_elements = (element for text, element in fragments if text.strip())
        primary = min(
            nonblank_elements,
            key=lambda element: element.place[:2],
            default=fragments[0][1],
        )
        content_fragments = [
            (text, element)
            for text, element in fragments
            if element.place[:2] == primary.place[:2]
        ]
        text = _collapse_whitespace(
            "".join([_decode_char_refs(text) for text, _ in content_fragments])
        )
        mostly_links = 2 * sum(
            [
                len(text.strip())
                for text, element in content_fragments
                if element.in_link
            ]
        ) > len(text)
    else:
        [(text, primary)] = fragments
        text, mostly_links = (
            _collapse_whitespace(_decode_char_refs(text)),
            primary.in_link,
        )
    return (
        [
            Block._make(
                (primary.block_tag, text, text.count(" ") + 2, mostly_links)
                + primary.place[2:]
            )
        ]
        if text
        else []
    )


def _collapse_whitespace(text: str) -> str:
    """Collapse whitespace runs to one space. Space is the only printable whitespace, so most texts skip the split."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_char_refs(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )

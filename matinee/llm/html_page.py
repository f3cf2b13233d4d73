"""Parse a web page into a tree of containers and text blocks, tolerating malformed HTML as a browser does."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

from matinee.llm import html_names

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ABSOLUTE_LINK_PATTERN = re.compile(
    r"""href\s*=\s*["']?(?:[a-z]+:)?//""", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Long numbers in a class or id are page-specific. Short ones, as in "col-8", are part of the site template.
_NUMBER_PATTERN = re.compile(r"\d{3,}")

# HTML tag categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure form hgroup hr li ol p pre summary "
        "table th tr ul".split()
    )
)
_TRACKED_TAGS = _BLOCK_TAGS | _CONTROL_TAGS | {"a", "code", "ins", "span"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles that mark boilerplate around an article.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Text counts as prose, rather than a label or menu entry, if it is at least this long or ends like a sentence.
_MIN_PROSE_CHARS = 40
_SENTENCE_TERMINATORS = tuple(".!?…。")
# Menu entries average fewer characters than this; titles in a reference list do not.
_MENU_ENTRY_CHARS = 16

# Score multipliers by container type, and decay factors for the weight propagated to the parent container.
_TAG_BONUS = {"article": 2.5, "main": 1.2}
_HINT_BONUS = 1.2
_NAMED_DECAY = 0.5
_PLAIN_DECAY = 0.7
_NOISE_PENALTY = 0.02
# Text in the same container as a headline is counted this many additional times.
_HEADLINE_BONUS = 2


@dataclass(slots=True, eq=False)
class Element:
    """A node in the parsed HTML tree.

    Attributes:
        step: The element's path segment: its tag and classes, with long numbers masked.
        is_furniture: Whether the element is hidden, or its tag or role marks it as boilerplate.
        is_noise: Whether its classes or id suggest boilerplate and its content does not override that.
        doubtful_id: An id that suggests boilerplate, unless it is the anchor of a heading in ``first_block``.
        weight: The length of its non-link text, discounted for text in nested containers.
        own_weight: The part of ``weight`` that excludes nested containers.
        has_headline: Whether it contains an ``h1`` outside nested containers and boilerplate.
        holds_headline: Whether it contains an ``h1`` at any depth.
    """

    tag: str
    parent: "Element | None"
    step: str = ""
    classes: str = ""
    doubtful_id: str = ""
    first_block: "Block | None" = None
    is_furniture: bool = False
    is_noise: bool = False
    is_header: bool = False
    has_headline: bool = False
    holds_headline: bool = False
    has_prose: bool = False
    bonus: float = 1.0
    weight: float = 0.0
    own_weight: float = 0.0
    score: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    absolute_links: int = 0

    def path(self) -> str:
        """Return the space-separated path segments from the root to this element."""
        segments, element = [], self
        while element.parent:
            segments.append(element.step)
            element = element.parent
        return " ".join(reversed(segments))

    def is_container(self) -> bool:
        """Return whether this element can hold a whole article; a section without a class or id cannot."""
        return not self.parent or self.tag in _CONTAINER_TAGS and self.step != "section"

    def is_boilerplate(self) -> bool:
        """Return whether this element is flagged as boilerplate or is a list of short internal links."""
        return (
            self.is_furniture
            or self.is_noise
            or (
                self.is_link_list()
                and not self.absolute_links
                and self.link_chars < _MENU_ENTRY_CHARS * self.links
            )
        )

    def is_link_list(self) -> bool:
        """Return whether this element consists mostly of links, like a menu or a reference list."""
        return (
            self.links >= 3
            and self.link_chars >= 0.8 * self.chars
            and self.tag in ("div", "ol", "ul")
        )

    def is_inset(self) -> bool:
        """Return whether this element is set apart from the article flow, as template-inserted content is."""
        return (
            self.is_link_list()
            or self.tag in ("center", "div", "ol", "p", "ul")
            and self.step != self.tag
        )


class Block(NamedTuple):
    """A run of text and its innermost enclosing block element."""

    owner: Element
    text: str

    def fingerprint(self) -> int:
        """Return a hash of the text and its path, which is identical across pages for template content."""
        return xxhash.xxh3_64_intdigest(f"{self.owner.path()}\n{self.text}") >> 1

    def is_prose(self) -> bool:
        """Return whether the text looks like a paragraph."""
        is_sentence = len(self.text) >= _MIN_PROSE_CHARS or self.text.endswith(
            _SENTENCE_TERMINATORS
        )
        return is_sentence and self.owner.tag not in _HEADING_TAGS


class ParsedPage:
    """A parsed page whose containers are scored by their text content, excluding links and boilerplate."""

    def __init__(self, html: str) -> None:
        self._open = [Element("", None)]
        self._open_tags: Counter[str] = Counter()
        self._elements = self._open.copy()
        self._blocks: list[Block] = []
        self._fragments: list[str] = []
        self._link_chars = 0
        self._open_blocks = self._open.copy()
        self._muted_from: int | None = None
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._score()

    def best_container(self) -> Element | None:
        """Return the highest-scoring container, or None if no container has a positive score."""
        best = max(self._elements, key=lambda element: element.score)
        return best if best.score > 0 else None

    def find(self, path: str) -> Element | None:
        """Return the highest-scoring element that matches ``path``, or None if there is no match."""
        segments = path.split()
        depths = {self._elements[0]: 0}
        for element in self._elements:
            parent_depth = depths.get(element.parent, len(segments))
            if parent_depth < len(segments) and segments[parent_depth] == element.step:
                depths[element] = parent_depth + 1
        return max(
            (node for node in depths if depths[node] == len(segments)),
            key=lambda node: node.score,
            default=None,
        )

    def text_of(
        self, container: Element, template_fingerprints: Collection[int] = ()
    ) -> str:
        """Extract the article text for a container, dropping inset blocks listed in ``template_fingerprints``."""
        paragraphs, is_next_kept = [], False
        for block, is_inset in reversed(self._article(container)):
            # Keep a subheading common to every article, such as "Method", whenever the text below it is kept.
            is_kept_subheading = is_next_kept and block.owner.tag in _HEADING_TAGS - {
                "h1"
            }
            if is_next_kept := is_kept_subheading or not (
                is_inset and block.fingerprint() in template_fingerprints
            ):
                paragraphs.append(block.text)
        return "\n\n".join(reversed(paragraphs))

    def inset_fingerprints(self, container: Element) -> set[int]:
        """Return the fingerprints of the article's inset blocks, which may be site template content."""
        return {
            block.fingerprint()
            for block, is_inset in self._article(container)
            if is_inset
        }

    def _article(self, container: Element) -> list[tuple[Block, bool]]:
        """Return ``(block, is_inset)`` for the blocks of a container and its siblings with the same classes.

        If the headline precedes the container, the blocks from the headline onward are prepended.
        """
        siblings = (node for node in self._elements if node.parent is container.parent)
        parts = {
            container,
            *(
                node
                for node in siblings
                if container.classes and node.classes == container.classes
            ),
        }
        inset_flags = self._blocks_under(parts)
        if inset_flags and not any(part.holds_headline for part in parts):
            inset_flags = (
                dict.fromkeys(self._opening(container, min(inset_flags)), True)
                | inset_flags
            )
        return [
            (self._blocks[index], is_inset) for index, is_inset in inset_flags.items()
        ]

    def _opening(self, container: Element, start: int) -> list[int]:
        """Return the block indices from the preceding headline up to ``start``, if it belongs to the article."""
        headline_index = next(
            (
                index
                for index in reversed(range(start))
                if self._blocks[index].owner.tag == "h1"
            ),
            None,
        )
        if (
            headline_index is None
            or container.tag == "article"
            and self._blocks[start].owner.tag in _HEADING_TAGS
        ):
            return []
        while not container.holds_headline:
            container = container.parent
        candidates = self._blocks_under({container})
        return (
            [index for index in candidates if headline_index <= index < start]
            if headline_index in candidates
            else []
        )

    def _blocks_under(self, roots: set[Element]) -> dict[int, bool]:
        """Map the index of each non-boilerplate block under ``roots`` to whether it is inside an inset.

        Headings and prose in a nested header are kept, unless it is the page-level header.
        """
        element_flags = dict.fromkeys(roots, (False, False))
        include_headers = all(root.parent for root in roots)
        for element in self._elements:
            if element.parent in element_flags:
                is_header, (in_inset, in_header) = (
                    element.is_header and include_headers,
                    element_flags[element.parent],
                )
                if is_header or not element.is_boilerplate():
                    is_minor = 2 * element.chars < element.parent.chars
                    element_flags[element] = (
                        in_inset or is_minor and element.is_inset(),
                        in_header or is_header,
                    )
        inset_flags = {}
        for index, block in enumerate(self._blocks):
            if block.owner in element_flags:
                in_inset, in_header = element_flags[block.owner]
                if (
                    not in_header
                    or block.owner.tag in _HEADING_TAGS
                    or block.is_prose()
                ):
                    inset_flags[index] = in_inset and block.owner.tag not in (
                        "pre",
                        "td",
                        "th",
                    )
        return inset_flags

    def _read(self, html: str) -> None:
        position, after_break = 0, False
        for token in _TOKEN_PATTERN.finditer(html):
            if text := html[position : token.start()]:
                self._add_text(text)
                after_break = after_break and text.isspace()
            position = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "br":
                self._add_text(" ")
                if after_break:
                    self._end_block()
                after_break = True
            elif tag in _TRACKED_TAGS:
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if token["end"]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, token["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if self._muted_from is None:
            text = unescape(raw_text)
            self._fragments.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._fragments:
            if text := " ".join("".join(self._fragments).split()):
                owner = self._open_blocks[-1]
                self._blocks.append(block := Block(owner, text))
                owner.has_prose |= block.is_prose()
                ancestor = owner
                while ancestor and not ancestor.first_block:
                    ancestor.first_block, ancestor = block, ancestor.parent
                owner.chars += len(text)
                owner.link_chars += min(self._link_chars, len(text))
                owner.own_weight += max(len(text) - self._link_chars, 0)
                owner.weight = owner.own_weight
            self._fragments, self._link_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open_blocks[-1].tag == "p":
            self._end_tag("p")
        while (
            innermost_tag := (self._open_blocks if tag in _BLOCK_TAGS else self._open)[
                -1
            ].tag
        ) in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_tag(innermost_tag)
        if (
            tag == "hr"
            or tag not in _BLOCK_TAGS
            and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        element = Element(
            tag,
            self._open[-1],
            step=tag,
            is_furniture=tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS,
            is_noise=tag == "form",
            is_header=tag == "header",
            has_headline=tag == "h1",
            holds_headline=tag == "h1",
            bonus=_TAG_BONUS.get(tag, 1.0),
            links=int(tag == "a"),
            absolute_links=int(
                tag == "a" and bool(_ABSOLUTE_LINK_PATTERN.search(attributes))
            ),
        )
        if attributes and not (self._open_tags["pre"] or self._open_tags["code"]):
            _classify_element(element, attributes)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        elif self._muted_from is None and element.is_boilerplate():
            self._muted_from = len(self._open)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()
            if self._muted_from == len(self._open):
                self._muted_from = None

    def _score(self) -> None:
        for element in reversed(self._elements[1:]):
            parent = element.parent
            _reclassify_by_content(element)
            parent.holds_headline |= element.holds_headline
            if not element.is_boilerplate():
                if element.is_container():
                    is_named = element.step != element.tag or element.bonus > 1
                    parent.weight += (
                        _NAMED_DECAY if is_named else _PLAIN_DECAY
                    ) * element.weight
                else:
                    parent.weight += element.weight
                    parent.own_weight += element.own_weight
                    parent.has_headline |= element.has_headline
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.absolute_links += element.absolute_links
                parent.has_prose |= element.has_prose
        # A misleading class or a form can wrap the whole page, so penalize noise instead of excluding it.
        confidence = {None: 1.0}
        for element in self._elements:
            confidence[element] = confidence[element.parent] * (
                0 if element.is_furniture else _NOISE_PENALTY**element.is_noise
            )
            if element.is_container() and (
                element.is_noise and element.bonus > 1 or not element.is_boilerplate()
            ):
                weight = (
                    element.weight
                    + _HEADLINE_BONUS * element.has_headline * element.own_weight
                )
                element.score = weight * element.bonus * confidence[element]


def _classify_element(element: Element, attributes: str) -> None:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if attrs.keys() <= {"href"}:
        return
    classes = html_names.get_semantic_classes(attrs.get("class", ""))
    identifiers = attrs.get("id", "").split()
    class_words = html_names.tokenize_names(classes)
    id_words = html_names.tokenize_names(identifiers)
    role = attrs.get("role", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )

    element.classes = " ".join(classes)
    element.step = ".".join(
        [
            element.tag,
            *sorted(
                {
                    _NUMBER_PATTERN.sub("#", name.lower())
                    for name in classes or identifiers
                }
            ),
        ]
    )
    element.is_furniture |= bool(is_hidden) or role in _BOILERPLATE_ROLES
    if (class_words | id_words) & html_names.CONTENT_WORDS:
        element.bonus = max(element.bonus, _HINT_BONUS)
    element.bonus = max(element.bonus, _TAG_BONUS.get(role, 1.0))
    if element.tag not in _BLOCK_TAGS:
        element.is_noise = bool(class_words & html_names.ADVERT_WORDS)
    elif element.tag in _HEADING_TAGS:
        element.is_noise = bool(class_words & html_names.NOISE_WORDS - {"header"})
    else:
        is_header = element.is_header or (
            class_words | id_words
        ) & html_names.NOISE_WORDS == {"header"}
        element.is_header = (
            is_header and not is_hidden and role not in _BOILERPLATE_ROLES
        )
        element.is_noise |= bool(
            class_words & html_names.NOISE_WORDS or id_words & html_names.COMMENT_WORDS
        )
        element.doubtful_id = attrs["id"] if id_words & html_names.NOISE_WORDS else ""


def _reclassify_by_content(element: Element) -> None:
    """Update ``is_noise`` from the element's content, since classes and ids can be misleading.

    A section may really be about cookies, and an element with both a headline and prose is the article.
    """
    if element.doubtful_id and (first_block := element.first_block):
        has_heading = first_block.owner.tag in _HEADING_TAGS
        id_matches_heading = has_heading and html_names.is_heading_anchor(
            element.doubtful_id, first_block.text
        )
        is_subsection = element.tag == "section" and element.parent.tag in (
            "article",
            "section",
        )
        element.is_noise |= not (
            element.has_prose and (id_matches_heading or is_subsection)
        )
    if element.holds_headline and element.has_prose and not element.is_header:
        element.is_noise = False

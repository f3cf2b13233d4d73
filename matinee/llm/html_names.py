"""Heuristics for classifying HTML elements by class and id. These are hints that page content can override."""

import re
from collections.abc import Iterable
from functools import lru_cache

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords that indicate ads, user comments and other boilerplate, in several major languages.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts anuncio anuncios anzeige anzeigen promo "
    "pubblicita publicidad publicidade publicite reklama reklame sponsor sponsored werbung".split()
)
COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commenti comments disqus kommentar kommentare reacties "
    "replies reply respond".split()
)
NOISE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        "banner breadcrumb breadcrumbs consent cookie cookies copyright discussion foot footer gdpr header masthead menu "
        "modal nav navigation newsletter notice pager pagination popup recommended related share sharing side signup "
        "social subscribe toolbar topbar widget".split()
    )
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Suffixes that only describe layout and are often appended to another word without a separator.
_LAYOUT_SUFFIX_PATTERN = re.compile(
    "(?:area|bar|block|box|container|form|links|list|section|slot|thread|unit|wrap|wrapper)$"
)
# A class that starts or ends with one of these words describes an element's state or topic rather than its role.
_MODIFIER_PREFIXES = frozenset("allow category has is no show tag with without".split())
_MODIFIER_SUFFIXES = frozenset(
    "allowed closed disabled enabled free off on open".split()
)


def get_semantic_classes(class_attr: str) -> list[str]:
    """Return the classes that describe an element's role, excluding modifier classes."""
    return [name for name in class_attr.split() if not _is_modifier_class(name)]


def tokenize_names(names: Iterable[str]) -> set[str]:
    """Split class names or ids into a set of lowercase words."""
    return {word for name in names for word in _split_name(name)}


def is_heading_anchor(element_id: str, heading: str) -> bool:
    """Check whether an id contains only words from the heading, as is typical of an anchor link target."""
    return tokenize_names([element_id]) <= {
        _strip_layout_suffix(word) for word in _NAME_PART_PATTERN.findall(heading)
    }


def _is_modifier_class(name: str) -> bool:
    parts = _split_name(name)
    return len(parts) > 1 and (
        parts[0] in _MODIFIER_PREFIXES or parts[-1] in _MODIFIER_SUFFIXES
    )


@lru_cache(maxsize=2**14)
def _split_name(name: str) -> tuple[str, ...]:
    return tuple(map(_strip_layout_suffix, _NAME_PART_PATTERN.findall(name)))


def _strip_layout_suffix(word: str) -> str:
    stem = _LAYOUT_SUFFIX_PATTERN.sub("", word.lower())
    return stem if stem in NOISE_WORDS else word.lower()

"""Parse a page into a sequence of text nodes (*leaves*) and convert each leaf to a feature vector.

Like a browser, the parser tolerates unclosed elements, unmatched end tags and truncated pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

from orderloom.llm.words import TokenizedTexts

# HTML elements grouped by how they affect text. Any element not listed here begins and ends a block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"

# Open elements that each start tag implicitly closes. Every block element also closes <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Page regions, each with the tags and the class, id or role keywords that identify it.
REGIONS = {
    "story": ("article main", "article main content post entry story body text prose"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar links",
    ),
    "header": ("header", "header masthead topbar top logo brand branding"),
    "footer": ("footer", "footer foot bottom copyright legal colophon contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending rail complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo banner",
    ),
    "form": ("form select button", "form search login signup subscribe newsletter"),
    "comments": (
        "",
        "comment comments commentlist reply replies respond responses discussion thread",
    ),
    "sharing": ("", "share sharing social tags meta byline"),
    "hidden": ("", "hidden"),
}

# Tags in the same group share one feature.
_TAG_GROUPS = (
    "a",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "td th",
    "blockquote",
    "pre code",
    "figure figcaption",
    "section",
    "span",
    "b strong i em u",
    "small time cite address",
    "label option",
)

_PATH_FEATURES = [
    *REGIONS,
    *(f"nearest {region}" for region in REGIONS),
    "landmark",
    "inner story",
    *_TAG_GROUPS,
]
PATH_BITS = {feature: 1 << index for index, feature in enumerate(_PATH_FEATURES)}
_NEAREST_REGION_MASK = sum(PATH_BITS[f"nearest {region}"] for region in REGIONS)
_TAG_BITS = {
    tag: PATH_BITS[group] for group in _TAG_GROUPS for tag in group.split()
} | dict.fromkeys(("article", "main"), PATH_BITS["landmark"])
_REGION_BY_TAG = {
    tag: region for region, (tags, _) in REGIONS.items() for tag in tags.split()
}
_REGION_BY_KEYWORD = {
    word: region
    for region, (_, keywords) in REGIONS.items()
    for word in keywords.split()
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_TEXT_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_][\w-]+", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""display:\s*none|aria-hidden=["']?true|\shidden(?:=|\s*$|\s+[\w-]+=)""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

_WORD_BUCKETS = 96
_N_NUMERIC_FEATURES = 8
N_FEATURES = len(PATH_BITS) + _WORD_BUCKETS + _N_NUMERIC_FEATURES


class Leaf(NamedTuple):
    """A text node. ``path`` is a bitmask of ``PATH_BITS`` describing its ancestor elements."""

    text: str
    block: int
    path: int
    depth: int
    shared_depth: int  # number of ancestors shared with the previous leaf


def read_leaves(html: str) -> list[Leaf]:
    """Parse text nodes and decode character references. Whitespace-only nodes are merged into the previous leaf."""
    leaves: list[Leaf] = []
    open_elements = _OpenElementStack()
    block = 0
    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, closing, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        if text and not text.isspace():
            leaves.append(
                Leaf(
                    text,
                    block,
                    open_elements.stack[-1].path,
                    len(open_elements.stack),
                    open_elements.lowest,
                )
            )
            open_elements.lowest = len(open_elements.stack)
        elif (
            text
            and leaves
            and leaves[-1].block == block
            and not leaves[-1].text.endswith(" ")
        ):
            leaves[-1] = leaves[-1]._replace(text=leaves[-1].text + " ")
        if name:
            name = name.lower()
            block += name not in _INLINE_TAGS
            if closing:
                open_elements.close(name)
            elif name not in _VOID_TAGS:
                open_elements.open(name, attributes)
    return leaves


def features(leaves: Sequence[Leaf]) -> np.ndarray:
    """Build one feature row per leaf: tag path bits, a normalized hashed bag of words, and size and position features."""
    texts, _, paths, depths, shared_depths = zip(*leaves, strict=True)
    path_features = np.array(paths)[:, None] >> np.arange(len(PATH_BITS)) & 1

    words = TokenizedTexts(list(texts))
    n_words = np.diff(words.word_offsets)
    flat_indices = words.text_index() * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.intp)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(leaves) * _WORD_BUCKETS
    ).reshape(len(leaves), -1) / (n_words[:, None] + 1)

    n_new_ancestors = np.subtract(depths, shared_depths)
    numeric_features = [
        np.minimum(np.log1p(n_words), 4) / 2,
        n_words <= 3,
        [text.rstrip()[-1] in ".!?…。" for text in texts],
        ["©" in text for text in texts],
        np.minimum(depths, 12) / 6,
        np.minimum(shared_depths, 12) / 6,
        np.minimum(n_new_ancestors, 4) / 2,
        n_new_ancestors > 1,
    ]
    return np.column_stack([path_features, bag_of_words, *numeric_features]).astype(
        np.float32
    )


class _Element(NamedTuple):
    name: str
    path: int
    block_name: str  # this element's tag name or, if it is inline, that of its nearest block ancestor


class _OpenElementStack:
    def __init__(self) -> None:
        self.stack = [_Element("", 0, "")]
        self.lowest = 1
        self._n_open: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> None:
        if name not in _INLINE_TAGS:
            while (parent_block := self.stack[-1].block_name) in (
                "p",
                "head",
            ) or parent_block in _IMPLIED_END_TAGS.get(name, ()):
                self.close(parent_block)
        parent = self.stack[-1]
        bits = _element_bits(name, "" if name in ("a", "html", "body") else attributes)
        if bits & parent.path & PATH_BITS["story"]:
            bits |= PATH_BITS["inner story"]
        inherited = (
            parent.path & ~_NEAREST_REGION_MASK
            if bits & _NEAREST_REGION_MASK
            else parent.path
        )
        self.stack.append(
            _Element(
                name,
                inherited | bits,
                parent.block_name if name in _INLINE_TAGS else name,
            )
        )
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        closed_tag = None
        while self._n_open[name] and closed_tag != name:
            closed_tag = self.stack.pop().name
            self._n_open[closed_tag] -= 1
        self.lowest = min(self.lowest, len(self.stack))


@lru_cache(maxsize=4096)
def _element_bits(name: str, attributes: str) -> int:
    tokens = map(
        str.lower,
        _NAME_TOKEN_PATTERN.findall(
            _QUALIFIER_PATTERN.sub(
                "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
        ),
    )
    regions = {_REGION_BY_TAG[name]} if name in _REGION_BY_TAG else set()
    keyword_regions = {
        _REGION_BY_KEYWORD[token] for token in tokens if token in _REGION_BY_KEYWORD
    }
    # The tag takes precedence over keywords except for comments and adverts; comments are often marked up as articles.
    regions |= keyword_regions & {"comments", "advert"} if regions else keyword_regions
    if _HIDDEN_PATTERN.search(attributes):
        regions.add("hidden")
    if len(regions) > 1:
        regions.discard("story")
    return _TAG_BITS.get(name, 0) + sum(
        PATH_BITS[region] + PATH_BITS[f"nearest {region}"] for region in regions
    )

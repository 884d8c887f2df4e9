"""Generate training examples for the block classifier without manual labelling.

Pages with an ``<article>`` or ``<main>`` landmark are labelled automatically, but a model trained only on
those would overfit to the landmark. The sampled text is therefore also placed in synthetic layouts with
menus, adverts and comments, using semantic tags, descriptive class names or no markup hints at all.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from functools import partial
from html import escape

from orderloom.llm.main_text.leaves import PATH_BITS, REGIONS, Leaf, read_leaves

TrainingExample = tuple[list[Leaf], list[bool]]

# Training uses this many leaves from each end of a page; extraction uses all of them.
_LEAVES_PER_END = 32

# A private-use character that marks the main text in synthetic pages. It is never tokenized as part of a word.
_LABEL_MARKER = "\ue000"
_BOILERPLATE_MASK = sum(PATH_BITS[region] for region in REGIONS if region != "story")
_HEADING_MASK = PATH_BITS["h1"] | PATH_BITS["h2 h3 h4 h5 h6"]

# Common boilerplate phrases by page region.
_BOILERPLATE_PHRASES = {
    "menu": (
        "Home",
        "News",
        "About us",
        "Contact",
        "Log in",
        "Next",
        "Skip to content",
    ),
    "footer": ("Privacy policy", "Terms of use", "All rights reserved.", "Imprint"),
    "sidebar": ("Related articles", "Most read", "Categories", "Read more"),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept them.",
        "Accept",
        "Close",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%!"),
    "form": ("Subscribe to our newsletter", "Your email", "Search", "Send"),
    "comments": ("Comments", "Reply", "Leave a comment", "2 hours ago"),
    "sharing": ("Share", "Print", "Share this article"),
}

# Each entry is (wrapper template, item template, max items, max words per item).
_CONTENT_TEMPLATES = (
    ("{}", "<h2>{}</h2>", 1, 10),
    ("{}", "<h3>{}</h3>", 1, 10),
    ("{}", "<div>{}</div>", 1, 40),
    ("{}", "<pre>{}</pre>", 1, 30),
    ("<pre>{}</pre>", "<code>{}</code>", 1, 30),
    ("{}", "<blockquote>{}</blockquote>", 1, 40),
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 60),
    ("<ul>{}</ul>", "<li>{}", 10, 30),
    ("<table>{}</table>", "<tr><td>{0}<td>{0}", 6, 10),
    ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 10),
)


def generate_training_examples(
    pages: Sequence[str], n_layouts: int, seed: int = 0
) -> Iterator[TrainingExample]:
    """Yield leaves and labels for the ``pages`` with main text in a landmark, then for ``n_layouts`` synthetic pages."""
    paragraphs = []
    for leaves in map(read_leaves, pages):
        if len(leaves) > 2 * _LEAVES_PER_END:
            leaves = leaves[:_LEAVES_PER_END] + leaves[-_LEAVES_PER_END:]
        labels = [_is_in_landmark(leaf) for leaf in leaves]
        paragraphs += [leaf.text for leaf in leaves if leaf.path & PATH_BITS["p"]]
        if any(labels):
            yield leaves, labels
    rng = random.Random(seed)
    paragraphs = paragraphs or [_random_sentence(rng) for _ in range(200)]
    for _ in range(n_layouts):
        leaves = read_leaves(_SyntheticLayout(paragraphs, rng).page())
        yield leaves, [_LABEL_MARKER in leaf.text for leaf in leaves]


def _is_in_landmark(leaf: Leaf) -> bool:
    """Return whether the leaf is in a landmark and not in boilerplate. Article headers may still hold the title."""
    excluded_mask = (
        _BOILERPLATE_MASK & ~PATH_BITS["header"]
        if leaf.path & _HEADING_MASK
        else _BOILERPLATE_MASK
    )
    return bool(leaf.path & PATH_BITS["landmark"]) and not leaf.path & excluded_mask


def _random_sentence(rng: random.Random) -> str:
    words = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        for _ in range(rng.randint(2, 70))
    )
    return " ".join(words) + "."


class _SyntheticLayout:
    """A random page layout. Each region may or may not be *named*, i.e. have a tag or class the parser recognizes."""

    def __init__(self, prose: Sequence[str], rng: random.Random) -> None:
        self.prose, self.rng = prose, rng
        self.style = rng.choice(
            ("semantic", "semantic", "named", "named", "bare", "bare")
        )
        self.story_is_named = self.style != "bare" and self._chance(0.75)
        self.story_is_verse = self.story_is_named and self._chance(0.08)

    def page(self) -> str:
        leading = self._around(
            "header", "notice", "menu", "menu", "form", "advert", "sidebar", chance=0.35
        )
        siblings = self._around("sharing", "advert", "comments", "sidebar", chance=0.3)
        trailing = self._around(
            "comments", "form", "sidebar", "notice", chance=0.2
        ) + self._around("footer", chance=0.85)
        content = self._region("story", self._story(), self.story_is_named) + siblings
        if self._chance(0.4):
            content = self._region(
                "story", content, self.style != "bare" and self._chance(0.7)
            )
        body = leading + content + trailing
        for _ in range(self.rng.choice((0, 0, 1, 1, 2, 5))):
            misleading_class = (
                self.rng.choice(("has-sidebar", "form", "top", "ad-free"))
                if self._chance(0.06)
                else ""
            )
            body = f'<div class="page {misleading_class}">{body}</div>'
        return (
            self._story() if self._chance(0.04) else f"<html><body>{body}</body></html>"
        )

    def _story(self) -> str:
        heading_tag = "h1" if self._chance(0.75) else "h2"
        title = (
            f"<{heading_tag}>{_LABEL_MARKER}{self._words(2, 12)}</{heading_tag}>"
            if self._chance(0.85)
            else ""
        )
        if self.story_is_named and self._chance(0.3):
            title = self._region(
                "header", title + self._inserted("sharing", chance=0.4), named=True
            )
        embedded_regions = (
            "advert",
            "sidebar",
            "sharing",
            "form",
            "notice",
            "hidden",
            "menu",
        )
        start_tag, end_tag = self.rng.choice(
            [("<p>", "</p>")] * 6 + [("<div>", "</div>"), ("", "<br><br>")]
        )
        blocks = (
            self._story_block(start_tag, end_tag)
            + self._inserted(*embedded_regions, chance=0.02)
            for _ in range(self.rng.randint(1, 40 if self._chance(0.06) else 9))
        )
        body = "".join(
            f"<section>{block}</section>" if self._chance(0.04) else block
            for block in blocks
        )
        if self._chance(0.25):
            body = self._region("story", body, self.story_is_named)
        return title + body + self._inserted("footer", "comments", chance=0.12)

    def _story_block(self, start_tag: str, end_tag: str) -> str:
        def sample_phrase() -> str:
            return _LABEL_MARKER + self._words(1, 10)

        text = _LABEL_MARKER + (
            self._words(1, 3) if self.story_is_verse else self._paragraph()
        )
        if self._chance(0.25):
            tag = self.rng.choice(("a", "a", "b", "em", "span", "code", "cite"))
            text = f"{sample_phrase()} <{tag}>{_LABEL_MARKER}{self._words(1, 4)}</{tag}> {text}"
        blocks = [
            start_tag + text + end_tag,
            self._structure() if self._chance(0.3) else "",
        ]
        return "".join(
            self.rng.sample(blocks, 2) if self.story_is_named else reversed(blocks)
        )

    def _structure(self) -> str:
        """Generate a non-paragraph block of main content, such as a heading, list or table."""
        wrapper_template, item_template, max_items, max_words = self.rng.choice(
            _CONTENT_TEMPLATES
        )
        word_limit = self.rng.choice((3, max_words))
        items = (
            item_template.format(_LABEL_MARKER + self._words(1, word_limit))
            for _ in range(self.rng.randint(1, max_items))
        )
        return wrapper_template.format("".join(items))

    def _around(self, *regions: str, chance: float) -> str:
        """Generate boilerplate for a random subset of ``regions``, to be placed outside the main content."""
        selected = (region for region in regions if self._chance(chance))
        return "".join(
            self._furniture(region, named=self.style != "bare" and self._chance(0.7))
            for region in selected
        )

    def _inserted(self, *regions: str, chance: float) -> str:
        """Generate random ``regions`` inside the main content. Without markup hints, only links are distinguishable."""
        named = self.style != "bare"
        selected = (
            region
            for region in regions
            if (named or region in ("menu", "sharing")) and self._chance(chance)
        )
        return "".join(self._furniture(region, named) for region in selected)

    def _furniture(self, region: str, named: bool) -> str:
        # Boilerplate text may resemble the main content as long as the markup identifies one of the two.
        has_hint = named or self.story_is_named
        label = partial(self._label, region)
        maybe = self._maybe
        links = partial(self._links, region)
        snippet = partial(self._remark, has_hint)
        match region:
            case _ if has_hint and not named and self._chance(0.3):
                content = self._paragraphs()
            case _ if named and self._chance(0.2):
                content = "".join(self._teaser() for _ in range(self.rng.randint(1, 2)))
            case _ if has_hint and self._chance(0.15):
                content = maybe(f"<h3>{label()}</h3>") + snippet() + maybe(snippet())
            case "menu" | "sharing":
                content = maybe(maybe(f"<span>{label()}</span>")) + links()
            case "header":
                brand_template = self.rng.choice(
                    ("<a>{}</a>", "<h1>{}</h1>", "<h1><a>{}</a></h1>", "<div>{}</div>")
                )
                menu = self.rng.choice((links(), self._furniture("menu", named)))
                content = (
                    brand_template.format(label()) + maybe(snippet()) + maybe(menu)
                )
            case "footer":
                copyright_notice = self.rng.choice(("<p>© {}</p>", "© {}")).format(
                    self._words(2, 14)
                )
                content = (
                    maybe(links())
                    + maybe(snippet())
                    + (copyright_notice if self._chance(0.8) else links())
                )
            case "sidebar":
                variants = (links(), links() + snippet(), snippet() + links())
                content = maybe(f"<h3>{label()}</h3>") + self.rng.choice(variants)
            case "form":
                content = (
                    maybe(snippet())
                    + f"<label>{label()}</label><input><button>{label()}</button>"
                )
            case "comments":
                comments = (
                    self._comment(has_hint) for _ in range(self.rng.randint(1, 4))
                )
                content = maybe(f"<h3>{label()}</h3>") + "".join(comments)
            case _:
                action = self.rng.choice(("<a>{}</a>", "<button>{}</button>")).format(
                    label()
                )
                content = (
                    maybe(f"<span>{label()}</span> ")
                    + snippet()
                    + (maybe(action) if has_hint else action)
                )
        return self._region(region, content, named)

    def _teaser(self) -> str:
        """Generate a teaser with article markup. Only its enclosing region identifies it as boilerplate."""
        return self._region(
            "story",
            self._maybe(f"<h3>{self._words(2, 9)}</h3>") + self._paragraphs(),
            named=True,
        )

    def _comment(self, has_hint: bool) -> str:
        author_template = self.rng.choice(
            ("<b>{}</b>", "<span>{}</span>", "<div><a>{}</a></div>", "<cite>{}</cite>")
        )
        author = (
            ""
            if has_hint and self._chance(0.3)
            else author_template.format(self._words(1, 3))
        )
        body = self._remark(may_be_long=True)
        if self._chance(0.3):
            body = self._region(
                "story", body, named=self.style != "bare" and bool(author)
            )
        return f"<div>{author}{body}{self._maybe('<a>' + self._label('comments') + '</a>')}</div>"

    def _region(self, region: str, content: str, named: bool) -> str:
        tags, keywords = (choices.split() for choices in REGIONS[region])
        if named and self.style == "semantic" and tags and self._chance(0.85):
            tag = self.rng.choice(tags[:2] if region == "story" else tags[:1])
            return f"<{tag}>{content}</{tag}>"
        class_name = self.rng.choice(keywords) if named else ""
        if self._chance(0.08):
            return f'<table><tr><td class="{class_name}">{content}</td></tr></table>'
        tag = "section" if self._chance(0.15) else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _links(self, region: str) -> str:
        count = self.rng.randint(2, 5)
        anchors = [
            f"<a>{self._words(3, 9) if region == 'sidebar' else self._label(region)}</a>"
            for _ in range(count)
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(anchors)}</ul>"
        return self.rng.choice((" ", " | ")).join(anchors)

    def _label(self, region: str) -> str:
        return (
            self.rng.choice(_BOILERPLATE_PHRASES[region])
            if region in _BOILERPLATE_PHRASES and self._chance(0.4)
            else self._words(1, 3)
        )

    def _remark(self, may_be_long: bool) -> str:
        text = (
            self._paragraph()
            if may_be_long and self._chance(0.6)
            else self._words(4, 16)
        )
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _maybe(self, fragment: str) -> str:
        return fragment if self._chance(0.5) else ""

    def _paragraphs(self) -> str:
        return "".join(
            f"<p>{self._paragraph()}</p>" for _ in range(self.rng.randint(1, 3))
        )

    def _paragraph(self) -> str:
        return escape(
            " ".join(
                self.rng.choice(self.prose)
                .replace(_LABEL_MARKER, "_")
                .rsplit(maxsplit=80)[-80:]
            )
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.rng.randint(min_words, max_words)
        return escape(
            " ".join(self.rng.choice(self.prose).split(maxsplit=count)[:count]).replace(
                _LABEL_MARKER, "_"
            )
        )

    def _chance(self, probability: float) -> bool:
        return self.rng.random() < probability

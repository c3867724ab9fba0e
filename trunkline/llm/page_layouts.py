"""Generate synthetic training pages for the block labeller from common layouts and corpus text.

Real web pages are unlabelled; these pages are labelled by construction. Articles and boilerplate use the same
paragraphs, so the labeller has to rely on markup, block shape and surrounding context.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

import numpy as np

from trunkline.llm.html_blocks import Block, leaf_blocks

# Maps each page section to its semantic HTML tags and commonly used class names.
PAGE_SECTIONS = {
    "article": (
        "article article main",
        "article content entry main main-content post post-body prose story text",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs links main-menu menu nav navbar navigation pager pagination tags",
    ),
    "header": (
        "header",
        "banner brand head header logo masthead site-header top topbar",
    ),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer imprint legal site-footer",
    ),
    "sidebar": (
        "aside",
        "complementary more popular rail recommended related side sidebar teaser trending widget",
    ),
    "notice": (
        "dialog aside",
        "alert consent cookie cookie-banner dialog gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "aside",
        "ad ad-slot ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "sharing": ("nav footer aside", "share share-bar sharing social toolbar"),
    "comments": (
        "",
        "comment comments comments discussion feedback reactions replies responses reviews thread",
    ),
}
_WRAPPER_CLASSES = (
    "container wrapper wrap page row col inner layout grid box block site".split()
)
_CLASS_SUFFIXES = "area bar block body box container content inner item list section text wrap wrapper".split()
_BOILERPLATE_PHRASES = (
    "Home",
    "About us",
    "Contact",
    "Privacy policy",
    "Terms of use",
    "Sign in",
    "Read more",
    "Share this",
    "Advertisement",
    "Subscribe to our newsletter",
    "We use cookies to improve your experience.",
    "Accept",
    "Reply",
    "© All rights reserved.",
)
# Sentinel that marks article blocks; stripped after the page is parsed.
_MAIN_CONTENT_MARKER = "\ue000"


def generate_labelled_page(
    paragraphs: Sequence[str], rng: random.Random
) -> tuple[list[Block], np.ndarray]:
    """Generate a random page and return its blocks and their labels (1 for article content, 0 for boilerplate)."""
    blocks = leaf_blocks(_PageGenerator(paragraphs or _BOILERPLATE_PHRASES, rng).page())
    labels = np.array([_MAIN_CONTENT_MARKER in block.text for block in blocks], np.int8)
    for block in blocks:
        block.text = block.text.replace(_MAIN_CONTENT_MARKER, "")
    return blocks, labels


class _PageGenerator:
    """Generate HTML in one site's markup style: sections are marked by semantic tag, class name, both or neither."""

    def __init__(self, paragraphs: Sequence[str], rng: random.Random):
        self._paragraphs = paragraphs
        self._chance = rng
        self._pick = rng.choice
        self._by_element, self._by_name = self._pick(
            [(1, 0), (1, 0.5), (0.5, 1), (0, 1), (0, 1), (0, 0), (0, 0)]
        )
        self._in_article = False
        self._paragraph_tag = self._pick(["p"] * 6 + ["div", "br"])

    def page(self) -> str:
        top = self._some(
            {
                self._notice: 0.4,
                self._header: 0.6,
                self._menu: 0.8,
                self._advert: 0.4,
                self._form: 0.1,
            }
        )
        secondary = self._some(
            {
                self._comments: 0.45,
                self._sidebar: 0.5,
                self._advert: 0.3,
                self._sharing: 0.2,
            }
        )
        bottom = self._some({self._form: 0.25, self._notice: 0.2, self._footer: 0.9})
        middle = (
            self._maybe(0.2, self._sidebar)
            + self._maybe(0.95, self._article)
            + secondary
        )
        if self._happens(0.3):
            middle = self._pick(
                ["<main>{}</main>", '<div id="content">{}</div>']
            ).format(middle)
        if self._happens(0.05):
            return self._pick(
                [
                    self._article,
                    self._passage,
                    lambda: _MAIN_CONTENT_MARKER + self._text(),
                ]
            )()
        if not self._by_element and self._happens(0.15):
            return f"<html><body><table><tr><td>{top}<tr><td>{middle}<tr><td>{bottom}</table>"
        return f"<html><body>{self._wrapped(top + self._wrapped(middle) + bottom)}</body></html>"

    def _article(self) -> str:
        headline = self._maybe(
            0.85,
            lambda: self._element(
                self._pick(["h1"] * 5 + ["h2"]), _MAIN_CONTENT_MARKER + self._words(12)
            ),
        )
        if self._by_element and self._happens(0.15):
            headline = self._element("header", headline)
        self._in_article = True
        widgets = [
            self._advert,
            self._advert,
            self._sharing,
            self._sidebar,
            self._form,
            self._notice,
        ]
        sections = [self._passage() for _ in range(self._pick([1, 1, 1, 2, 3, 5]))]
        template = self._pick(["{}"] * 5 + ["<section>{}</section>", "<div>{}</div>"])
        widget_prob = 0.25 * bool(self._by_element or self._by_name)
        body = "".join(
            template.format(section) + self._maybe(widget_prob, self._pick(widgets))
            for section in sections
        )
        if self._happens(0.25):
            body = self._element(
                "div", body, self._name("article") if self._by_name else self._cryptic()
            )
        body += self._maybe(widget_prob / 2, self._footer) + self._maybe(
            0.12, self._comments
        )
        self._in_article = False
        return (
            headline + self._part("article", body)
            if self._happens(0.08)
            else self._part("article", headline + body)
        )

    def _passage(self) -> str:
        def build_paragraph() -> str:
            text = _MAIN_CONTENT_MARKER + (
                self._pick(_BOILERPLATE_PHRASES)
                if self._happens(0.03)
                else self._text()
            )
            if self._happens(0.2):
                text = f"{text} {self._element(self._pick(['a', 'a', 'em']), self._words(5))} {self._words(20)}"
            if self._happens(0.08):
                text = self._element(
                    self._pick(["b", "em", "span", "strong", "i", "font"]), text
                )
            return (
                text + "<br>"
                if self._paragraph_tag == "br"
                else self._element(self._paragraph_tag, text)
            )

        def make_builder(tag: str) -> Callable[[], str]:
            return lambda: self._element(tag, _MAIN_CONTENT_MARKER + self._words(12))

        def build_quote() -> str:
            return self._element(
                self._pick(["blockquote", "pre"]),
                self._pick([build_paragraph(), _MAIN_CONTENT_MARKER + self._text()]),
            )

        builder_weights = {
            build_paragraph: 30,
            make_builder("h2"): 2,
            make_builder("h3"): 1,
            lambda: self._element(
                self._pick(["ul", "ol"]), self._repeat(1, 5, make_builder("li"))
            ): 1.5,
            build_quote: 1.5,
            lambda: self._element("figure", make_builder("figcaption")()): 0.4,
            lambda: self._element(
                "table",
                self._repeat(
                    1, 3, lambda: "<tr>" + self._repeat(2, 3, make_builder("td"))
                ),
            ): 0.6,
        }
        builders = self._chance.choices(
            list(builder_weights),
            builder_weights.values(),
            k=self._chance.randint(1, 7),
        )
        return "".join(builder() for builder in builders)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        brand = self._element(self._pick(["h1", "div", "a", "p"]), self._words(3))
        return self._part(
            "header",
            brand + self._maybe(0.4, self._line) + self._maybe(0.5, self._menu),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._maybe(0.5, lambda: self._links(3)) + self._repeat(1, 2, self._line),
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._element(
                self._pick(["div", "article"]),
                self._element("a", self._words(9)) + self._line(),
            )

        content = (
            self._links(9)
            if self._happens(0.5)
            else self._repeat(1, 4, self._pick([build_teaser, self._line]))
        )
        return self._part("sidebar", self._maybe(0.6, self._heading) + content)

    def _notice(self) -> str:
        return self._part("notice", self._line() + self._maybe(0.6, self._button))

    def _advert(self) -> str:
        return self._part("advert", self._line() + self._maybe(0.3, self._button))

    def _sharing(self) -> str:
        return self._part("sharing", self._links(2))

    def _form(self) -> str:
        fields = self._repeat(
            0, 2, lambda: self._element("label", self._label(3)) + "<input>"
        )
        return self._part(
            "form",
            self._element(
                "form", self._maybe(0.6, self._line) + fields + self._button()
            ),
        )

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        has_author = self._happens(0.7)
        can_reply = self._happens(0.4)
        author_tag = self._pick(["b", "span", "div", "h4", "a", "cite", "p"])
        body_tag = self._pick(["p", "p", "div"])
        class_name = (
            self._pick(["comment", "comment", "reply", ""])
            if self._by_name or self._by_element
            else self._cryptic()
        )

        def build_comment() -> str:
            text = self._element(
                author_tag, self._words(4)
            ) * has_author + self._element(body_tag, self._text())
            return self._element(tag, text + self._button() * can_reply, class_name)

        thread = self._repeat(1, 5, build_comment)
        if (self._by_name or self._by_element) and self._happens(0.3):
            thread = self._repeat(1, 6, lambda: self._element(body_tag, self._text()))
        return self._part(
            "comments",
            self._maybe(0.7, self._heading) + thread + self._maybe(0.3, self._form),
        )

    def _part(self, kind: str, content: str) -> str:
        tags = PAGE_SECTIONS[kind][0].split()
        is_semantic = bool(tags) and self._happens(
            self._by_element * (0.4 if kind in ("advert", "notice") else 1)
        )
        # If the article has identifying markup, the sections outside it may omit theirs.
        needs_markup = self._in_article or kind == "article" or self._happens(0.5)
        has_class = (
            self._happens(self._by_name)
            or self._by_element
            and not is_semantic
            and needs_markup
        )
        tag = self._pick(tags if is_semantic else ["div"] * 5 + ["section", "td"])
        section = self._element(
            tag,
            self._wrapped(content),
            self._name(kind) if has_class else self._cryptic(),
        )
        return f"<table><tr>{section}</tr></table>" if tag == "td" else section

    def _links(self, max_words: int) -> str:
        links = [
            self._element("a", self._label(max_words))
            for _ in range(self._chance.randint(1, 7))
        ]
        ul_html = self._element(
            "ul", "".join(self._element("li", link) for link in links)
        )
        return self._pick(
            [
                ul_html,
                ul_html,
                " | ".join(links),
                "".join(self._element("div", link) for link in links),
            ]
        )

    def _line(self) -> str:
        text = self._pick([self._text(), self._words(25), self._label(10)])
        return self._pick(
            [
                self._element("p", text),
                self._element("div", text),
                text + "<br>",
                text + "<br>",
            ]
        )

    def _heading(self) -> str:
        return self._element(self._pick(["h2", "h3", "h4"]), self._label(3))

    def _button(self) -> str:
        return self._element(self._pick(["button", "a"]), self._label(2))

    def _wrapped(self, content: str) -> str:
        while self._happens(0.25):
            content = self._element(
                "div",
                content,
                self._pick(_WRAPPER_CLASSES) if self._by_name else self._cryptic(),
            )
        return content

    def _name(self, kind: str) -> str:
        return self._pick(PAGE_SECTIONS[kind][1].split()) + self._maybe(
            0.3, lambda: "-" + self._pick(_CLASS_SUFFIXES)
        )

    def _cryptic(self) -> str:
        """Return an empty string or a random class name like those generated by build tools."""
        return self._maybe(
            0.5, lambda: "".join(self._chance.choices("bcdfghjklmnpqrstvwxz", k=6))
        )

    def _text(self) -> str:
        return escape(self._pick(self._paragraphs).replace(_MAIN_CONTENT_MARKER, "?"))

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._text().split(maxsplit=max_words)[: self._chance.randint(1, max_words)]
        )

    def _label(self, max_words: int) -> str:
        return (
            self._pick(_BOILERPLATE_PHRASES)
            if self._happens(0.3)
            else self._words(max_words)
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._happens(probability) else ""

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        sections = [
            self._maybe(probability, builder)
            for builder, probability in probabilities.items()
        ]
        return "".join(
            self._chance.sample(sections, len(sections))
            if self._happens(0.3)
            else sections
        )

    @staticmethod
    def _element(tag: str, content: str, class_name: str = "") -> str:
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )

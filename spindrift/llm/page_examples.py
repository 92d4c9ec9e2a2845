"""Generate training pages for the block labeller without manual annotation.

Labels are derived from markup when tags or names identify a page's article and boilerplate. Since a
corpus may contain few templates, its texts are also rendered in random layouts with semantic tags,
descriptive class names or neither, forcing the labeller to learn from structure and context too.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Mapping, Sequence

import numpy as np

from spindrift.llm.page_blocks import Page, stem

# Common class names for each part of a page.
_PART_NAMES = {
    "article": "article content entry entry-content main main-content post post-body story text",
    "wrapper": "col container grid inner layout main page row site site-content wrap wrapper",
    "menu": "breadcrumb main-nav menu nav navbar navigation pager pagination tags topbar",
    "header": "banner brand header logo masthead site-header",
    "footer": "colophon copyright foot footer legal site-footer",
    "sidebar": "aside popular rail recommended related related-posts side sidebar trending widget",
    "notice": "alert consent cookie cookie-banner gdpr modal notice overlay paywall popup",
    "advert": "ad ad-slot ads advert advertisement promo sponsor sponsored-content",
    "form": "login newsletter search signup subscribe",
    "sharing": "share sharing social toolbar",
    "comments": "comment comment-list comments discussion feedback replies reply responses thread",
}
# Common boilerplate phrases for those parts.
_PHRASES = {
    "footer": ("© All rights reserved.", "Privacy policy · Terms of use · Contact"),
    "sidebar": ("Related articles", "Most read", "You may also like"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "form": ("Subscribe to our newsletter", "Sign in", "Leave a reply"),
    "sharing": ("Share this:", "Follow us"),
    "comments": ("Comments", "What our readers say"),
}
_BOILERPLATE_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_BOILERPLATE_TOKENS = {
    "<nav>",
    "<footer>",
    "<aside>",
    "<form>",
    "<dialog>",
    "<button>",
    stem("hidden"),
} | {
    stem(name)
    for part, names in _PART_NAMES.items()
    for name in names.split()
    if part not in ("article", "wrapper") and "-" not in name
}
# A private-use character that marks main text during parsing and is removed afterwards.
_MAIN_TEXT_MARKER = ""

LabelledPage = tuple[Page, np.ndarray]


def self_labelled(page: Page) -> LabelledPage | None:
    """Derive block labels from a page's markup.

    Returns None unless the title is inside an `<article>` that is mostly non-boilerplate text.
    """
    titles = [block.element for block in page.blocks if block.element.tag == "h1"]
    title_lineage = titles[-1].lineage() if titles else []
    article = next(
        (element for element in title_lineage if element.tag == "article"), None
    )
    if article is None:
        return None
    is_main = {None: False}
    for element in page.elements:
        is_content = element in title_lineage or element.tokens().isdisjoint(
            _BOILERPLATE_TOKENS
        )
        is_main[element] = element is article or (
            is_main[element.parent] and is_content
        )
    labels = np.array([is_main[block.element] for block in page.blocks])
    main_chars = sum(
        len(block.text) for block, label in zip(page.blocks, labels) if label
    )
    return (page, labels) if 2 * main_chars > article.prose else None


def generate_synthetic_page(texts: Sequence[str], rng: random.Random) -> LabelledPage:
    """Generate a page with a random layout. All parts sample `texts` to avoid label leakage."""
    page = Page(_SyntheticLayout(texts, rng).page())
    labels = np.array([_MAIN_TEXT_MARKER in block.text for block in page.blocks])
    for block in page.blocks:
        block.text = block.text.replace(_MAIN_TEXT_MARKER, "")
    return page, labels


class _SyntheticLayout:
    """Generates the HTML for one synthetic site.

    `semantic` is the probability of using a semantic tag, `telling` of a descriptive class name.
    """

    def __init__(self, texts: Sequence[str], rng: random.Random) -> None:
        self.texts, self.chance = texts, rng
        self.semantic = rng.choice([0, 0, 0.5, 1, 1])
        self.telling = rng.choice([0, 0, 0.6, 1, 1])

    def page(self) -> str:
        top = self.some(
            {self.header: 0.6, self.menu: 0.7, self.notice: 0.4, self.advert: 0.4}
        )
        before = self.some(
            {self.sidebar: 0.2, self.menu: 0.15, self.advert: 0.15, self.form: 0.05}
        )
        after = self.some(
            {self.comments: 0.5, self.sharing: 0.2, self.form: 0.2, self.advert: 0.2}
        )
        side = self.some({self.sidebar: 0.55, self.advert: 0.15, self.comments: 0.1})
        bottom = self.some(
            {self.footer: 0.9, self.notice: 0.2, self.menu: 0.15, self.form: 0.1}
        )
        centre = self.wrapped(
            (self.article() if self.sometimes(0.97) else "") + after, "main"
        )
        body = self.wrapped(top + self.wrapped(before + centre + side) + bottom)
        misleading_tag = self.chance.choice(
            ['div class="has-sidebar"', 'div class="nav-open"', "form"]
        )
        return f"<{misleading_tag}>{body}" if self.sometimes(0.06) else body

    def article(self) -> str:
        tag = "h1" if self.sometimes(0.9) else "h2"
        title = f"<{tag}>{self.main(10)}</{tag}>" if self.sometimes(0.92) else ""
        if self.sometimes(0.2):
            title = (
                f"<header>{title}</header>"
                if self.semantic
                else self.box("header", title)
            )
        start, end = self.chance.choice(
            [("<p>", "</p>")] * 6 + [("<div>", "</div>"), ("", "<br>")]
        )
        inline_boilerplate = {
            self.advert: 0.07,
            self.sidebar: 0.02,
            self.sharing: 0.02,
            self.form: 0.02,
        }
        has_markup_cues = self.telling == 1 or start == "<p>"
        sections = []
        for _ in range(self.chance.choice([1, 1, 1, 2, 3])):
            section = ""
            for _ in range(self.chance.choice([1, 1, 2, 3, 5, 8])):
                section += (
                    start + self.paragraph() + end + self.some({self.enrichment: 0.2})
                )
                section += self.some(inline_boilerplate) if has_markup_cues else ""
            sections.append(section)
        tag = self.chance.choice(["span", "span", "span", "section", "div"])
        body = "".join(f"<{tag}>{section}</{tag}>" for section in sections)
        if self.sometimes(0.3):
            body = self.box("article", body, "div")
        tail = self.some({self.sharing: 0.15, self.comments: 0.1, self.footer: 0.05})
        if self.sometimes(0.1):
            return title + self.box("article", body, "article")
        return self.box("article", title + body + tail * has_markup_cues, "article")

    def paragraph(self) -> str:
        link = (
            f' <a href="/">{self.words(3)}</a> {self.words(40)}'
            if self.sometimes(0.2)
            else ""
        )
        return self.main(self.chance.choice([4, 60, 120, 120])) + link

    def enrichment(self) -> str:
        items = self.several(lambda: f"<li>{self.main(20)}</li>", 4)
        rows = self.several(lambda: f"<tr><td>{self.main(4)}<td>{self.main(8)}", 3)
        leaf_tags = ("h2", "h2", "h3", "blockquote", "pre")
        return self.chance.choice(
            [
                *(
                    f"<{tag}>{self.main(8 if tag[0] == 'h' else 60)}</{tag}>"
                    for tag in leaf_tags
                ),
                f"<blockquote><p>{self.main(60)}</p></blockquote>",
                f"<figure><figcaption>{self.main(12)}</figcaption></figure>",
                f"<ul>{items}</ul>",
                f"<ol>{items}</ol>",
                f"<table>{rows}</table>",
            ]
        )

    def menu(self) -> str:
        return self.box("menu", self.links(2))

    def header(self) -> str:
        name_template = self.chance.choice(
            ['<h1><a href="/">{}</a></h1>', "<div>{}</div>", "{}"]
        )
        extras = self.some(
            {self.menu: 0.5, self.form: 0.15, lambda: self.remark("header", 12): 0.4}
        )
        return self.box("header", name_template.format(self.words(3)) + extras)

    def footer(self) -> str:
        return self.box(
            "footer",
            self.some({lambda: self.links(2): 0.5}) + self.remark("footer", 30),
        )

    def sidebar(self) -> str:
        def generate_teaser() -> str:
            tag = "article" if self.sometimes(0.3 * self.semantic) else "div"
            return f'<{tag}><h3><a href="/">{self.words(8)}</a></h3><p>{self.words(40)}</p></{tag}>'

        heading = f"<h3>{self.phrase('sidebar', 3)}</h3>" * self.sometimes(0.6)
        extras = {
            lambda: self.several(generate_teaser, 3): 0.3,
            lambda: self.remark("sidebar", 60): 0.4,
        }
        contents = self.some({lambda: self.links(8): 0.7, **extras}) or self.links(8)
        return self.box("sidebar", heading + contents)

    def notice(self) -> str:
        button = self.chance.choice(
            ["", "<button>Accept</button>", ' <a href="/">Learn more</a>']
        )
        return self.box("notice", self.remark("notice", 40) + button)

    def advert(self) -> str:
        link = f'<a href="/">{self.words(8)}</a>'
        contents = self.chance.choice(
            [link, self.phrase("advert", 25), f"{self.words(20)} {link}"]
        )
        if self.sometimes(0.1):
            tag = self.chance.choice(["div", "p"])
            return f"<{tag} hidden>{contents}</{tag}>"
        is_paragraph = self.telling == 1 and self.sometimes(0.4)
        return self.box("advert", f"<p>{contents}</p>" if is_paragraph else contents)

    def form(self) -> str:
        prompt = self.remark("form", 25) * self.sometimes(0.7)
        fields = f"<label>{self.words(2)}</label><input>" * self.sometimes(0.6)
        form = f"<form>{prompt}{fields}<button>{self.words(1)}</button></form>"
        return self.box("form", form) if self.sometimes(0.4) else form

    def sharing(self) -> str:
        return self.box("sharing", f"{self.phrase('sharing', 2)} {self.links(1)}")

    def comments(self) -> str:
        tag = self.chance.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        class_name = self.chance.choice(["", self.name("comments")])
        author_template = self.chance.choice(
            ["", "<b>{}</b> ", '<a href="/">{}</a> ', "<div>{}</div>"]
        )
        text_template = self.chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]
        )
        reply = self.chance.choice(["", ' <a href="/">Reply</a>'])

        def generate_comment() -> str:
            body = (
                author_template.format(self.words(2))
                + text_template.format(self.words(100))
                + reply
            )
            return f'<{tag} class="{class_name}">{body}</{tag}>'

        level = self.chance.choice(["h2", "h3", "h4"])
        heading = f"<{level}>{self.phrase('comments', 2)}</{level}>" * self.sometimes(
            0.7
        )
        thread = self.several(generate_comment, 6)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.box(
            "comments", heading + thread + self.some({self.form: 0.3}), "section"
        )

    def links(self, max_words: int) -> str:
        is_list = self.sometimes(0.6)
        template = '<li><a href="/">{}</a></li>' if is_list else '<a href="/">{}</a> | '
        links = self.several(lambda: template.format(self.words(max_words)), 6)
        return f"<ul>{links}</ul>" if is_list else links

    def box(self, part: str, contents: str, semantic_tag: str = "div") -> str:
        tag = (
            _BOILERPLATE_TAGS.get(part, semantic_tag)
            if self.sometimes(self.semantic)
            else "div"
        )
        return f'<{tag} class="{self.name(part)}">{contents}</{tag}>'

    def wrapped(self, contents: str, semantic_tag: str = "div") -> str:
        if self.sometimes(0.03):
            return f"<table><tr><td>{contents}</td></tr></table>"
        return (
            self.box("wrapper", contents, semantic_tag)
            if self.sometimes(0.4)
            else contents
        )

    def name(self, part: str) -> str:
        if self.sometimes(self.telling):
            return self.chance.choice(_PART_NAMES[part].split())
        return f"c{self.chance.randrange(1000)}"

    def remark(self, part: str, max_words: int) -> str:
        return self.chance.choice(["<p>{}</p>", " {} "]).format(
            self.phrase(part, max_words)
        )

    def phrase(self, part: str, max_words: int) -> str:
        use_stock_phrase = part in _PHRASES and self.sometimes(0.4)
        return (
            self.chance.choice(_PHRASES[part])
            if use_stock_phrase
            else self.words(max_words)
        )

    def main(self, max_words: int) -> str:
        return _MAIN_TEXT_MARKER + self.words(max_words)

    def words(self, max_words: int) -> str:
        count = self.chance.randint((max_words + 1) // 2, max_words)
        words = (
            self.chance.choice(self.texts)
            .replace(_MAIN_TEXT_MARKER, "?")
            .split(maxsplit=count)
        )
        return html.escape(" ".join(words[:count]))

    def some(self, parts: Mapping[Callable[[], str], float]) -> str:
        """Generate each part with its given probability and concatenate them in random order."""
        fragments = [
            generate()
            for generate, probability in parts.items()
            if self.sometimes(probability)
        ]
        return "".join(self.chance.sample(fragments, len(fragments)))

    def several(self, generate: Callable[[], str], max_count: int) -> str:
        return "".join(generate() for _ in range(self.chance.randint(1, max_count)))

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

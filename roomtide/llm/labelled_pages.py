"""Generate the small training set for the default block classifier. For better results, label pages from your sites.

The pages are synthetic: common sections are combined at random and marked up with semantic HTML elements, class names
from common site software, or plain `div`s. Article words are written as `+` and all other words as `-`. This provides
the labels without leaking them, since the classifier does not distinguish the two tokens.
"""

import random

from roomtide.llm.html_blocks import text_blocks

# Maps each page section to its semantic tags and common class or id names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "nav menu topnav navbar navigation breadcrumbs pagination"),
    "notice": (
        "dialog",
        "notice notices alert cookie-bar cookie-banner cookies consent popup modal dialog paywall",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot adbox amp-ad promo promos sponsored",
    ),
    "comments": ("section", "comments commentlist comment-list user-comments replies"),
    "links": ("aside nav", "related recommended share social tags"),
    "form": ("form", "newsletter subscribe signup login"),
    "sidebar": ("aside", "sidebar side-bar rail complementary"),
    "footer": ("footer", "footer site-footer copyright contentinfo"),
    "article": ("article", "article post entry entry-content story content"),
}
_LAYOUT_WORDS = "area block bottom box container form left links right section top unit wrapper".split()
_MARKUP_STYLES = ("elements", "names", "anonymous")


def generate_labelled_pages(num_pages: int) -> list[tuple[str, str]]:
    """Return an (HTML, main text) pair for each of `num_pages` synthetic pages."""
    pages = [_PageGenerator(seed).page() for seed in range(num_pages)]
    return [(html, "\n\n".join(_article_blocks(html))) for html in pages]


def _article_blocks(html: str) -> list[str]:
    return [
        block.text.partition(" -")[0]
        for block in text_blocks(html)
        if block.text[0] == "+"
    ]


class _PageGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.style = _MARKUP_STYLES[seed % len(_MARKUP_STYLES)]
        self.is_marked = (
            self.style == "elements"
            or self.style == "names"
            and self.dice.random() < 0.5
        )
        self.writes_in_divs = self.is_marked and self.dice.random() < 0.12
        self.title_tag = self.pick(*["h1"] * 10, "h2", "h2", "h2", "h3", "", "")
        # Without a clear title, the main article would be indistinguishable from other `article` elements.
        self.has_clear_title = self.title_tag in ("h1", "h2")

    def page(self) -> str:
        if self.dice.random() < 0.06:
            return self.fragment()
        main_column = (
            self.article()
            + self.some(0.35, self.comments())
            + self.some(0.15, self.teasers())
        )
        main_column = self.wrap(
            self.pick("main", "div", "") if self.is_marked else self.pick("div", ""),
            main_column,
        )
        columns = self.dice.sample([main_column, self.some(0.5, self.sidebar())], 2)
        site_title = self.pick(
            f"<a href>{self.other(1, 3)}</a>",
            self.wrap(self.pick("h1", "div"), self.other(1, 3)),
        )
        top_sections = [
            self.some(0.35, self.part("notice", self.loose(self.other(8, 70)))),
            self.some(
                0.6,
                self.part(
                    "header",
                    site_title + self.pick("", f"<p>{self.other(3, 9)}", self.links(2)),
                ),
            ),
            self.some(0.8, self.part("menu", self.links(2))),
            self.some(0.3, self.part("advert", self.loose(self.other(1, 70)))),
        ]
        footer = self.part(
            "footer",
            self.some(0.5, self.links(2))
            + self.loose(self.other(3, self.pick(25, 25, 200))),
        )
        bottom = self.some(
            0.15, f"<div>{self.loose(self.other(2, 70))}</div>"
        ) + self.some(0.7, footer)
        # Mimic real sites, which sometimes leave elements unclosed or wrap the whole page in a form.
        top = (
            "".join(top_sections).rpartition("</")[0]
            if self.is_marked and self.dice.random() < 0.08
            else "".join(top_sections)
        )
        middle = self.wrap(
            self.pick("", "", "div", "div", "div", "main"), "".join(columns)
        )
        return self.wrap(
            self.some(0.08, "form"), self.some(0.85, top) + middle + bottom
        )

    def fragment(self) -> str:
        """Generate an edge-case page: boilerplate only, article text only, or a table-based layout."""
        text = "".join(self.paragraph() for _ in range(self.dice.randint(1, 3)))
        cells = (
            self.other(1, 4),
            self.links(2),
            f"<h1>{self.main(2, 9)}</h1>{text}",
            self.other(3, 20),
        )
        text_only = self.wrap(
            self.pick("", "body", "main", "article"),
            self.pick(text, self.loose(self.main(1, 3))),
        )
        menu = self.part("menu", self.other(1, 3))
        boilerplate = self.pick(
            menu, self.sidebar(), self.comments(), self.sidebar() + self.comments()
        )
        return self.pick(
            text_only,
            (
                f"<table><td>{'<td>'.join(cells)}</table>"
                if self.style == "anonymous"
                else boilerplate
            ),
        )

    def article(self) -> str:
        title = self.wrap(
            self.some(0.05 * (self.title_tag == "h1"), "a href"), self.main(1, 14)
        )
        title = self.wrap(self.some(0.2, "div"), self.wrap(self.title_tag, title))
        if self.style != "anonymous" and self.dice.random() < 0.25:
            title = self.wrap(
                "header", title + self.some(0.5, f"<p>{self.other(2, 7)}")
            )
        title = title if self.title_tag else ""
        body = [
            self.paragraph()
            for _ in range(self.pick(1, 1, 2, 3, 3, 5) * (self.dice.random() < 0.97))
        ]
        body += [self.section() for _ in range(self.pick(0, 0, 0, 1, 2))]
        body.insert(
            self.dice.randint(0, len(body)), self.some(0.3, self.interruption())
        )
        text = self.wrap(self.some(0.15, self.pick("div", "section")), "".join(body))
        ending = self.some(
            0.25, self.pick(self.comments, self.comments, self.teasers, self.closing)()
        )
        if not self.is_marked:
            return self.pick(
                *[self.part("article", title + text + ending)] * 9, title + text
            )
        layouts = [f"<article>{title}{text}{ending}</article>"] * 6 + [
            f"<main>{title}{text}{ending}</main>"
        ] * 2
        return self.pick(
            *layouts, f"<main>{title}<article>{text}</article>{ending}</main>"
        )

    def paragraph(self) -> str:
        if self.writes_in_divs and self.dice.random() < 0.8:
            return f"<div>{self.main(6, 90)}</div>"
        prose = self.main(*self.pick((1, 12), (13, 60), (13, 60), (30, 130)))
        if self.dice.random() < 0.8:
            return f"<p>{prose}</p>"
        cells = (
            self.wrap(self.some(0.4, "a href"), self.main(1, 4))
            for _ in range(self.dice.randint(2, 6))
        )
        return self.pick(
            f"<p>{self.main(1, self.pick(2, 30))}<a href>{self.main(1, 9)}</a></p>",
            f"<p>{self.main(1, 2)}<a href>{self.main(3, 9)}</a></p>",
            f"<p><a href>{self.main(15, 40)}</a></p>",
            f"<table><tr><td>{'<td>'.join(cells)}</table>",
            f"<ul><li>{self.main(1, 12)}<li>{self.main(1, 12)}<li>{self.main(1, 4)}<p>{prose}</p></ul>",
            self.wrap(self.pick("blockquote", "pre", "figcaption"), prose),
        )

    def section(self) -> str:
        heading = self.wrap(
            self.pick("h2", "h2", "h3"),
            self.wrap(self.some(0.1, "a href"), self.main(1, 9)),
        )
        content = heading + "".join(
            self.paragraph() for _ in range(self.dice.randint(1, 3))
        )
        wrapper_tag = (
            self.pick("", "", "section", "section", "div")
            if self.is_marked
            else self.some(0.1, "section")
        )
        return self.wrap(wrapper_tag, content)

    def interruption(self) -> str:
        link = f"<a href>{self.other(2, 14)}</a>"
        label = f"<div>{self.other(1, 3)}</div>"
        if self.style == "anonymous":
            return self.part("advert", link)
        inline_ad = f"<p>{self.main(9, 40)}<span class={self.pick('ad', 'advert')}>{self.other(3, 70)}</span></p>"
        banner = self.part(
            self.pick("advert", "notice"),
            self.pick(link, self.loose(self.other(1, 70))),
        )
        return self.pick(banner, banner, banner, inline_ad, label)

    def closing(self) -> str:
        return (self.style != "anonymous") * self.part(
            self.pick("form", "footer"), self.loose(self.other(3, 70))
        )

    def comments(self) -> str:
        use_article_tag = (
            self.is_marked and self.has_clear_title and self.dice.random() < 0.4
        )
        has_author = (
            not (use_article_tag or self.style == "names") or self.dice.random() < 0.5
        )
        author = has_author * self.wrap(
            self.pick("a href", "b", "div"), self.other(1, 4)
        )
        texts = [
            f"{author}<p>{self.other(2, 80)}</p>"
            for _ in range(self.pick(1, 1, 2, 3, 6))
        ]
        heading_tag = self.pick("h2", "h3", "h3")
        if self.dice.random() < 0.15:
            return self.wrap(
                self.pick("div", "section"),
                self.wrap(heading_tag, f"{len(texts)} Comments") + "".join(texts),
            )
        posts = "".join(
            self.wrap("article" if use_article_tag else "div", text) for text in texts
        )
        return self.part(
            "comments", self.some(0.8, self.wrap(heading_tag, self.other(1, 4))) + posts
        )

    def teasers(self) -> str:
        if self.has_clear_title and self.dice.random() < (
            0.5 if self.is_marked else 0.25
        ):
            heading = self.pick(
                "",
                f"<h3>{self.other(2, 8)}</h3>",
                f"<h1><a href>{self.other(2, 8)}</a></h1>",
            )
            return f"<article>{heading}{self.some(0.8, self.loose(self.other(8, 70)))}</article>"
        return self.part(
            "links", self.some(0.6, f"<h3>{self.other(1, 3)}</h3>") + self.links(9)
        )

    def sidebar(self) -> str:
        about = (
            self.some(0.8, f"<h3>{self.other(1, 4)}</h3>")
            + f"<p>{self.other(6, self.pick(35, 35, 90))}</p>"
        )
        related = (
            self.links(8)
            if self.style == "anonymous"
            else self.pick("", self.links(8), self.teasers())
        )
        return self.part("sidebar", self.some(0.8, about) + related)

    def part(self, section_type: str, content: str) -> str:
        tags, names = _PAGE_SECTIONS[section_type]
        name = self.pick(*names.split()) + self.some(
            0.3 * (section_type != "article"), f"-{self.pick(*_LAYOUT_WORDS)}"
        )
        if self.style == "elements":
            return self.wrap(
                self.pick(*tags.split()) + self.some(0.3, f" id={name}"), content
            )
        return self.wrap(
            f"div class={name}" if self.style == "names" else "div", content
        )

    def links(self, max_words: int) -> str:
        items = (
            f"<li><a href>{self.other(1, max_words)}</a>"
            for _ in range(self.pick(2, 3, 6))
        )
        return self.wrap("ul", "".join(items))

    def loose(self, text: str) -> str:
        return self.wrap(self.pick("", "p"), text)

    def main(self, min_words: int, max_words: int) -> str:
        return "+ " * self.dice.randint(min_words, max_words)

    def other(self, min_words: int, max_words: int) -> str:
        return "- " * self.dice.randint(min_words, max_words)

    def pick[T](self, *options: T) -> T:
        return self.dice.choice(options)

    def some(self, probability: float, html: str) -> str:
        return html if self.dice.random() < probability else ""

    @staticmethod
    def wrap(start_tag: str, content: str) -> str:
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>" if start_tag else content
        )

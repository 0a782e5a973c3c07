"""Synthetic HTML pages, randomly assembled from common sections, with their expected article text."""

import random

from tests.llm.support import generate_text

STYLES = ("semantic", "named", "anonymous")

# Maps each page section to its semantic HTML element and a descriptive class name.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "topnav"),
    "notice": ("div role=dialog", "cookie-bar"),
    "article": ("article", "post"),
    "advert": ("aside", "ad-slot"),
    "comments": ("section id=comments", "commentlist"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}


def generate_random_page(seed: int, style: str) -> tuple[str, list[str]]:
    """Return a page's HTML and its article's text blocks. The anonymous style uses only `div`s with random classes."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(40), rng.randint(min_words, max_words))

    def render_links(max_words: int) -> str:
        items = (
            f"<li><a href=/x>{random_text(1, max_words)}</a></li>"
            for _ in range(rng.randint(3, 8))
        )
        return f"<ul>{''.join(items)}</ul>"

    def render_section(name: str, content: str, probability: float = 1) -> str:
        element, class_name = _PAGE_SECTIONS[name]
        start_tag = {"semantic": element, "named": f"div class={class_name}"}.get(
            style, f"div class=c{rng.getrandbits(20)}"
        )
        return (
            f"<{start_tag}>{content}</{start_tag.split()[0]}>"
            if rng.random() < probability
            else ""
        )

    tags = rng.choices([["h1"], ["h2"], []], [7, 2, 1])[0] + ["p"]
    tags += [
        tag
        for _ in range(rng.choice([0, 1, 2, 4, 9]))
        for tag in rng.choices([["p"], ["h2", "p"]], [5, 1])[0]
    ]
    article = [
        (
            random_text(*rng.choice([(2, 12), (16, 60), (30, 120)]))
            if tag == "p"
            else random_text(2, 9)
        )
        for tag in tags
    ]
    body = [f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, article)]
    body.insert(
        rng.randint(1, len(body)),
        render_section("advert", f"<a href=/buy>{random_text(3, 12)}</a>", 0.3),
    )
    author_template = rng.choice(["<a href=/u>{}</a>", "<b>{}</b>"])
    comments = (
        f"<div>{author_template.format(random_text(1, 2))}<p>{random_text(3, 60)}</p></div>"
        for _ in range(rng.randint(1, 6))
    )
    main_column = render_section("article", "".join(body)) + render_section(
        "comments", f"<h3>{random_text(1, 2)}</h3>{''.join(comments)}", 0.5
    )
    sidebar = render_section(
        "sidebar",
        f"<h3>{random_text(1, 3)}</h3><p>{random_text(8, 35)}</p>{render_links(7)}",
        0.6,
    )
    top = render_section(
        "notice", f"<p>{random_text(10, 30)}</p><button>OK</button>", 0.4
    )
    top += render_section(
        "header", f"<a href=/>{random_text(1, 3)}</a><p>{random_text(3, 8)}</p>", 0.8
    ) + render_section("menu", render_links(2))
    middle = "".join(rng.sample([f"<div>{main_column}</div>", sidebar], 2))
    return (
        f"<body>{top}<div>{middle}</div>{render_section('footer', f'{render_links(2)}<p>{random_text(4, 25)}</p>')}</body>",
        article,
    )

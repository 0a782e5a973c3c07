"""Generate messy HTML pages for fuzz tests, with irregular quoting, case, nesting, entities and decoy markup."""

import random

TEXTS = [
    "Deluxe Suite",
    "\n  Twin &amp; Bath&nbsp;",
    "US$1,234.50",
    "",
    " \xa0 ",
    "Max persons: 2 or 13",
    "a < b > c",
    "Caf&eacute; &#x1F600; &#8364;5 &amp;lt; &bogus; R&D",
    "\U0001f3e8 和室",
    "1,204 reviews",
    "Price for 03 nights",
    "There is a minimum length of stay of 4 nights",
    "There is a minimum length of stay of four nights",
]
NUMBERS = [
    "1",
    "2",
    "007",
    "",
    "n/a",
    " 3",
    "-1",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "&#52;",
]
URLS = [
    "https://img.stays.example/photos/max300/1.jpg?a=1&amp;b=2",
    "https://img.stays.example/photos/max1024x768/2.jpg",
    "https://ads.example/max300/3.png",
    "",
]
DECOY_MARKUP = [
    '<!-- <table id="hprt-table"><tbody><tr><td rowspan="1">old</td></tr></tbody></table> -->',
    "<script>var a='<span class=\"bui-alert__title\">no</span><!--', b=1<2;</script>",
    "<STYLE>a > b { content: '</td>' }</STYLE>",
    "<!-- <script> -- </tr> -->",
    "<b title='<span class=\"prco-valign-middle-helper\">9</span>'>x</b>",
    '<span data-class="bui-u-sr-only" title=" class=bui-u-sr-only ">decoy</span>',
    '<span class="bui-u-sr-only-not x-hprt-roomtype-icon-link">decoy</span>',
    "<ul><li>one<li>two</ul>",
    "<br/>",
    "<svg><title/></svg>",
    "<svg><STYLE type='a>b' /><path d='M0 0'/></svg>",
    "<b>x</b></i>",
    "<em><i>x</em></i></strong>",
]


class FuzzPageGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)

    def __str__(self) -> str:
        sections = [
            self.table(),
            self.notices(),
            self.photos(),
            self.description(),
            self.noise(),
        ]
        self.dice.shuffle(sections)
        return f"<!DOCTYPE html><html><head><title>Inn</title></head><body>{''.join(sections)}</body></html>"

    def tag(
        self, name: str, content: str | None = "", *classes: str, **attrs: str
    ) -> str:
        """Render an HTML element with random formatting, omitting the end tag if `content` is None."""
        if classes:
            attrs["class"] = " ".join(
                self.dice.sample([*classes, "wide"], len(classes) + 1)
            )
        if self.dice.random() < 0.1:
            attrs["title"] = "1 > 0"
        rendered_attrs = [
            self.attribute(key.replace("_", "-"), value) for key, value in attrs.items()
        ]
        self.dice.shuffle(rendered_attrs)
        name = name.upper() if self.dice.random() < 0.1 else name
        suffix = "" if content is None else f"{content}</{name}{self.maybe(' ', 0.1)}>"
        return f"<{name}{''.join(rendered_attrs)}{self.maybe(' hidden', 0.1)}>{suffix}"

    def attribute(self, name: str, value: str) -> str:
        quote = self.dice.choice(['"', '"', "'", "" if value.isalnum() else '"'])
        name = name.upper() if self.dice.random() < 0.05 else name
        whitespace = self.dice.choice("  \n")
        equals = self.dice.choice(["=", "=", " = "])
        return f"{whitespace}{name}{equals}{quote}{value}{quote}"

    def maybe(self, markup: str, probability: float = 0.8) -> str:
        return markup if self.dice.random() < probability else ""

    def some(self, factory, max_count: int) -> str:
        return "".join(factory() for _ in range(self.dice.randint(0, max_count)))

    def noise(self) -> str:
        return self.maybe(self.dice.choice(DECOY_MARKUP), 0.3)

    def text(self) -> str:
        icon = self.maybe(self.tag("span", self.tag("span", "icon") + "<img>"), 0.15)
        return (
            icon
            + self.noise()
            + self.dice.choice(TEXTS)
            + self.maybe(self.noise() + "tail", 0.2)
        )

    def number(self) -> str:
        return self.dice.choice(NUMBERS)

    def table(self) -> str:
        heading = self.some(
            lambda: self.tag(self.dice.choice(["th", "th", "td"]), self.text()), 5
        )
        bodies = self.some(lambda: self.tag("tbody", self.some(self.row, 3)), 2)
        content = (
            self.tag("thead", self.tag("tr", heading))
            + bodies
            + self.maybe(self.tag("tfoot", self.row()), 0.2)
        )
        return (
            self.other_table(1)
            + self.maybe(self.tag("table", content, id="hprt-table"))
            + self.other_table(1)
        )

    def other_table(self, depth: int) -> str:
        cell = self.tag(
            "td", self.other_table(depth - 1) if depth else "Cot", rowspan="9"
        )
        return self.maybe(
            self.tag("table", self.tag("tbody", self.tag("tr", cell))), 0.4
        )

    def row(self) -> str:
        name = self.maybe(self.tag("span", self.text(), "hprt-roomtype-icon-link"))
        options = self.some(
            lambda: self.tag(
                "option", self.dice.choice([None, "x"]), value=self.number()
            ),
            3,
        )
        contents = [
            self.tag("a", name, "hprt-roomtype-link", data_room_id=self.number()),
            self.tag("span", self.text(), "bui-u-sr-only"),
            self.tag("div", self.tag("span", self.text(), "prco-valign-middle-helper")),
            self.tag(
                "select", options + self.maybe("<option>none", 0.1), "hprt-nos-select"
            ),
            self.tag("select", '<option value="8">', "bed-choice"),
            self.other_table(3),
        ]
        cell_attrs = (
            {"rowspan": self.number()} if self.dice.random() < 0.2 else {}
            for _ in contents
        )
        cells = (
            self.tag("td", self.noise() + cell, **attrs)
            for cell, attrs in zip(self.dice.sample(contents, 5), cell_attrs)
        )
        return self.tag("tr", "".join(cells)) + "\n"

    def notices(self) -> str:
        reason = self.dice.choice(["this_hotel_is_not_bookable", "dates"])
        alert = self.tag(
            self.dice.choice(["span", "h3"]), self.text(), "bui-alert__title"
        )
        return self.tag(
            "div",
            self.maybe(alert, 0.5)
            + self.maybe(self.tag("p", None, "error", rel=reason), 0.3),
        )

    def photos(self) -> str:
        def make_images() -> str:
            def make_image() -> str:
                return self.tag("img", None, src=self.dice.choice(URLS))

            return (
                self.maybe("<source>")
                + self.maybe(self.tag("span", make_image()), 0.3)
                + self.some(make_image, 2)
                + "<img>"
            )

        return (
            self.some(
                lambda: self.tag(
                    "a", make_images(), "bh-photo-grid-item", "bh-photo-grid-thumb"
                ),
                2,
            )
            + self.some(
                lambda: self.tag(
                    "a",
                    make_images(),
                    "bh-photo-grid-item",
                    data_thumb_url=self.dice.choice(URLS),
                ),
                2,
            )
            + self.some(lambda: self.tag("picture", make_images()) + make_images(), 2)
        )

    def description(self) -> str:
        stars = self.some(
            lambda: self.tag("span", self.tag("span", "*")) + self.noise(), 5
        )
        score = self.tag("div", self.text(), "a3b8729ab1", "d86cee9b25")
        score = self.dice.choice([score, f"<p>Good{score}</p>"])
        scorecard = self.tag(
            "a",
            self.maybe(score)
            + self.maybe(self.tag("div", self.tag("div", self.text()))),
        )
        unclosed_paragraph = (
            self.tag("p", None, "a53cbfa6de", "b3efd73f69")
            + self.maybe(self.text())
            + "<div>next</div>more"
        )
        sections = [
            self.tag("h2", self.text(), "pp-header__title"),
            self.tag(
                "ol",
                self.some(
                    lambda: "<li>" + self.tag("a", self.text(), "bui_breadcrumb__link"),
                    5,
                ),
            ),
            self.tag("span", stars, data_testid="rating-stars") + "<span>after</span>",
            self.tag("div", self.text(), "a53cbfa6de", "f17adf7576"),
            self.tag("div", scorecard, id="js--hp-gallery-scorecard")
            + "<div>7 decoys</div>",
            self.some(
                lambda: self.tag(
                    "a",
                    "map",
                    data_atlas_latlng=self.dice.choice(["1.5, 2.5 ", "", "n/a"]),
                ),
                2,
            ),
            self.tag("div", unclosed_paragraph),
        ]
        return "".join(map(self.maybe, sections))

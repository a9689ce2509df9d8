"""Synthetic pages with known main text, for training the extractor when no labelled pages are available.

The words are random, since the extractor only uses page structure. A site marks up its regions with
semantic tags, descriptive class names or neither, and each page has a random subset of the regions.
"""

from random import Random

from paytide.llm.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}


def generate_labelled_pages(num_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs."""
    pages = [
        _PageGenerator(Random(f"{seed}/{page_index}"))
        for page_index in range(num_pages)
    ]
    return [(page.html(), "\n".join(page.main_blocks)) for page in pages]


class _PageGenerator:
    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._named = rng.choice([0, 0.7, 1, 1, 1])
        self._has_classes = bool(self._named) or self._chance(0.5)
        self._furnished = rng.choice([0, 0.5, 0.5, 1, 1, 1, 1, 1.3])
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "p", "div"])
        self._paragraph_words = rng.choice([6, 20, 50, 50, 120, 400])

    def html(self) -> str:
        column = [*self._some(0.15, self._menu, self._advert), self._article()]
        column += self._some(0.2, self._sidebar, self._advert, self._form, self._social)
        column += self._some(0.45, self._comments)
        middle = [
            *self._some(0.2, self._sidebar),
            self._wrapped("".join(column)),
            *self._some(0.4, self._sidebar),
        ]
        if self._chance(0.08):
            footer_row = (
                f'<tr><td class="{self._name("footer")}">{self._blurb()}</td></tr>'
                * self._chance(self._named)
            )
            middle = [
                "<table><tr>",
                *(f"<td>{part}</td>" for part in middle),
                "</tr>",
                footer_row,
                "</table>",
            ]
        top = self._some(0.5, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.15, self._form, self._advert) + self._some(
            0.8, self._footer
        )
        bottom += self._some(0.2, self._notice)
        body = self._wrapped("".join([*top, self._wrapped("".join(middle)), *bottom]))
        return f"<html><head><meta charset=utf-8><title>{self._words(3, 9)}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        if self._chance(0.04 * (self._named == 1)):
            return self._region("article", "")
        title = ""
        if self._chance(0.72):
            title = self._main(
                self._random.choice(["h1"] * 5 + ["h2"]),
                1,
                self._random.choice([3, 14]),
            )
        title += "".join(self._some(0.2 * self._named, self._byline))
        if title and self._chance(0.15):
            title = f"<header>{title}</header>"
        body = self._body()
        if self._chance(0.14):
            parts = [
                title + body,
                *(self._body() for _ in range(self._random.randint(1, 2))),
            ]
            return self._wrapped(
                self._divider().join(
                    f'<div class="part">{part}</div>' for part in parts
                )
            )
        if self._chance(0.3):
            body = self._region("content", body)
        trailing_builders = (
            self._social,
            self._comments,
            self._sidebar,
            self._footer,
            self._form,
        )
        trailing = self._some(0.12 * (self._named == 1), *trailing_builders)
        if self._chance(0.5 if not self._furnished else 0.17 * (self._named == 1)):
            return title + body
        if self._chance(0.07):
            return title + self._region("article", body)
        return self._region(
            self._random.choice(["article", "article", "content"]),
            "".join([title, body, *trailing]),
        )

    def _body(self) -> str:
        builders = [self._paragraph] * self._random.choice([4, 14])
        builders += [
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._insert,
        ] * self._chance(0.65)
        num_blocks = self._random.choice([0, 0, 1, 2, 3, 5, 8, 12, 30])
        return self._paragraph() + "".join(
            self._random.choice(builders)() for _ in range(num_blocks)
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a main-text block, sometimes with links or emphasis, and record it in ``main_blocks``."""
        words = self._words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        for _ in range(
            self._random.choice([0, 0, 0, 1, 1, 4]) if len(words) > 4 else 0
        ):
            start = self._random.randrange(1, max(len(words), 2))
            span = slice(start, start + self._random.choice([1, 1, 3, 9]))
            markup = self._random.choice(
                ['<a href="/">{}</a>', "<b>{}</b>", "<em>{}</em>"]
            )
            words[span] = [markup.format(" ".join(words[span]))]
        return f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words)

    def _paragraph(self) -> str:
        if self._chance(0.03):
            return self._main("", 4, 60) + "<br><br>"
        return self._main(
            self._paragraph_tag, 1, 5 if self._chance(0.15) else self._paragraph_words
        )

    def _subheading(self) -> str:
        section = self._main(self._random.choice(["h2", "h3"]), 1, 8) + self._several(
            1, 3, self._paragraph
        )
        return self._random.choice(
            ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        ).format(section)

    def _list(self) -> str:
        return f"<ul>{self._several(1, 6, lambda: self._main('li', 1, 25))}</ul>"

    def _quote(self) -> str:
        if self._chance(0.5):
            return self._main(self._random.choice(["blockquote", "pre"]), 2, 60)
        outer, inner = self._random.choice(
            [("blockquote", "p"), ("blockquote", "p"), ("figure", "figcaption")]
        )
        return f"<{outer}>{self._main(inner, 3, 40)}</{outer}>"

    def _table(self) -> str:
        rows = self._several(
            1, 4, lambda: f"<tr>{self._main('td', 1, 4)}{self._main('td', 1, 12)}</tr>"
        )
        return f"<table>{rows}</table>"

    def _insert(self) -> str:
        """Generate mid-article boilerplate. Without a class hint, only links or form controls can identify it."""
        hinted_builders = (
            [self._advert, self._advert, self._notice, self._sidebar]
            if self._named == 1
            else []
        )
        return self._random.choice([*hinted_builders, self._social, self._form])()

    def _divider(self) -> str:
        return (
            self._advert()
            if self._named == 1
            else self._random.choice(["", self._social()])
        )

    def _byline(self) -> str:
        return f'<{self._paragraph_tag} class="{self._name("social")}">{self._words(2, 8)}</{self._paragraph_tag}>'

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _social(self) -> str:
        return self._region("social", self._links(1))

    def _header(self) -> str:
        template = self._random.choice(
            ['<a href="/">{}</a>', "<div>{}</div>", '<h1><a href="/">{}</a></h1>']
        )
        template = "<h1>{}</h1>" if self._named == 1 and self._chance(0.5) else template
        content = template.format(self._words(1, 4)) + "".join(
            self._some(0.5, self._menu, self._blurb)
        )
        return self._region("header", content)

    def _footer(self) -> str:
        return self._region(
            "footer", "".join(self._some(0.3, self._menu, self._blurb)) + self._blurb()
        )

    def _notice(self) -> str:
        return self._region(
            "notice",
            self._blurb(50)
            + self._random.choice(["", "<button>ok</button>", self._link(3)]),
        )

    def _advert(self) -> str:
        variants = [self._blurb(), self._link(15), self._blurb(60) + self._link(3)]
        return self._region("advert", self._random.choice(variants))

    def _form(self) -> str:
        return self._region(
            "form", f"{self._blurb()}<input name=a><button>{self._words(1, 2)}</button>"
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teasers = self._several(
                1, 3, lambda: f"<div>{self._link(9)}{self._blurb()}</div>"
            )
            content = self._caption() + self._random.choice(
                [self._links(9), self._links(3), self._blurb(80), teasers]
            )
            return f"<div>{content}</div>" if self._chance(0.5) else content

        return self._region("sidebar", self._several(1, 2, build_widget))

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article", ""])
        max_words = self._random.choice([15, 60, 200])
        class_attr = (
            f' class="{self._name("comments")}"'
            if self._chance(0.7 * self._named)
            else ""
        )
        author_template = self._random.choice(
            ["", "<b>{}</b>", "<div>{}</div>", '<a href="/">{}</a>']
        )
        hinted_template = (
            f'<div class="{self._name("content")}">{{}}</div>' if self._named else "{}"
        )
        body_template = self._random.choice(["{}", "{}", hinted_template])

        def build_comment() -> str:
            content = author_template.format(self._words(1, 4))
            content += body_template.format(
                self._several(1, 2, lambda: f"<p>{self._words(2, max_words)}</p>")
            )
            return f"<{tag}{class_attr}>{content}</{tag}>" if tag else content

        thread = self._several(1, 7, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._region(
            "comments", self._caption() + thread + "".join(self._some(0.3, self._form))
        )

    def _region(self, region_type: str, content: str) -> str:
        if region_type in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._random.choice(_SEMANTIC_TAGS[region_type])
            class_attr = ""
        elif self._chance(self._named):
            tag = self._random.choice(
                ["div", "div", "div", "section", "div" if "<" in content else "p"]
            )
            class_attr = f' class="{self._name(region_type)}"'
        else:
            tag = "div"
            class_attr = f' class="c{self._random.randrange(999)}"' * self._has_classes
        if tag == "article" and self._chance(0.2 * self._named):
            class_attr = f' class="post topic-{self._name(self._random.choice(["advert", "social", "form"]))}"'
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        """Wrap HTML containing the article in zero or more divs, whose class names may suggest boilerplate."""
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 3])):
            region_type = self._random.choice(
                ["article", "content", "content", "sidebar", "comments", "form"]
            )
            class_name = (
                self._name(region_type) if self._chance(0.3 * self._named) else "wrap"
            )
            content = f'<div class="{class_name}">{content}</div>'
        return content

    def _name(self, region_type: str) -> str:
        templates = ["{}"] * 6 + ["site-{}", "{}-area", "post-{}", "main-{}"]
        return self._random.choice(templates).format(
            self._random.choice(HINT_WORDS[region_type].split())
        )

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" if self._chance(0.5) else ""

    def _blurb(self, max_words: int = 30) -> str:
        return self._random.choice(["{} ", "<p>{}</p>"]).format(
            self._words(2, max_words)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(1, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._several(
            2, 7, lambda: self._link(max_words) + self._random.choice(["", "| "])
        )

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        return self._random.randbytes(3 * num_words).hex(" ", 3)

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders) -> list[str]:
        """Call a random subset of the builders in random order and return their output."""
        return [
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(probability * self._furnished)
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

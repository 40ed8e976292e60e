"""Synthetic labelled pages for training the extraction model when no labelled data is available.

Pages contain articles surrounded by typical site boilerplate, marked up with semantic HTML5
elements, descriptive class names, or opaque class names. The words are random filler that the model
never sees, sampled from the same distribution for content and boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

# Maps each page section to its HTML5 element and the class names that sites commonly use instead.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "site-header", "masthead", "top-bar", "banner"]),
    "menu": (
        "nav",
        ["menu", "main-menu", "navbar", "main-nav", "breadcrumbs", "pagination"],
    ),
    "sidebar": (
        "aside",
        ["sidebar", "widget-area", "right-rail", "related-posts", "side-content"],
    ),
    "footer": (
        "footer",
        ["footer", "page-footer", "main-footer", "legal", "copyright"],
    ),
    "sharing": (
        "footer",
        ["share", "social-links", "post-tags", "entry-footer", "article-share"],
    ),
    "advert": (
        "aside",
        ["ad", "advert", "sponsored-content", "promo", "ad-wrapper", "article-ad"],
    ),
    "notice": ("dialog", ["cookie-notice", "consent", "alert", "cookie-text", "popup"]),
    "form": ("form", ["newsletter", "search", "login", "subscribe"]),
    "comments": (
        None,
        ["comments", "post-comments", "discussion", "comments-wrapper", "replies"],
    ),
    "comment": ("article", ["comment", "reply", "item", ""]),
    "main": (
        "main",
        ["main", "content", "page-content", "content has-sidebar", "container"],
    ),
    "article": (
        "article",
        ["article", "post", "entry", "story", "main-text", "content"],
    ),
    "article head": ("header", ["entry-header", "post-title", "article-head"]),
    "article body": ("section", ["entry-content", "article-body", "text", "prose"]),
}


def generate_synthetic_pages(
    num_pages: int = 900, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate one ``(html, main_text)`` pair per page."""
    return [_PageGenerator(Random(f"{seed}/{i}")).page() for i in range(num_pages)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choices(
            ["elements", "names", "both", "neither"], [2, 2, 1, 2]
        )[0]
        self.in_article = False
        self.main_text: list[str] = []

    @property
    def needs_cue(self) -> bool:
        """Whether boilerplate needs a structural cue, as names and position don't identify it."""
        return self.in_article and self.style == "neither"

    def page(self) -> tuple[str, str]:
        top = self.some(
            self.notice, self.header, self.header, self.menu, self.menu, self.advert
        )
        middle = self.some(self.menu, self.advert, self.sidebar, chance=0.2)
        middle += self.article() if self.chance(0.93) else ""
        middle += self.some(
            self.sharing, self.advert, self.comments, self.form, self.sidebar
        )
        middle = self.part("main", middle) if self.chance(0.6) else middle
        bottom = self.some(
            self.sidebar, self.comments, self.footer, self.footer, self.notice
        )
        body = top + middle + bottom
        if self.chance(0.12):
            cells = "<td>".join([self.menu(), middle, self.sidebar()])
            body = f"<table><tr><td>{top}<tr><td>{cells}<tr><td>{bottom}</table>"
        wrappers = [
            "",
            "",
            "<div>",
            "<div><div class=wrap>",
            f"<div class={self.misleading_name()}>",
        ]
        wrapper = "<form><input>" if self.chance(0.04) else self.random.choice(wrappers)
        return wrapper + body, "\n\n".join(self.main_text)

    def article(self) -> str:
        head = ""
        if self.chance(0.8):
            head = self.content("h1" if self.chance(0.85) else "h2", self.words(1, 12))
            if self.chance(0.2):
                head += self.content(self.random.choice(["p", "div"]), self.words(2, 8))
            head = self.part("article head", head) if self.chance(0.25) else head
        tag = self.random.choices(["p", "div", ""], [10, 1, 1])[0]
        inset_prob = self.random.choice([0, 0.3])
        self.in_article = True
        body = self.content(tag, self.prose())
        for _ in range(self.many(80) - 1):
            body += (
                self.inset()
                if self.chance(inset_prob)
                else self.content(tag, self.prose())
            )
        body = self.part("article body", body) if self.chance(0.35) else body
        body += self.some(self.sharing, self.comments, self.form, chance=0.12)
        self.in_article = False
        if self.style == "names" and self.chance(0.1):
            return f'<div class="post {self.misleading_name()}">{head}{body}</div>'
        omit_wrapper = self.style != "neither" and self.chance(0.1)
        return head + body if omit_wrapper else self.part("article", head + body)

    def inset(self) -> str:
        """Generate a block of content or boilerplate to insert between two paragraphs."""

        def render_items(tag: str) -> str:
            return "".join(
                self.content(tag, self.words(1, 14)) for _ in range(self.many(5))
            )

        renderers = [
            lambda: self.content("h2", self.words(1, 9)),
            lambda: self.content("pre", self.prose()),
            lambda: f"<ul>{render_items('li')}</ul>",
            lambda: f"<blockquote>{render_items('p')}</blockquote>",
            lambda: f"<figure><img>{self.content('figcaption', self.words(2, 14))}</figure>",
            lambda: f"<table><tr>{render_items('th')}<tr>{render_items('td')}</table>",
            lambda: f"<section>{self.content('h2', self.words(1, 6))}{render_items('p')}</section>",
            lambda: f"<div>{self.content('p', self.prose())}</div>",
            self.advert,
            self.random.choice([self.sidebar, self.sharing, self.form, self.notice]),
        ]
        return self.random.choice(renderers)()

    def header(self) -> str:
        site_name = self.link() if self.chance(0.5) else self.words(1, 4)
        tag = self.random.choice(["h1", "div", "p", "span"])
        extras = self.some(self.blurb, self.menu, self.form)
        return self.part("header", f"<{tag}>{site_name}</{tag}>{extras}")

    def menu(self) -> str:
        return self.part("menu", self.links())

    def sharing(self) -> str:
        return self.part("sharing", self.words(0, 2) + " " + self.links())

    def footer(self) -> str:
        copyright_sign = "&copy; " if self.chance(0.6) else ""
        return self.part(
            "footer", self.some(self.links, self.blurb) + copyright_sign + self.prose()
        )

    def advert(self) -> str:
        text = self.link() if self.needs_cue else self.blurb() + self.some(self.link)
        return self.part("advert", text, named=self.chance(0.8))

    def notice(self) -> str:
        button = "<button>x</button>" if self.needs_cue or self.chance(0.4) else ""
        return self.part("notice", self.blurb() + button, named=self.chance(0.8))

    def form(self) -> str:
        label = f"<label>{self.words(1, 5)}</label>"
        return self.part(
            "form",
            self.some(self.heading, self.blurb) + label + "<input><button></button>",
        )

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.part("article", f"<h3>{self.link()}</h3>{self.blurb()}")

        render_text = render_teaser if self.needs_cue else self.blurb
        renderers = self.random.choices([self.links, render_teaser, render_text], k=2)
        inner_html = "".join(
            self.random.choice(renderers)() for _ in range(self.many(6))
        )
        return self.part("sidebar", self.some(self.heading) + inner_html)

    def comments(self) -> str:
        has_author = self.chance(0.6) or self.needs_cue
        has_wrapper = self.chance(0.8)

        template = self.random.choice(
            ["<div>{link}</div>{text}", "{text}{link}", "{name}{text}"]
        )

        def render_comment() -> str:
            fields = {
                "text": f"<p>{self.prose()}</p>",
                "link": self.link(),
                "name": self.words(1, 3),
            }
            text = template.format(**fields) if has_author else fields["text"]
            return self.part("comment", text) if has_wrapper else text

        if self.chance(0.15) and self.style != "neither":
            return "".join(
                f"<div class=comment>{self.blurb()}</div>" for _ in range(self.many(6))
            )
        if self.chance(0.15) and self.style != "neither":
            items = "".join(f"<li>{render_comment()}" for _ in range(self.many(9)))
            return f"<ol class=comments>{items}</ol>"
        thread = "".join(render_comment() for _ in range(self.many(40)))
        return self.part(
            "comments", self.some(self.heading) + thread + self.some(self.form)
        )

    def part(self, section: str, inner_html: str, named: bool = False) -> str:
        element, class_names = _PAGE_SECTIONS[section]
        allow_opaque = (
            self.style == "elements" and (named or not element) and not self.in_article
        )
        if self.style == "neither" or (allow_opaque and self.chance(0.4)):
            return f'<div class="c{self.random.randrange(99)}">{inner_html}</div>'
        if self.style == "elements" and element and not named:
            return f"<{element}>{inner_html}</{element}>"
        tag = (
            element if self.style == "both" and element and self.chance(0.5) else "div"
        )
        return f'<{tag} class="{self.random.choice(class_names)}">{inner_html}</{tag}>'

    def content(self, tag: str, text: str) -> str:
        """Render an article block, sometimes with link text, and record it as main text."""
        link_text = " " + self.words(1, 4) if self.chance(0.15) else ""
        self.main_text.append(text + link_text)
        inner_html = f'{text}<a href="/">{link_text}</a>'
        return f"<{tag}>{inner_html}</{tag}>" if tag else f"{inner_html}<br><br>"

    def misleading_name(self) -> str:
        """Return a class name, such as ``comments-open``, that falsely suggests boilerplate."""
        section = self.random.choice(["sidebar", "comments", "advert", "menu"])
        return f"{self.random.choice(_PAGE_SECTIONS[section][1])}-open"

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def blurb(self) -> str:
        return f"<p>{self.prose()}</p>" if self.chance(0.6) else self.prose()

    def link(self) -> str:
        return f'<a href="/">{self.words(1, self.many(9))}</a>'

    def links(self) -> str:
        links = [self.link() for _ in range(1 + self.many(7))]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def prose(self) -> str:
        return self.words(1, self.random.choice([10, 60, 120])) + "." * self.chance(
            0.85
        )

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(4, 8), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices(ascii_lowercase, k=size)) for size in lengths
        )

    def some(self, *renderers: Callable[[], str], chance: float = 0.4) -> str:
        return "".join(render() for render in renderers if self.chance(chance))

    def many(self, max_count: int) -> int:
        """Sample a count from 1 to ``max_count``, skewed towards small values."""
        return round(max_count ** (self.random.random() ** 1.5))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

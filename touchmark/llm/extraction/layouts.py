"""Generate synthetic training pages for the extractor when no hand-labelled data is available.

Words from real pages are inserted into random site layouts, so the main text of each result is known.
Layouts include semantic markup, named divs, tables and opaque class names. Many contain misleading
names, inline ads, or far more comment text than article text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.llm.extraction.blocks import BLOCK_SEPARATOR, Page

# Maps each page section to its semantic HTML tags and its common class or id names.
BOILERPLATE_SECTIONS = {
    "menu": ("nav", "nav menu navbar main-menu navigation topbar breadcrumbs links"),
    "header": ("header", "header site-header masthead top head banner"),
    "footer": ("footer", "footer site-footer foot bottom legal copyright"),
    "sidebar": (
        "aside",
        "sidebar side rail widget related related-posts trending more",
    ),
    "notice": ("div dialog", "notice cookie-banner consent alert modal gdpr cookies"),
    "advert": ("div aside", "ad ads advert ad-slot sponsored promo banner"),
    "form": ("form", "newsletter search signup login subscribe"),
    "comments": ("section div", "comments comment-list discussion replies responses"),
    "comment": ("article div li", "comment comment-body reply response"),
    "tools": ("div footer", "share social tags post-meta byline"),
    "article": ("article", "article post entry story content main-content main"),
    "body": ("div section", "entry-content post-body article-text prose body text"),
    "wrapper": ("main div", "container wrapper page row layout with-sidebar content"),
    "teaser": ("article li", "teaser card post item"),
}
# State classes for the article or its wrappers, and page layout names. Both look like boilerplate but are not.
STATE_CLASSES = "has-sidebar no-ads category-social tag-cookies comments-open with-nav is-sponsored ad-free".split()
LAYOUT_NAMES = "sidebar-right content-sidebar sponsored nav-fixed social-story legal menu-pushed".split()
# Boilerplate keywords that can also be topics, and filler words used to build compound names in either sense.
TOPIC_WORDS = (
    "legal side social search share form foot alert consent copyright rail cookie advertising related discussion"
).split()
FILLER_WORDS = "status effects history impact basics theory acme large north".split()
# Sampling weight of each element type in an article.
ELEMENT_WEIGHTS = dict(p=40, short=6, h2=3, ul=2, div=2) | dict.fromkeys(
    "h3 ol dl quote blockquote pre table figure".split(), 1
)


def labelled_pages(
    pages: DataFrame, max_source_pages: int = 200, layouts_per_page: int = 6
) -> DataFrame:
    """Generate synthetic pages with ``html`` and ``main_text`` columns.

    Up to ``max_source_pages`` pages are sampled by hash, and each yields ``layouts_per_page`` rows.
    """
    sampled_df = (
        pages.select(F.xxhash64("page_id").alias("seed"), "html")
        .orderBy("seed")
        .limit(max_source_pages)
    )
    repartitioned_df = sampled_df.repartition(4).withColumn(
        "layouts", F.lit(layouts_per_page)
    )
    return repartitioned_df.mapInArrow(
        _generate_page_batches, "html string, main_text string"
    )


def _generate_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for seed, html, num_layouts in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        words = [
            word
            for block in Page(html or "").blocks
            for word in block.text.split()
            if len(word) < 30
        ]
        pages = [
            SyntheticPage(f"{seed} {index}", words or ["word"])
            for index in range(num_layouts)
        ]
        main_texts = [BLOCK_SEPARATOR.join(page.main) for page in pages]
        yield pa.record_batch(
            {"html": [page.html for page in pages], "main_text": main_texts}
        )


class SyntheticPage:
    """A random page generated from ``seed``, with its markup in ``html`` and its main text blocks in ``main``."""

    def __init__(self, seed: str, words: list[str]) -> None:
        self._draw = random.Random(seed)
        self._words = [word for word in words if word != "©"] or ["word"]
        self._style = self._draw.choice(
            ["semantic", "semantic", "named", "named", "opaque", "table"]
        )
        self.main: list[str] = []
        self.html = self._plain_page() if self._chance(0.12) else self._page()

    def _plain_page(self) -> str:
        """Simulate a hand-written page or fragment, with no content container and little or no boilerplate."""
        headline = self._content("h1", 1, 12) if self._chance(0.4) else ""
        if self._chance(0.25):
            text = re.sub("</?p>", "", self._content("p", 1, 60))
        else:
            text = "".join(
                self._paragraph() for _ in range(self._draw.choice([1, 1, 2, 5]))
            )
        copyright_notice = f"<div>&copy; {self._text(1, 6)}</div>" * self._chance(0.3)
        body = self._some(self._menu) + headline + text + copyright_notice
        if self._chance(0.25):
            top_tag = self._draw.choice(["center", "p", "div"])
            bottom_tag = self._draw.choice(["address", "center", "p"])
            links = " | ".join(
                f"<a href='/to'>{self._text(1, 2)}</a>"
                for _ in range(self._draw.randint(2, 5))
            )
            body = f"<{top_tag}>{links}</{top_tag}><hr>{headline}{text}<hr><{bottom_tag}>&copy; {self._text(1, 6)}</{bottom_tag}>"
        return f"<html><body>{body}</body></html>" if self._chance(0.6) else body

    def _page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        if has_hero := self._chance(0.1):
            top += f"<div class='{self._draw.choice(FILLER_WORDS)}'>{self._content('h1', 1, 12)}</div>"
        main_column = self._article(with_headline=not has_hero and self._chance(0.92))
        main_column += self._some(
            self._tools, self._advert, self._comments, self._form, self._sidebar
        )
        main_column += self._teasers() if self._chance(0.15) else ""
        columns = [
            self._wrapped(main_column),
            *(self._sidebar() for _ in range(self._draw.randint(0, 2))),
        ]
        self._draw.shuffle(columns)
        middle = "".join(columns)
        if self._style == "table":
            middle = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        bottom = (
            self._some(self._advert)
            + self._footer() * self._chance(0.9)
            + self._some(self._notice)
        )
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        body = f"<form>{body}</form>" if self._chance(0.04) else body
        return f"<!DOCTYPE html><html><head><title>{self._text(2, 8)}</title></head><body>{body}</body></html>"

    def _article(self, with_headline: bool) -> str:
        header = (
            self._content(self._draw.choice(["h1"] * 9 + ["h2"]), 1, 12)
            if with_headline
            else ""
        )
        if header and self._chance(0.1):
            header = re.sub(
                r"^(<h.>)(.*)(</h.>)$", r"\1<a href='/self'>\2</a>\3", header
            )
        if header and self._chance(0.2):
            tag = self._draw.choice(["header", "header", "div"])
            name = self._draw.choice(["byline", "post-meta"])
            header = (
                f"<{tag}>{header}<div class='{name}'>{self._text(2, 5)}</div></{tag}>"
            )
        has_sections = self._chance(0.25)
        count = self._draw.choice(
            [1, 1, 2, 3, 5] if has_sections else [1, 1, 2, 3, 5, 8, 12, 18]
        )
        fragments = [
            self._section() if has_sections and self._chance(0.7) else self._paragraph()
            for _ in range(count)
        ]
        if self._style != "opaque" and self._chance(0.45):
            boilerplate_builders = [
                self._advert,
                self._advert,
                self._inline_box,
                self._form,
                self._sidebar,
                self._notice,
            ]
            fragments.insert(
                self._draw.randint(0, len(fragments)),
                self._draw.choice([*boilerplate_builders, self._hidden])(),
            )
        body = (
            self._part("body", "".join(fragments))
            if self._chance(0.35)
            else "".join(fragments)
        )
        footer = self._some(self._tools, self._comments) if self._chance(0.4) else ""
        return self._part("article", header + body + footer)

    def _section(self) -> str:
        """Generate an article section, often with a topic-based id on the section or its heading."""
        heading = self._content(self._draw.choice(["h2", "h2", "h3", "h4"]), 1, 5)
        text = "".join(self._paragraph() for _ in range(self._draw.randint(1, 3)))
        topic_attr = (
            f" id='{self._compound(self._draw.choice(TOPIC_WORDS))}'"
            * self._chance(0.6)
        )
        if self._chance(0.25):
            heading_attr = topic_attr or f" id='{self._draw.choice(TOPIC_WORDS)}'"
            return heading.replace(">", f"{heading_attr}>", 1) + text
        tag = self._draw.choice(["section", "section", "div"])
        if tag == "section" and self._chance(0.25):
            return f"<section id='{self._draw.choice(TOPIC_WORDS)}'>{heading}{text}</section>"
        outer_heading, inner_heading = (
            ("", heading) if self._chance(0.7) or tag == "div" else (heading, "")
        )
        return f"{outer_heading}<{tag}{topic_attr}>{inner_heading}{text}</{tag}>"

    def _paragraph(self) -> str:
        (kind,) = self._draw.choices(
            list(ELEMENT_WEIGHTS), list(ELEMENT_WEIGHTS.values())
        )
        match kind:
            case "short":
                return self._content("p", 1, 5)
            case "h2" | "h3":
                return self._content(kind, 1, 8) + self._content("p", 6, 90)
            case "ul" | "ol":
                items = (
                    self._content("li", 1, 20) for _ in range(self._draw.randint(2, 4))
                )
                return f"<{kind}>{''.join(items)}</{kind}>"
            case "dl":
                return (
                    f"<dl>{self._content('dt', 1, 3)}{self._content('dd', 3, 30)}</dl>"
                )
            case "quote":
                quote_html = self._content("p", 6, 40) + (
                    self._content("footer", 1, 6) if self._chance(0.5) else ""
                )
                return f"<blockquote>{quote_html}</blockquote>"
            case "table":
                rows = (
                    self._content(cell, 1, 4) + self._content(cell, 1, 9)
                    for cell in ("th", "td", "td")
                )
                return "<table><tr>" + "<tr>".join(rows) + "</table>"
            case "figure":
                return f"<figure><img src=a.png>{self._content('figcaption', 2, 15)}</figure>"
        return self._content(kind, 6, 90)

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._take(
            min_words,
            max_words,
            sentence=self._chance(0.3 if tag.startswith("h") else 0.85),
        )
        self.main.append(" ".join(words))
        html_words = [escape(word) for word in words]
        index = self._draw.randrange(len(words))
        if len(words) > 3 and self._chance(0.25):
            html_words[index] = f"<a href='/more'>{html_words[index]}</a>"
        elif len(words) > 3 and self._chance(0.02):
            html_words[index] += " " + self._aside_in_line()
        elif len(words) > 3 and self._chance(0.02):
            name = self._compound(self._draw.choice(["legal", "side", "search"]))
            inline_tag = self._draw.choice("ai")
            html_words[index] = (
                f"<{inline_tag} href='/more' class='{name}'>{html_words[index]}</{inline_tag}>"
            )
        return f"<{tag}>{' '.join(html_words)}</{tag}>"

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        tag = self._draw.choice(["div", "div", "p", "h1", "h2"])
        name = self._text(1, 2)
        logo = (
            f"<{tag}><a href='/'>{name}</a></{tag}>"
            if self._chance(0.7)
            else f"<{tag}>{name}</{tag}>"
        )
        return self._part(
            "header", logo + self._some(lambda: self._remark(3, 10), self._menu)
        )

    def _footer(self) -> str:
        copyright_notice = "&copy; " * self._chance(0.7) + self._text(
            3, 25, sentence=True
        )
        line = copyright_notice if self._chance(0.5) else f"<p>{copyright_notice}</p>"
        return self._part(
            "footer",
            self._some(lambda: self._links(1, 2), lambda: self._remark(10, 50)) + line,
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            lambda: self._remark(8, 50), lambda: self._links(2, 9)
        ) or self._links(2, 9)
        return self._part("sidebar", self._title() + widgets)

    def _notice(self) -> str:
        return self._part("notice", self._remark(8, 45) + "<button>OK</button>")

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._remark(1, 25)
            + f"<a href='/buy'>{self._text(1, 4)}</a>" * self._chance(0.4),
        )

    def _aside_in_line(self, template: str = "{}") -> str:
        tag = self._draw.choice(["ins", "span", "a href='/buy'"])
        section = self._draw.choice(["advert", "tools"])
        attribute = "hidden" if self._chance(0.15) else f"class='{self._name(section)}'"
        return f"<{tag} {attribute}>{template.format(self._text(1, 20, self._chance(0.6)))}</{tag.split()[0]}>"

    def _inline_box(self) -> str:
        return self._aside_in_line(
            self._draw.choice(["{}", "<div>{}</div>", "<p>{}</p>"])
        )

    def _hidden(self) -> str:
        attribute = self._draw.choice(
            ["style='display: none'", "class='sr-only'", "hidden"]
        )
        if self._chance(0.4):
            return f"<h2 {attribute}>{self._text(1, 5)}</h2>"
        return f"<div {attribute}>{self._remark(3, 50)}</div>"

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "teaser",
                f"<h3><a href='/next'>{self._text(2, 9)}</a></h3>{self._remark(8, 40)}",
            )

        teasers = self._title() + "".join(
            build_teaser() for _ in range(self._draw.randint(2, 5))
        )
        return (
            self._part("sidebar", teasers)
            if self._chance(0.5)
            else f"<section>{teasers}</section>"
        )

    def _form(self) -> str:
        fields = f"{self._remark(4, 25)}<label>{self._text(1, 3)}</label><input name=q>"
        return self._part(
            "form", fields if self._style == "semantic" else f"<form>{fields}</form>"
        )

    def _tools(self) -> str:
        return self._part("tools", self._links(1, 2))

    def _comments(self) -> str:
        def build_comment() -> str:
            author_template = self._draw.choice(
                ["<div><a href='/u'>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""]
            )
            return self._part(
                "comment",
                author_template.format(self._text(1, 3)) + self._remark(4, 70),
            )

        count = self._draw.choice([1, 2, 3, 4, 5, 16])
        return self._part(
            "comments", self._title() + "".join(build_comment() for _ in range(count))
        )

    def _title(self) -> str:
        tag = self._draw.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._text(1, 3)}</{tag}>" * self._chance(0.65)

    def _part(self, section: str, inner_html: str) -> str:
        tag = (
            self._draw.choice(BOILERPLATE_SECTIONS[section][0].split())
            if self._style == "semantic"
            else "div"
        )
        if self._style == "opaque" or (
            self._style == "table" and section in ("article", "body")
        ):
            return f"<div class='c{self._draw.randrange(99)}'>{inner_html}</div>"
        if (
            tag == "div"
            and section in ("advert", "notice", "tools")
            and not re.search("<(p|ul)>", inner_html)
        ):
            tag = self._draw.choice(["div", "div", "p"])
        is_named = tag in ("div", "section", "li", "p") or self._chance(0.3)
        names = [self._name(section)] * is_named
        if section in ("article", "body", "wrapper") and self._chance(0.25):
            names.append(
                self._draw.choice(
                    STATE_CLASSES if section == "body" else STATE_CLASSES + LAYOUT_NAMES
                )
            )
        attribute = self._draw.choice(["class", "id"]) if len(names) == 1 else "class"
        return (
            f"<{tag} {attribute}='{' '.join(names)}'>{inner_html}</{tag}>"
            if names
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _name(self, section: str) -> str:
        name = self._draw.choice(BOILERPLATE_SECTIONS[section][1].split())
        return (
            self._compound(name)
            if name not in TOPIC_WORDS and self._chance(0.15)
            else name
        )

    def _compound(self, word: str) -> str:
        return "-".join(self._draw.sample([word, self._draw.choice(FILLER_WORDS)], 2))

    def _wrapped(self, inner_html: str) -> str:
        return self._part("wrapper", inner_html) if self._chance(0.35) else inner_html

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href='/to'>{self._text(min_words, max_words)}</a>"
            for _ in range(self._draw.randint(2, 5))
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words, sentence=self._chance(0.85))
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.45))

    def _text(self, min_words: int, max_words: int, sentence: bool = False) -> str:
        """Generate boilerplate text, prefixed so that it does not accidentally match a main text block."""
        return "_" + escape(" ".join(self._take(min_words, max_words, sentence)))

    def _take(self, min_words: int, max_words: int, sentence: bool) -> list[str]:
        *words, last_word = self._draw.choices(
            self._words, k=self._draw.randint(min_words, max_words)
        )
        return [*words, (last_word.rstrip(".!?") or "word") + "." * sentence]

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

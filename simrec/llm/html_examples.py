"""Synthetic labelled pages for training the block classifier when no other data is available.

Pages are generated from common web page components in four markup styles: semantic tags, named
``div`` elements, anonymous ``div`` elements, and no containers. The classifier uses word counts,
links and nesting, so the article repeats one placeholder word and the boilerplate repeats another.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from simrec.runtime import create_local_df

MAIN_WORD, OTHER_WORD = "story", "filler"
STYLES = ("semantic", "named", "anonymous", "flat")


def generate_example_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages with columns ``html, main_text``."""
    rows = []
    for index in range(count):
        generator = _PageGenerator(
            random.Random(f"{seed} {index}"), STYLES[index % len(STYLES)]
        )
        rows.append(
            {"html": generator.page(), "main_text": " ".join(generator.main_words)}
        )
    return create_local_df(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self.chance, self.style = rng, style
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self.clutter = rng.choice([0.1, 0.4, 0.6, 0.8])
        self.main_words: list[str] = []

    def page(self) -> str:
        top = self._some(self._notice, self._masthead, self._menu, self._advert)
        middle = self._article() + self._some(
            self._share, self._related, self._comments
        )
        columns = [
            self._maybe_box("main", "content", middle),
            self._some(self._sidebar),
        ]
        self.chance.shuffle(columns)
        bottom = self._some(
            self._form, self._advert, self._menu, self._footer, self._notice
        )
        return f"<body>{self._maybe_box('div', 'page', top + ''.join(columns) + bottom)}</body>"

    def _article(self) -> str:
        builders = [self._paragraph] * 6 + [
            self._subheading,
            self._list,
            self._table,
            self._insert,
        ]
        parts = [
            self.chance.choice(builders)()
            for _ in range(self.chance.choice([0, 2, 5, 9]))
        ]
        has_headline = self.chance.random() < 0.8
        lead = f"<p>{self._main(1, 60) if has_headline else self._main(90, 200)}</p>"
        headline = f"<h1>{self._main(1, 12)}</h1>" if has_headline else ""
        body = self._maybe_box("section", "text", lead + "".join(parts))
        return self._box("article", "post", headline + body)

    def _paragraph(self) -> str:
        text = self._main(*self.chance.choice([(1, 4), (5, 30), (30, 150)]))
        if self.chance.random() < 0.3:
            text += f' <a href="/">{self._main(1, 4)}</a> {self._main(1, 15)}'
        tag = self.chance.choice([self.paragraph_tag] * 7 + ["blockquote", "div"])
        return f"<{tag}>{text}</{tag}>"

    def _subheading(self) -> str:
        return f"<h2>{self._main(1, 8)}</h2>{self._paragraph()}"

    def _list(self) -> str:
        return f"<ul>{''.join(f'<li>{self._main(1, 14)}</li>' for _ in range(3))}</ul>"

    def _table(self) -> str:
        return f"<table><tr><td>{self._main(1, 3)}</td><td>{self._main(1, 9)}</td></tr></table>"

    def _insert(self) -> str:
        """Generate boilerplate to embed in the article."""
        builders = [self._related, self._share, self._form]
        if self.style in ("semantic", "named"):
            builders += [
                self._advert,
                self._notice,
                self._sidebar,
                self._comments,
                self._footer,
            ]
        return self.chance.choice(builders)()

    def _share(self) -> str:
        return f"<div>{self._links(' | ', 1, 2)}</div>"

    def _masthead(self) -> str:
        return self._box(
            "header", "header", f"<div>{self._link(1, 3)}</div>{self._other(2, 12)}"
        )

    def _menu(self) -> str:
        link_list = f"<ul><li>{self._links('<li>', 1, 3)}</ul>"
        return self._box(
            "nav", "menu", self.chance.choice([link_list, self._links(" | ", 1, 3)])
        )

    def _notice(self) -> str:
        return self._box(
            "dialog", "cookie", f"<p>{self._other(8, 50)} {self._link(0, 3)}</p>"
        )

    def _advert(self) -> str:
        return self._box("aside", "ad", f"{self._other(3, 30)} {self._link(0, 4)}")

    def _related(self) -> str:
        links = f"<h3>{self._other(1, 4)}</h3><ul><li>{self._links('<li>', 3, 12)}</ul>"
        return self._box("aside", "related", links)

    def _sidebar(self) -> str:
        return self._box(
            "aside", "sidebar", f"<p>{self._other(10, 70)}</p>{self._related()}"
        )

    def _comments(self) -> str:
        texts = (
            f"<div>{self._link(1, 2)}</div><p>{self._other(3, 80)}</p>"
            for _ in range(3)
        )
        comments = "".join(self._box("article", "comment", text) for text in texts)
        return self._box("", "comments", f"<h3>{self._other(1, 3)}</h3>{comments}")

    def _form(self) -> str:
        return f"<form><p>{self._other(3, 30)}</p><label>{self._other(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        return self._box(
            "footer", "footer", f"<p>{self._other(4, 40)}</p>{self._links(' ', 1, 2)}"
        )

    def _box(self, tag: str, css_class: str, content: str) -> str:
        if self.style == "flat":
            return f"<hr>{content}<hr>"
        if self.style == "semantic" and tag:
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{"" if self.style == "anonymous" else css_class}">{content}</div>'

    def _maybe_box(self, tag: str, css_class: str, content: str) -> str:
        return self.chance.choice([content, self._box(tag, css_class, content)])

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.chance.random() < self.clutter
        )

    def _links(self, sep: str, min_words: int, max_words: int) -> str:
        return sep.join(
            self._link(min_words, max_words) for _ in range(self.chance.randint(2, 5))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._other(min_words, max_words)}</a>'

    def _other(self, min_words: int, max_words: int) -> str:
        return " ".join([OTHER_WORD] * self.chance.randint(min_words, max_words))

    def _main(self, min_words: int, max_words: int) -> str:
        words = [MAIN_WORD] * self.chance.randint(min_words, max_words)
        self.main_words += words
        return " ".join(words)

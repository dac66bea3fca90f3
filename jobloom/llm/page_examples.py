"""Synthetic HTML pages labelled with their main text, used as a small training set for the starter extractor.

Each page is built from common site sections in one of three markup styles: semantic HTML5 tags, descriptive
class names, or bare ``div`` elements, where only text length and links distinguish the sections.
The words are placeholders, since no feature depends on them.
"""

from __future__ import annotations

import random

PAGE_COUNT = 480


class _PageGenerator:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._manner = ("tags", "bare", "names", "bare")[seed % 4]
        self._written, self.main_blocks = 0, []

    def _words(self, min_words: int, max_words: int) -> str:
        self._written += 1
        return " ".join(
            [f"w{self._written}"] * self._draw.randint(min_words, max_words)
        )

    def _link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(1, max_words)}</li>' for _ in range(self._draw.randint(2, 7)))}</ul>"

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._link(3, 10)}</h3><p>{self._words(8, 30)}</p>"
            for _ in range(self._draw.randint(2, 5))
        )
        return "".join(teasers)

    def _part(
        self, tag: str, class_name: str, content: str, probability: float = 1
    ) -> str:
        if self._draw.random() >= probability:
            return ""
        if self._manner == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return (
            f"<div>{content}</div>"
            if self._manner == "bare"
            else f'<div class="{class_name}">{content}</div>'
        )

    def _main(self, tag: str, min_words: int, max_words: int, linked: int = 0) -> str:
        plain_text = self._words(min_words, max_words)
        link_text = self._words(linked, linked)
        self.main_blocks.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def _passage(self) -> str:
        kind = self._draw.choices(
            ("paragraph", "linking", "line", "section", "list"), (8, 3, 2, 1, 1)
        )[0]
        if kind == "linking":
            return self._main("p", 6, 50, linked=self._draw.randint(1, 9))
        if kind == "section":
            return self._main("h2", 1, 8) + self._main("p", 15, 90)
        if kind == "list":
            return f"<ul>{''.join(self._main('li', 1, 15) for _ in range(self._draw.randint(2, 4)))}</ul>"
        return (
            self._main("p", 1, 12)
            if kind == "line"
            else self._main("p", 12, self._draw.choice((30, 60, 140)))
        )

    def _aside(
        self, tag: str, class_name: str, max_words: int, probability: float
    ) -> str:
        """Generate link-free boilerplate. Keep it short on bare pages, as only markup can identify long boilerplate."""
        title = f"<h3>{self._words(1, 4)}</h3>" * (self._draw.random() < 0.3)
        return self._part(
            tag,
            class_name,
            title + self._words(1, 10 if self._manner == "bare" else max_words),
            probability,
        )

    def _article(self) -> str:
        has_markup_hints = self._manner != "bare"
        headline = self._main("h1", 1, 14) if self._draw.random() < 0.75 else ""
        body = self._aside("div", "byline", 8, 0.3 * has_markup_hints) + self._main(
            "p", 1 if has_markup_hints else 14, 60
        )
        for _ in range(self._draw.randint(0, 9)):
            body += f"<p>{self._words(1, 2)} {self._link(6, 12)}</p>" * (
                self._draw.random() < 0.08
            )
            body += f"<p>{self._link(1, 12)}</p>" * (
                self._draw.random() < 0.12 * has_markup_hints
            )
            body += (
                self._aside("aside", "advert", 50, 0.1 * has_markup_hints)
                + self._passage()
            )
        share_links = self._draw.choice(
            (self._links(2), self._links(6), f"{self._link()} | {self._link()}")
        )
        body += self._part("div", "share", share_links, 0.6)
        body += "".join(self._aside("div", "comment", 150, 0.3) for _ in range(3))
        if self._draw.random() < 0.2:
            return headline + self._part("article", "post", body)
        return self._part("article", "post", headline + body)

    def page(self) -> str:
        site_title = (
            f"<p>{self._link()}</p>"
            if self._manner == "bare"
            else f"<h1>{self._words(1, 4)}</h1>"
        )
        top_sections = (
            self._aside("div", "cookie-notice", 60, 0.4),
            self._part(
                "header", "masthead", f"{site_title}<p>{self._words(2, 8)}</p>", 0.6
            ),
            self._part("nav", "menu", self._links(3), 0.9),
            self._aside("div", "advert", 30, 0.5),
            self._aside("div", "box", 25, 0.4),
        )
        bottom_sections = (
            *(
                self._aside("div", class_name, 60, 0.3)
                for class_name in ("comment", "box", "comment", "box")
            ),
            self._part(
                "aside",
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3>{self._links(10)}",
                0.6,
            ),
            self._part("aside", "related", self._teasers(), 0.25),
            self._aside("form", "signup", 20, 0.3),
            self._part(
                "footer", "footer", f"{self._links(2)}<p>{self._words(2, 10)}</p>", 0.9
            ),
        )
        return (
            "".join(top_sections)
            + self._article()
            + "".join(bottom_sections) * (self._draw.random() < 0.8)
        )


def generate_labelled_pages(seeds: range = range(PAGE_COUNT)) -> list[dict[str, str]]:
    """Deterministically generate the ``html`` and ``main_text`` of one page per seed."""
    return [
        {"html": gen.page(), "main_text": "\n\n".join(gen.main_blocks)}
        for gen in map(_PageGenerator, seeds)
    ]

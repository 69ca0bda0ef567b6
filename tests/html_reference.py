"""A brute-force reading of job pages with Python's own HTML parser, to test the regex plans."""

from __future__ import annotations

from html.parser import HTMLParser


class _Collector(HTMLParser):
    """The text and the place of every element of one name and class, in the order in which they open."""

    def __init__(self, tag: str, token: str | None):
        super().__init__(convert_charrefs=True)
        self.tag, self.token = tag, token
        self.found: list[dict] = []
        self.open: list[dict] = []
        self.depth = 0

    def place(self) -> int:
        line, column = self.getpos()
        return sum(len(x) + 1 for x in self.source.split("\n")[: line - 1]) + column

    def handle_starttag(self, tag, attrs):
        if tag != self.tag:
            return
        self.depth += 1
        if self.token is None or self.token in (dict(attrs).get("class") or "").split():
            element = {"depth": self.depth, "text": "", "from": self.place() + len(self.get_starttag_text()), "to": None}
            self.found.append(element)
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag != self.tag:
            return
        if self.open and self.open[-1]["depth"] == self.depth:
            self.open.pop()["to"] = self.place()
        self.depth = max(self.depth - 1, 0)

    def handle_data(self, data):
        if self.cdata_elem is None:
            for element in self.open:
                element["text"] += data


def elements(html: str, tag: str, token: str | None) -> list[tuple[str, str]]:
    """(text, inner HTML) of every closed element."""
    c = _Collector(tag, token)
    c.source = html
    c.feed(html)
    c.close()
    return [(e["text"].strip(), html[e["from"] : e["to"]]) for e in c.found if e["to"] is not None]


def texts(html: str, tag: str, token: str) -> list[str]:
    return [text for text, _ in elements(html, tag, token)]


def postings(html: str) -> list[tuple[str, str]]:
    """(title, company) of every job card."""
    companies = [next((text for text, _ in elements(inner, "a", None)), "") for _, inner in elements(html, "h4", "base-search-card__subtitle")]
    return list(zip(texts(html, "h3", "base-search-card__title"), companies))


def count_text(html: str) -> str:
    found = texts(html, "span", "results-context-header__job-count")
    return found[0] if found else "0"


def count_number(text: str | None) -> int | None:
    if text is None:
        return None
    digits = text.replace("+", "").replace(",", "")
    return int(digits) if digits.isascii() and digits.isdigit() else None


def distinct_titles(html: str) -> int:
    titles = texts(html, "h3", "base-search-card__title")
    n = min(len(titles), len(texts(html, "h4", "base-search-card__subtitle")))
    return len(set(titles[:n]))

"""Extract the main text of web pages with a tree-structured graphical model."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.page_tree import BREAK, Block, Page, parse

ship_by_value(__name__)

TRAINING_PAGES = 400
# Size, links and full stops depend on each other, so each counts for a part only.
SHAPE = 0.3

# Names that page templates give to their sections, by whether the section is main text.
CONTENT_NAMES = "article content post entry story text body main blog news".split()
OTHER_SECTIONS = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs links toc pagination", "header": "header masthead top banner logo branding site",
    "footer": "footer bottom copyright legal colophon", "aside": "sidebar aside related widget trending recommended popular more",
    "div": "ad ads advert advertisement sponsor sponsored promo cookie consent notice alert gdpr popup modal overlay newsletter subscribe share social author tags meta",
    "section": "comments comment replies reply discussion respond disqus", "form": "form search login signup contact",
}


def training_page(seed: int) -> str:
    """A made-up page whose elements say in ``data-content`` whether they are main text."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 9))) for _ in range(60)]

    def text(n: int) -> str:
        return " ".join(r.choice(words) + ("." if r.random() < 0.1 else "") for _ in range(n)).capitalize() + "."

    def element(tag: str, inner: str, content: int, names: str = "") -> str:
        return f'<{tag} data-content="{content}"{names and f" class={chr(34)}{names}{chr(34)}"}>{inner}</{tag}>'

    def other(tag: str) -> str:
        names = "" if r.random() < 0.25 and tag not in ("div", "section") else r.choice(OTHER_SECTIONS[tag].split())
        if tag == "nav" or tag in ("aside", "footer", "div") and r.random() < 0.4:
            items = "".join(element("li", f"<a href=x>{text(r.randint(1, 4))[:-1]}</a>", 0) for _ in range(r.randint(2, 9)))
            inner = element("ul", items, 0)
        else:
            inner = "".join(element(r.choice(["p", "p", "p", "div", "h2", "h3"]), text(r.randint(2, 45 if tag == "section" else 20)), 0) for _ in range(r.randint(1, 5)))
        plain = tag if r.random() < 0.5 else "div"
        return element(plain, inner if r.random() < 0.7 else text(r.randint(2, 15)), 0, names or ("" if plain == tag else OTHER_SECTIONS[tag].split()[0]))

    kinds = ["h1", "h2", "p", "p", "p", "p", "p", "p", "blockquote", "list", "table", "div"]
    parts = [element("h1", text(r.randint(2, 10)), 1)] if r.random() < 0.8 else []
    for kind in r.choices(kinds[1:], k=r.randint(1, 14)):
        if kind == "list":
            parts.append(element("ul", "".join(element("li", text(r.randint(2, 20)), 1) for _ in range(3)), 1))
        elif kind == "table":
            parts.append(element("table", element("tr", "".join(element("td", text(r.randint(1, 5)), 1) for _ in range(3)), 1), 1))
        else:
            parts.append(element(kind, text(r.randint(2, 8) if kind == "h2" else r.randint(1, 90)), 1))
    for _ in range(r.choice([0, 0, 1, 2])):
        parts.insert(r.randint(0, len(parts)), other(r.choice(["div", "section", "aside", "form"])))
    tag = r.choice(["article", "article", "main", "div", "section"])
    main = element(tag, "".join(parts), 1, r.choice(CONTENT_NAMES) if tag in ("div", "section") or r.random() < 0.4 else "")
    before = [other(t) for t in r.choices(["nav", "header", "div", "aside"], k=r.randint(1, 4))]
    after = [other(t) for t in r.choices(["footer", "aside", "section", "div", "form"], k=r.randint(1, 4))]
    inner = "".join([*before, main, *after])
    return element("body", element("div", inner, 0, r.choice(["", "wrapper", "container", "page"])) if r.random() < 0.4 else inner, 0)


def clues(block: Block) -> list[str]:
    """What is seen of a block: tag, names, how much text it holds and how much of that is links."""
    size = min(6, int(math.log2(block.length + 1) / 1.5))
    seen = [f"tag {block.tag}", *{f"name {n}" for n in block.names}, f"size {size}"]
    if block.length:
        seen += [f"links {round(3 * block.linked / block.length)}", f"stops {min(3, block.stops)}"]
    return seen


class TreeModel:
    """Content or not for each block: parent-child potentials and the evidence of each block's clues."""

    def __init__(self, pages: list[Page]):
        steps, seen, totals = Counter(), Counter(), Counter()
        for page in pages:
            for block in page.blocks[1:]:
                label, above = bool(block.content), bool(page.blocks[block.parent].content)
                steps[above, label] += 1
                totals[label] += 1
                seen.update((clue, label) for clue in clues(block))
        self.step = [[(steps[a, b] + 1) / (steps[a, False] + steps[a, True] + 2) for b in (False, True)] for a in (False, True)]
        names = {clue for clue, _ in seen}
        self.odds = {
            c: (1.0 if c.startswith(("tag", "name")) else SHAPE) * math.log((seen[c, True] + 0.5) / (totals[True] + 1) * (totals[False] + 1) / (seen[c, False] + 0.5))
            for c in names}

    def marginals(self, page: Page) -> list[float]:
        """Probability of each block to be main text, by sum-product messages up the tree and down again."""
        (aa, ab), (ba, bb) = self.step
        blocks, n = page.blocks, len(page.blocks)
        up = [0.0] * n  # log odds of a block from its own clues and everything below it
        sent = [0.0] * n  # message to the parent, as log odds
        for i in range(n - 1, 0, -1):
            up[i] += sum(self.odds.get(c, 0.0) for c in clues(blocks[i]))
            odds = math.exp(max(-30.0, min(30.0, up[i])))
            sent[i] = math.log((ba + bb * odds) / (aa + ab * odds))
            up[blocks[i].parent] += sent[i]
        full = up[:]
        full[0] = -30.0  # the page itself is no main text
        for i in range(1, n):
            above = math.exp(max(-30.0, min(30.0, full[blocks[i].parent] - sent[i])))
            full[i] = up[i] + math.log((ab + bb * above) / (aa + ba * above))
        return [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in full]

    def main_text(self, html: str | None) -> str:
        """Main text of a page: blocks joined by an empty line, white space within a block as one space."""
        page = parse(html or "")
        keep = [p >= 0.5 for p in self.marginals(page)]
        out = []
        for block, pieces in itertools.groupby(page.pieces, key=lambda piece: piece[0]):
            if keep[block]:
                out += [" ".join(part.split()) for part in "".join(text for _, text in pieces).split(BREAK)]
        return "\n\n".join(filter(None, out))


def train(pages: int = TRAINING_PAGES) -> TreeModel:
    """The model learned from ``pages`` labelled pages."""
    return TreeModel([parse(training_page(seed)) for seed in range(pages)])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page row: ``page_id, url, text``.

    The whole page is read.  A null or empty page, or one without main text,
    gives an empty text.  Repeated rows are treated alike, columns other than
    ``page_id, url, html`` are not read, and an empty table gives no rows.
    """
    model = train()

    def read(batches):
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"].astype("Int64"), "url": b["url"], "text": [model.main_text(h) for h in b["html"]]})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string")

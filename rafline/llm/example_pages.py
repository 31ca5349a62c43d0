"""Labelled pages from which the main-text model learns.

Each page is put together from the parts below: a frame for the article, parts of the article, and
what sites put around and into it. ``data-main`` marks whether a part belongs to the
main text (1) or not (0); the mark holds for everything inside, up to the next mark. All
texts are filler: the model sees their lengths and links, not their words.
"""

from __future__ import annotations

import random

FRAMES = (
    "<article data-main=1>{}</article>",
    "<main data-main=1>{}</main>",
    "<main><article data-main=1>{}</article></main>",
    "<div class='post-content' data-main=1>{}</div>",
    "<div id=content><div class=entry data-main=1>{}</div></div>",
    "<div id=wrapper><div class=row><div class='col story' data-main=1>{}</div></div></div>",
    "<section class=article-body data-main=1>{}</section>",
    "<div class=container><div data-main=1>{}</div></div>",
    "<div class='football-report' data-main=1>{}</div>",
    "<section id=headline-4 data-main=1>{}</section>",
    "<table><tr><td data-main=1>{}</td></tr></table>",
)
PARTS = (
    "<p>{long}</p>",
    "<p>{long}</p><p>{long}</p>",
    "<p>{short}</p>",
    "<p>{long} <a href=#>{short}</a> {long}</p>",
    "<h2>{short}</h2><p>{long}</p>",
    "<div><p>{long}</p></div>",
    "<ul><li>{short}</li><li>{long}</li><li><a href=#>{short}</a> {long}</li></ul>",
    "<blockquote><p>{long}</p></blockquote>",
    "<pre>{long}</pre>",
    "<figure><figcaption>{short}</figcaption></figure>",
    "<table><tr><th>{short}</th><td>{short}</td></tr></table>",
    "<section><h3>{short}</h3><p>{long}</p></section>",
)
TITLES = ("<h1>{short}</h1>", "<header><h1>{short}</h1></header>", "<h1>{short}</h1><h2>{short}</h2>", "")
LINKS = "<ul><li><a href=#>{word}</a></li><li><a href=#>{word}</a></li><li><a href=#>{word}</a></li></ul>"
AROUND = (
    f"<nav data-main=0>{LINKS}</nav>",
    f"<header data-main=0><a href=#>{{word}}</a>{LINKS}</header>",
    "<header data-main=0><p>{short}</p></header>",
    f"<div class='top menu' data-main=0>{LINKS}</div>",
    "<div class=ad data-main=0>{short}</div>",
    "<div class='banner sponsored' data-main=0><p>{long}</p></div>",
    "<div class=cookie-notice data-main=0><p>{long}</p><button>{word}</button></div>",
    "<div role=alert class=notice data-main=0>{short}</div>",
    "<form class=search data-main=0><label>{word}</label><input></form>",
    "<form data-main=0><p>{short}</p><select><option>{word}</option></select><button>{word}</button></form>",
    f"<aside data-main=0><h3>{{word}}</h3>{LINKS}<p>{{short}}</p></aside>",
    "<aside data-main=0><p>{long}</p></aside>",
    f"<div id=sidebar data-main=0><h3>{{word}}</h3><p>{{long}}</p>{LINKS}</div>",
    f"<div class='related links' data-main=0><h2>{{short}}</h2>{LINKS}</div>",
    "<div class=newsletter-signup data-main=0><p>{short}</p></div>",
    "<div class='share social' data-main=0><a href=#>{word}</a> <a href=#>{word}</a></div>",
    "<section class=comments data-main=0><h2>{word}</h2><div class=comment><p>{long}</p></div><div class=comment><p>{long}</p></div></section>",
    "<div id=comments data-main=0><ol><li><p>{long}</p></li><li><p>{short}</p></li></ol></div>",
    "<footer data-main=0>{short}</footer>",
    f"<footer data-main=0><p>{{long}}</p>{LINKS}</footer>",
    "<div class=footer data-main=0><p>{short}</p></div>",
)


def example_pages(n: int = 200, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    words = lambda low, high: " ".join(["filler"] * rng.randint(low, high))
    pages = []
    for i in range(n):
        parts = [rng.choice(PARTS) for _ in range(rng.randint(1, 7))]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, len(parts)), rng.choice(AROUND[4:]))
        frame = FRAMES[i % len(FRAMES)].format(rng.choice(TITLES) + "".join(parts))
        before, after = ("".join(rng.sample(AROUND, rng.randint(0, 4))) for _ in range(2))
        page = f"<html><body data-main=0>{before}{frame}{after}</body></html>"
        for slot, low, high in (("{word}", 1, 2), ("{short}", 3, 12), ("{long}", 12, 90)):
            while slot in page:
                page = page.replace(slot, words(low, high) + ("." if slot != "{word}" else ""), 1)
        pages.append(page)
    return pages

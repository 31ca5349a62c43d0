import itertools
import math
import os
import random
from collections import Counter

from rafline.llm import html_text
from rafline.llm.example_pages import example_pages


def test_marginals_equal_enumeration():
    rng = random.Random(1)
    parents, kinds = [0, 0, 0, 1, 1, 4], [0, 0, 4, 4, 0, 4]
    own, pairs = [rng.gauss(0, 1) for _ in parents], [rng.gauss(0, 1) for _ in range(8)]
    total, chance = 0.0, [0.0] * 6
    for labels in itertools.product((0, 1), repeat=6):
        weight = math.exp(sum(o * y for o, y in zip(own, labels)) + sum(pairs[kinds[v] + 2 * labels[parents[v]] + labels[v]] for v in range(1, 6)))
        total += weight
        chance = [c + weight * y for c, y in zip(chance, labels)]
    got, _ = html_text.marginals(parents, kinds, own, pairs)
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(got, chance))


def test_unseen_example_pages_are_labelled_well():
    model = html_text.fit()
    right = total = 0
    for html in example_pages(100, seed=77):
        page = html_text.Page(html)
        expected = Counter(text for node, text in page.blocks if page.nodes[node].mark)
        found = Counter(html_text.main_text(html, model).split("\n"))
        right += (expected & found).total()
        total += (expected | found).total()
    assert right > 0.9 * total


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav><!-- note --><div class="ad">Buy this now.</div>
<article><h1>Title &amp;amp; more</h1><p><b>First &lt;line&gt;
 of&nbsp;text.<br><p>Second caf&eacute; line.<p>Third</p> tail</article>
<section class="comments"><p>I do not agree with this at all, and here is why.</p></section><footer>&copy; site</footer>"""


def test_odd_pages(spark):
    rows = [(1, "u", PAGE, 5), (2, None, None, 5), (None, "", "", 5), (4, "u", "<nav><a>x</a></nav>", 5), (5, "u", "<" * 2000, 5)]
    rows += [(6, "u", PAGE.replace("</head>", ""), 5), (7, "u", PAGE.replace("</head><body>", ""), 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = {r["page_id"]: r for r in html_text.extract_main_text(pages).collect()}
    assert got[1]["text"] == "Title &amp; more\nFirst <line> of text.\nSecond café line.\nThird\ntail"
    assert got[6]["text"] == got[7]["text"] == got[1]["text"]
    assert got[1]["n_chars"] == len(got[1]["text"])
    assert (got[2]["text"], got[None]["text"], got[4]["text"]) == ("", "", "")
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_articles_of_stored_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    for row in html_text.extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = row["html"].split("<article>")[1].split("</article>")[0]
        assert row["text"].count("\n") + 1 >= article.count("<p>") - article.count("<p><b>") and "track(" not in row["text"]


def test_misleading_names_formulas_and_missing_end_tags():
    model = html_text.fit()
    story = "<p>The home side won three to one after a slow start in the rain.</p><p>Both teams meet again in spring, said the coach after the match.</p>" * 2
    want = "The home side won three to one after a slow start in the rain.\nBoth teams meet again in spring, said the coach after the match."
    want += "\n" + want
    page = '<html><body><nav><a href="/">Home</a></nav>{}<div class="footer">Site map</div></body></html>'
    for name in ("football-report", "headline-story", "sidewalk", "national", "commentary"):
        assert html_text.main_text(page.format(f'<div class="{name}">{story}</div>'), model) == want
    titled = html_text.main_text(page.format(f'<article><h1 class="headline">Three to one</h1>{story}</article>'), model)
    assert titled == "Three to one\n" + want
    for odd in ("<video src=a>", "<svg><g><path></g>", "<object><p>No player</p>"):
        assert html_text.main_text(page.format(f"<article><div>{odd}</div>{story}</article>"), model) == want
    formula = "<p>Mass: <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds for every body at rest, as is well known.</p>"
    assert "Mass: E=mc2 holds" in html_text.main_text(page.format(f"<article>{formula}{story}</article>"), model)


def test_unclosed_elements_take_linear_time():
    html = "<article>" + "<x-y>a " * 100_000 + "</z>" * 100_000
    assert len(html_text.Page(html).nodes) == 100_002

"""Operators on pages, vectors and tool calls, with odd rows.  All content is made up."""

import math
import random

from pyspark.sql import functions as F

from tickvault.llm.neighbours import top_products
from tickvault.llm.pages import extract_main_text
from tickvault.llm.tool_calls import link_tool_calls
from tickvault.llm.urls import judge_urls

PAGES = "page_id long, url string, html string, text string"


def test_urls_follow_rules_and_terms(table):
    rules = (("allow", "org/"), ("block", "a.org/en/"), ("block", "com/de/"))
    urls = {
        1: ("https://X.A.org/en/1?q", "x.a.org", "/en/1", "a.org/en/", "block"),
        2: ("http://a.org/de#en", "a.org", "/de", "org/", "allow"),
        3: ("http://borg/en/", "borg", "/en/", None, "allow"),
        4: ("http://a.com?x=/de/", "a.com", "", None, "allow"),
        5: ("http://cheap-pills.com/", "cheap-pills.com", "/", None, "block"),
        6: ("http://cheap.com/cheap", "cheap.com", "/cheap", None, "allow"),
        7: ("http://casinos.com/", "casinos.com", "/", None, "allow"),
        8: ("http://my.casino/", "my.casino", "/", None, "block"),
        9: (None, "", "", None, "allow"),
        10: ("no address", "", "", None, "allow"),
    }
    rows = judge_urls(table([(i, u[0], None, None) for i, u in urls.items()], PAGES), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: u[1:] for i, u in urls.items()}


def test_products_match_brute_force(table):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], 0) for i in range(900)]
    rows += [(1000 + i, rows[20][1], 0) for i in range(30)]
    rows += [(2000, None, 0), (2010, [None] * 8, 0), (2020, [math.nan] * 8, 0), (2030, [math.inf] * 8, 0), (2040, [0.0] * 8, 0)]
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i < 2000 or i == 2040}
    want = []
    for q in (i for i in kept if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v, strict=True)), i) for i, v in kept.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    schema = "vec_id long, embedding array<double>, rank int"
    assert sorted(map(tuple, top_products(table(rows, schema), F.col("vec_id") % 10 == 0).collect())) == sorted(want)
    few = top_products(table(rows[:3], schema), F.col("vec_id") >= 0).collect()
    assert len(few) == 6
    repeated = top_products(table([rows[0], *rows[:3]], schema), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in repeated) in ([(1, 1), (2, 2)], [(1, 2), (2, 1)])
    assert top_products(table([], schema), F.col("vec_id") >= 0).count() == 0


def test_articles_come_without_their_surroundings(table):
    def page(i):
        return (
            f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><p>Menu</p></nav><div class='ad'>Buy</div>"
            f"<article><h1>Head {i}</h1><p>One &amp; <b>two</b>\n three {i}<br>four<p>Same on all pages</p><script>var a = '<p>no</p>';</script>"
            f"<form>Search</form><section id=comments><p>Nice</p></section></article><footer>End</footer></body></html>"
        )

    rows = [(i, f"http://a.org/{i}", page(i), None) for i in range(12)]
    rows += [(20, None, None, None), (21, "http://b.org", "", None), (22, "http://b.org", "<p>Only <i>one</i> text", None), (23, "x", "a < b", None)]
    rows += [(24, "http://c.org", "<div><p>Long main text of the page</p><p>More</p></div><div class=sidebar>Side</div>", None)]
    got = {r.page_id: r.text for r in extract_main_text(table(rows, PAGES)).collect()}
    assert got[3] == "Head 3\nOne & two three 3 four"
    assert [got[i] for i in range(20, 25)] == ["", "", "Only one text", "a < b", "Long main text of the page\nMore"]


def test_names_of_elements_hide_no_part_of_an_article(table):
    pages = {
        '<body class="header-fixed"><p>One</p></body>': "One",
        '<html class="search"><body class="sidebar-right menu"><main id="comments"><p>One</p></main></body></html>': "One",
        '<article class="widget"><h2 id="related-work">Head</h2><h3 id="notice">Part</h3><section id="social-history"><p>One</p></section></article>': "Head\nPart\nOne",
        '<article><p>One</p><div class="wide sidebar">Side</div><div role="navigation">Menu</div></article>': "One",
    }
    rows = [(i, f"http://{i}.org", page, None) for i, page in enumerate(pages)]
    assert [r.text for r in extract_main_text(table(rows, PAGES)).orderBy("page_id").collect()] == list(pages.values())


def test_markup_of_any_kind_hides_no_text(table):
    long = "The text of this page stands beside a short teaser for another one."
    pages = {
        '<article><p>One<svg class="i"/> two</p><svg><path d="M0"/></svg><p>Three</p></article>': "One two\nThree",
        f"<div><p>{long}</p><p>Its end.</p></div><article><p>Teaser</p></article>": f"{long}\nIts end.\nTeaser",
        "<article><p>As <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn></math> shows</p></article>": "As x=2 shows",
        """<article><p class="a"">One</p><p title='b > c' id=d'>Two</p></article>""": "One\nTwo",
    }
    rows = [(i, f"http://{i}.org", page, None) for i, page in enumerate(pages)]
    assert [r.text for r in extract_main_text(table(rows, PAGES)).orderBy("page_id").collect()] == list(pages.values())


def test_standing_paragraphs_between_own_text_stay_however_many_pages_a_host_has(table):
    def page(i, around):
        return f"<ul><li>Home</li></ul><{around}><h1>Head {i}</h1><p>We write about this every week.</p><p>Text {i}</p></{around}><ul><li>About us</li></ul>"

    for around in ("article", "div"):
        rows = [(i, f"http://{n}.org/{i}", page(i, around), None) for n in (9, 12) for i in range(n)]
        for r in extract_main_text(table(rows, PAGES)).where("url like 'http://12%' or page_id < 9").collect():
            text = f"Head {r.page_id}\nWe write about this every week.\nText {r.page_id}"
            assert r.text == (text if around == "article" or "/12." in r.url else f"Home\n{text}\nAbout us")


def test_all_sections_of_a_page_without_an_article_element_are_kept(table):
    page = "<h1>Head</h1><div><section id='a'><p>One</p></section><nav>Menu</nav><section id='b'><p>Two is longer</p></section></div><p>End</p>"
    assert [r.text for r in extract_main_text(table([(1, "http://a.org", page, None)], PAGES)).collect()] == ["Head\nOne\nTwo is longer\nEnd"]


def test_templates_of_several_layouts_are_nested(table):
    chance = "<p>By chance</p>"

    def page(i):
        join = "<div class='k1'>Join us</div>" if i % 2 else ""
        more = "".join(f"<p>Part {i} {j}</p><div class='k2'>Read on</div>" for j in range(i % 3 + 1))
        quote = "<p>Money</p>" if i < 5 else ""
        return f"<body class='post-{i}'><p>World</p><p>Money</p><p>Sport</p>{join}<div><p>Story {i}</p>{more}</div>{quote}{chance * (i % 3 == 0)}</body>"

    rows = [(i, f"http://a.org/{i}", page(i), None) for i in range(30)]
    rows += [(40, "http://a.org/x", None, None), (41, "http://a.org/y", "", None), (42, "http://a.org/z", "<h1>Not found</h1>", None)]
    got = {r.page_id: r.text for r in extract_main_text(table(rows, PAGES)).collect()}
    for i in range(30):
        parts = [f"Part {i} {j}" for j in range(i % 3 + 1)]
        assert got[i].split("\n") == [f"Story {i}", *parts, *["Money"] * (i < 5), *["By chance"] * (i % 3 == 0)]
    assert [got[i] for i in (40, 41, 42)] == ["", "", "Not found"]


def test_edited_copies_of_an_article_are_no_template(table):
    prose = [f"<p>{n} {'long sentence of the article ' * 5}</p>" for n in ("First", "Second", "Third")]
    rows = [(i, f"http://a.org/{i}", f"<div>{''.join(prose)}<p>Copy {i}</p></div>", None) for i in range(15)]
    assert all(len(r.text.split("\n")) == 4 for r in extract_main_text(table(rows, PAGES)).collect())


def test_tool_calls_are_linked_checked_and_ordered(table):
    tools = table([("find", "q", "string", True), ("find", "n", "integer", False), ("now", None, None, False)], "name string, parameter string, type string, required boolean")
    calls = table(
        [
            (1, 1, "a", "find", '{"q":"x","n":2}', "b"),
            (1, 2, "b", "now", "{}", None),
            (1, 3, "c", "find", '{"n":"two","z":[1]}', "a"),
            (1, 4, "d", "lost", "{}", "gone"),
            (1, 5, "e", "find", "{q}", None),
            (1, 6, "f", "now", "{}", "g"),
            (1, 7, "g", "now", "{}", "f"),
            (1, 8, None, "now", "{}", None),
            (1, 9, "h", "now", "{}", None),
            (1, 2, "b", "now", "{}", None),
        ],
        "conv_id long, turn long, call_id string, name string, arguments string, after string",
    )
    results = [(1, "a", "é"), (1, "b", None), (1, "c", "1"), (1, None, "2"), (1, "b", None)]
    results = table(results, "conv_id long, call_id string, content string")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    status = {k: r.status for k, r in rows.items()}
    assert status == {"a": "ok", "b": "ok", "c": "bad_arguments", "d": "unknown_tool", "e": "bad_json", "f": "cycle", "g": "cycle", "h": "no_result"}
    assert [rows[k].depth for k in "bacd"] == [0, 1, 2, 0]
    assert rows["c"].problems == ["n: not integer", "q: missing", "z: unknown"]
    assert rows["a"].message == '{"arguments":{"n":2,"q":"x"},"call_id":"a","name":"find","result":"é"}'


def test_long_chains_of_calls(table):
    calls = table([(1, i, str(i), "t", "{}", str(i - 1)) for i in range(40)], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    none = table([], "conv_id long, call_id string, content string")
    rows = link_tool_calls(calls, none, table([], "name string, parameter string, type string, required boolean")).collect()
    assert sorted((r.turn, r.depth) for r in rows) == [(i, i) for i in range(40)]


def test_ids_belong_to_their_conversation(table):
    calls = [(1, 0, "call_0", "t", "{}", None), (1, 1, "call_1", "t", "{}", "call_0"), (2, 0, "call_0", "t", "{}", "call_1"), (None, 0, "call_0", "t", "{}", None)]
    calls = table(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = table([(1, "call_0", "one"), (2, "call_0", "two"), (2, "call_9", "lost")], "conv_id long, call_id string, content string")
    tools = table([("t", None, None, None)], "name string, parameter string, type string, required boolean")
    rows = link_tool_calls(calls, results, tools).collect()
    found = {(r.conv_id, r.call_id): (r.status, r.depth) for r in rows}
    assert len(rows) == 5 and found == {
        (1, "call_0"): ("ok", 0), (1, "call_1"): ("no_result", 1), (2, "call_0"): ("ok", 0), (2, "call_9"): ("no_call", None), (None, "call_0"): ("no_result", 0)
    }
    assert '"result":"two"' in next(r.message for r in rows if (r.conv_id, r.call_id) == (2, "call_0"))

"""Vector searches against brute force; page text and tool calls by example."""

import json
import time

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import collision_search, exact_search, page_text, tool_calls


def test_vector_searches(spark, data_root):
    data_dir = str(data_root / "odd")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    rows = [(r.vec_id, r.embedding) for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    width = max(len(v) for _, v in rows)
    ids, vectors = np.array([i for i, _ in rows]), np.array([[*v, *[0.0] * (width - len(v))] for _, v in rows])
    steps, expected, near = np.floor(64 * vectors), [], set()
    for i in np.flatnonzero(ids % 20 == 0):
        for scores, exact in ((steps @ steps[i], True), (vectors @ vectors[i], False)):
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:20]
            if exact:
                expected += [(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)]
            else:
                near |= {(ids[i], ids[j]) for j in best}
    assert sorted(map(tuple, exact_search.exact_neighbours(spark, data_dir).collect())) == sorted(expected)
    found = collision_search.approximate_neighbours(spark, data_dir).collect()
    assert len(found) == len(near)
    assert len({(r.query_id, r.vec_id) for r in found} & near) >= 0.9 * len(near)


def test_search_among_equal_vectors():
    for copies in (3, 50):
        vectors = np.array([[1.0, 0.0]] * copies + [[0.0, 1.0]])
        ids = np.arange(copies + 1)
        query, row, score = collision_search.search_windows(ids, vectors, ids, vectors, 2)
        assert sorted(zip(query, row, score)) == sorted(
            [(q, r, 1.0) for q in range(copies) for r in [r for r in range(3) if r != q][:2]] + [(copies, 0, 0.0), (copies, 1, 0.0)]
        )


def test_main_text():
    # A page made up for this test.
    html = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">Cookies</div><article><header><h1>A &amp; B</h1></header><p><b>One<br><p>t<i>w</i>o &lt;3
      <aside>Aside</aside><form>Form</form><div class="comments"><p>Reader</p></div><p>end</article><footer>Foot</footer>"""
    assert page_text.main_text(html, set()) == "A & B One two <3 end"
    assert page_text.main_text(None, set()) == page_text.main_text("", set()) == ""


def test_names_never_remove_the_article():
    # Layouts made up for this test.
    for html in (
        '<div class="layout has-sidebar"><article>Story<p>two</p></article><div class="sidebar">Side</div></div>',
        '<div id="page" class="no-comments"><main>Story two</main></div><footer>Foot</footer>',
        "<form><nav>Menu</nav><main>Story two</main></form>",
        '<article><div class="entry-header"><h1>Story</h1></div>two<div class="social">Share</div></article>',
        '<div class="site-header">Name</div><main>Story two</main><div class="comments"><article>No</article><article>Nay</article></div>',
        '<main><article>Story two</article><div class="comments"><article>A much longer comment than the story</article></div></main>',
        '<div class="widget">Story of two and more</div><div class="menu">Menu</div>',
    ):
        assert page_text.main_text(f"<html><body>{html}</body></html>", set()) in ("Story two", "Story of two and more"), html


def test_deep_and_broken_pages_are_read_in_proportion():
    started = time.process_time()
    for tag in ("<div>", "<section>a ", "<p><b>", "<li>x", "</p><div>"):
        assert page_text.read_page(tag * 100_000)[0].elements
    assert time.process_time() - started < 60


def test_pages_of_a_large_site_are_parted(spark, monkeypatch):
    monkeypatch.setattr(page_text, "SITE_PAGES", 7)
    page = "<body><div class='top'>Same on all pages</div><div class='text'>Story {}</div></body>"
    assert texts(spark, [(i, f"http://a.b/{i}", page.format(i)) for i in range(40)]) == {i: f"Story {i}" for i in range(40)}


def test_repeated_branches_are_removed(spark):
    page = "<body><div class='top'>Same on all pages</div><div class='text'>Story {}</div></body>"
    pages = [(i, "http://a.b/c", page.format(i)) for i in range(30)] + [(30, None, None)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(30)} | {30: ""}


def texts(spark, pages):
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}


def test_repeated_branches_inside_articles_are_removed(spark):
    # Pages made up for this test: two blocks without a telling class, on hosts of 9 and of 10 pages.
    page = "<body><article><h1>Title {0}</h1><p>Story {0}</p><p>Write to us</p><div>Made <i>here</i></div></article></body>"
    pages = [(i, "http://a.b/c" if i < 9 else "http://d.e/f", page.format(i)) for i in range(19)]
    assert texts(spark, pages) == {i: f"Title {i} Story {i}" for i in range(19)}


def test_copies_count_once(spark):
    # Pages made up for this test.
    page = "<html><body><div>Menu</div><div class='text'>Story {}</div></body></html>"
    pages = [(i, "http://a.b/c", page.format(max(i, 14))) for i in range(20)]
    assert texts(spark, pages) == {i: f"Story {max(i, 14)}" for i in range(20)}


def test_layouts_count_as_contents_do(spark):
    # Pages made up for this test: three texts, in one layout on the first host and in many on the second.
    page = "<body><div class='x'><p>Part {}</p>{}</div><div class='text'>Story {}</div></body>"
    pages = [(host, page.format(i % 3, "<p></p>" * (i if host == "b" else 0), i)) for host in "ab" for i in range(20)]
    tree = page_text.style_tree(spark.createDataFrame(pages, "host string, html string"))
    found = {r.host: r.importance for r in tree.where("node = '/body/div.x'").collect()}
    assert found["a"] < page_text.LEAST_IMPORTANCE < found["b"]


def test_linked_calls(spark):
    # Conversations made up for this test.
    schemas = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    uses = json.dumps({"a": {"$result": "c1"}})
    calls = [("c2", "add", uses), ("c1", "add", '{ "a" : 1 }'), ("c3", "add", '{"a":"x"}'), ("c4", "sub", "{}"), ("c5", "add", "{"), ("c6", "add", '{"a":6}')]
    ring = [("r1", "add", '{"a":{"$result":"r2"}}'), ("r2", "add", '{"a":{"$result":"r1"}}')]
    rows = [(1, 1, "", calls, None), (1, 2, "ü", None, "c1"), (1, 2, "3", None, "c2"), (2, 1, "", ring, None), (None, 1, None, None, "c6")]
    schema = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    found = {r.call_id: r for r in tool_calls.linked_calls(spark.createDataFrame(rows, schema), schemas).orderBy(F.col("turn")).collect()}
    assert found["c1"].record == '{"arguments":{"a":1},"id":"c1","name":"add","result":"ü"}'
    assert found["c2"].status == "ok" and found["c2"].place > found["c1"].place
    assert found["c3"].status == "arguments.a: not integer" and found["c4"].status == "unknown tool"
    assert found["c5"].status == "arguments: not JSON" and found["c6"].status == "no result"
    assert found["r1"].status == found["r2"].status == "circular" and found["c6"].record is None


def test_half_characters_and_unknown_references():
    # Arguments made up for this test.
    calls = [{"id": "a", "name": "f", "arguments": '{"x":"\\ud800","y":"\\ud83d\\ude00"}'}, {"id": "b", "name": "f", "arguments": '{"x":{"$result":"z"}}'},
             {"id": "c", "name": "g", "arguments": '{"\\udfff":1}'}]
    schemas = {"f": {"type": "object"}, "g": {"type": "object", "additionalProperties": False}}
    found = {c["call_id"]: c for c in tool_calls.checked_calls(calls, schemas)}
    assert found["a"]["problem"] is None and found["a"]["arguments"] == '{"x":"\\ud800","y":"😀"}'
    assert found["b"]["problem"] == "arguments: no call z in this message"
    assert found["c"]["problem"] == "arguments: \\udfff is unknown"
    assert all(str(c).encode() for c in found.values())

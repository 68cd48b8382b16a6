"""Main text of web pages: markup, templates and odd input. The pages are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.llm import pages


def test_markup():
    page = """<html><head><title>t</title><style>p{}</style><script>var a="</p>"</script></head><body><nav><a>menu</a></nav>
    <div class="cookie-notice">ok?</div><article><h1>One &amp; two</h1><p><b>Bold<br>line<br><p>a   b <i>c</i>d</p><form>f</form>
    <div id="comments"><p>first!</p></div><!-- <p>no</p> --><p> </p></article><footer>&copy;</footer></body></html>"""
    assert pages.main_text(page) == "One & two\n\nBold line\n\na b cd"
    assert [pages.main_text(p) for p in (None, "", "plain", "<p>open", "a < b")] == ["", "", "plain", "open", "a < b"]


def test_layouts_around_the_article():
    """Names that only describe the layout, stray quotes, forms around the whole page, and readers' replies."""
    article = "<article><p>First</p><p>Second</p></article>"
    for page in (f'<body class="has-sidebar">{article}', f'<div class="row related-posts-enabled">{article}</div>',
                 '<article><p title="5" tall">First</p><p class="x">Second</p></article>', f"<form action='/'>{article}</form>",
                 f'{article}<article class="reply"><p>Me too</p></article>', f'{article}<ol class="comment-list"><li><article>Me too</article></ol>',
                 f'<aside><article>Other story</article></aside>{article}', f'<p title="a > b">Menu</p><main class="no-header">{article}</main>'):
        assert pages.main_text(page) == "First\n\nSecond", page
    assert pages.main_text('<div class="has-sidebar"><p>Text</p><div class="sidebar-left">Links</div></div>') == "Text"
    long = "<p>" + "word " * 200_000 + "</p>"
    assert len(pages.main_text(f"<div id=a{'=' * 50_000}'\"><p>x</p>" + long)) > 900_000


def test_template_of_a_host(spark):
    body = lambda k: f"<body><div>Read our terms</div><div>text {k}</div><p>more {k}</p></body>"
    rows = [(k, f"http://Host.example/{k}", body(k)) for k in range(12)] + [(20, "http://small.example/", body(20)), (21, None, body(21))]
    rows += [(22, "http://host.example/e", None), (23, "http://host.example/f", " "), (24, "http://host.example/g", "<h1>Not found</h1>")]
    rows += [(30 + k, "http://same.example/", body(0)) for k in range(12)] + [(50, "not a url", None), (51, "", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in pages.extract(df).collect()}
    assert len(texts) == len(rows)
    assert texts[3] == "text 3\n\nmore 3" and texts[20] == "Read our terms\n\ntext 20\n\nmore 20" == texts[21].replace("21", "20")
    assert texts[22] == texts[23] == "" and texts[24] == "Not found"
    assert texts[30] == "Read our terms\n\ntext 0\n\nmore 0" and texts[50] == texts[51] == ""
    more = df.withColumn("text", F.lit("x")).withColumn("host", F.lit("x")).withColumn("template", F.lit("x"))
    assert {r.page_id: r.text for r in pages.extract(more).collect()} == texts
    assert pages.extract(df.limit(0)).collect() == []


def test_out_of_order():
    assert pages.out_of_order([0, 1, 4, 2, 3]) == [2] and pages.out_of_order([3, 0, 1]) == [0]
    assert pages.out_of_order([]) == pages.out_of_order([(0, 0), (0, 1), (1, 0), (1, 1)]) == []


def test_text_comes_from_the_slots_of_nested_classes(spark):
    """The same text can be part of a template in one slot and content in another, or content wherever it stands."""
    def answers(k):
        parts = [f"<h2>{name}</h2><p>{name[0]} {k}</p>" for name in ("Question", "Answer", "Sources")]
        parts.insert(k % 3 + 1, "<p>Yes.</p>")
        return f"<body>{''.join(parts)}</body>"

    made = {
        "answers": answers,
        "summary": lambda k: f"<body><p>Summary</p><hr><p>text {k}</p>{'<p>Summary</p>' if k == 3 else ''}</body>",
        "about": lambda k: f"<body><article>About us</article><div>text {k}</div></body>",
        "list": lambda k: "<body><ul>" + "".join(f"<li><h3>item {k} {n}</h3><div>Details</div></li>" for n in range(k % 4 + 1)) + "</ul></body>",
    }
    rows = [(f"{host} {k}", f"http://{host}/{k}", page(k)) for host, page in made.items() for k in range(12)]
    df = spark.createDataFrame(rows, "page_id string, url string, html string")
    texts = {r.page_id: r.text.split("\n\n") for r in pages.extract(df).collect()}
    for k in range(12):
        expected = [f"Q {k}", f"A {k}", f"S {k}"]
        expected.insert(k % 3 + 1, "Yes.")
        assert texts[f"answers {k}"] == expected
        assert texts[f"summary {k}"] == [f"text {k}"] + ["Summary"] * (k == 3)
        assert texts[f"about {k}"] == [f"text {k}"]
        assert texts[f"list {k}"] == [f"item {k} {n}" for n in range(k % 4 + 1)]

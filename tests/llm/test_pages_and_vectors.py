"""Web pages, archives and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lotbook.llm import nearest, warc
from lotbook.llm.site_text import extract_main_text, main_text, parse


def test_main_text_of_an_article():
    html = (
        "<title>t</title><nav>menu</nav><article><h1>Head &amp;  line</h1><p><b>One<br>two<p>Three <i>f</i>our</p>"
        '<div class="ad">buy</div><section id="comments"><p>first!</p></section></article><footer>f</footer>'
    )
    assert main_text(parse(html), set()) == "Head & line\nOne two\nThree four"


@pytest.mark.parametrize(
    "html",
    [
        '<body class="right-sidebar"><p>Text</p></body>',
        '<body class="sidebar"><article class="post comments"><p>Text</p></article></body>',
        '<div class="widget"><article>Text</article></div><div class="comments"><article>first!</article></div>',
        '<article><h2 id="related">Text</h2><div class="big sidebar">no</div></article>',
        '<div id="social-effects" data-role="menu">Text</div>',
    ],
)
def test_names_of_asides_do_not_remove_articles(html):
    assert main_text(parse(html), set()) == "Text"


def test_template_of_a_host_goes(spark):
    pages = [(i, f"http://h.example/{i}", f"<div><div>Same box</div><div>Own text {i}</div></div>") for i in range(12)]
    pages += [(100, "http://other.example/", "<div>Same box</div>"), (101, None, None), (102, "http://[", "")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i].text == f"Own text {i}" for i in range(12))
    assert (found[100].text, found[101].text, found[102].n_chars) == ("Same box", "", 0)


def test_only_what_most_pages_of_a_host_share_is_template(spark):
    def texts(htmls: list[str]) -> list[str]:
        pages = [(i, "http://h.example/", html) for i, html in enumerate(htmls)]
        found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
        return [r.text for r in sorted(found)]

    recipes = [f"<article><ul><li>Salt</li><li>Spice {i}</li></ul></article>" for i in range(12)]
    assert texts(recipes) == [f"Salt\nSpice {i}" for i in range(12)]
    few = [f"<div>{'<div>Salt</div>' if i < 10 else ''}<div>Own {i}</div></div>" for i in range(30)]
    assert texts(few)[0] == "Salt\nOwn 0"
    assert texts(["<div>One page</div>"] * 12) == ["One page"] * 12
    assert texts([f"<div>Box</div><div>Own {i}</div>" for i in range(4)]) == [f"Own {i}" for i in range(4)]


def test_template_alone_leaves_the_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    common = pages.groupBy(site_host()).count().where("count >= 3").select("host")
    pages = pages.withColumn("host", site_host()).join(common, "host", "left_semi")
    whole = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    alone = {r.page_id: r.text for r in extract_main_text(pages, hints=False).collect()}
    assert len(whole) > 100
    assert alone == whole


def site_host():
    return F.expr("lower(parse_url(url, 'HOST'))").alias("host")


def test_menus_of_any_length_and_repeated_boxes_are_template(spark):
    menus = ["".join(f'<li><a href="/{i}{j}">Item {i}{j}</a></li>' for j in range(i + 1)) for i in range(5)]
    htmls = [f'<div class="m{i}"><ul>{m}</ul></div><article><ul><li>Own {i}</li></ul></article>' for i, m in enumerate(menus)]
    htmls += [f"<div><div>Box</div><div>Text {i}</div><div>Box</div></div>" for i in range(5)]
    pages = [(i, f"http://h{i // 5}.example/", html) for i, html in enumerate(htmls)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), hints=False)
    assert [r.text for r in sorted(found.collect())] == [f"{w} {i}" for w in ("Own", "Text") for i in range(5)]


def test_archives_give_back_every_page(spark):
    rng = random.Random(3)
    long = "x\r\n\r\ny\r\n" * 30
    htmls = [long, long, "short", "short", "", None, long, "\r\n" * 60] + ["".join(rng.choices("a\r\n", k=200)) for _ in range(20)]
    pages = [(len(htmls) - i, f"https://www.b{i % 3}.example/p q?{i}" if i % 5 else None, h) for i, h in enumerate(htmls)]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    by_page = {r.page_id: r for r in found}
    first: dict[bytes, int] = {}
    for page, _, html in pages:
        data = (html or "").encode()
        first[data] = min(first.get(data, page), page)
    for page, _, html in pages:
        data = (html or "").encode()
        row = by_page[page]
        again = len(data) >= 100 and first[data] != page
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first[data]) if again else ("response", None))


def test_damaged_payloads_are_found():
    # A made-up record, damaged on purpose.
    digest = hashlib.sha256(b"page").hexdigest()
    header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: t\r\nWARC-Payload-Digest: sha256:{digest}".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n"
    assert warc._capture(header, http + b"page")[4:6] == (digest, 4)
    for payload in (b"pagf", b"pag", b""):
        with pytest.raises(ValueError, match="damaged"):
            warc._capture(header, http + payload)


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    parts = [sorted((str(rng.randrange(50)), "t", rng.randrange(9)) for _ in range(rng.randrange(20))) for _ in range(runs)]
    merged = list(warc.LoserTree([iter(p) for p in parts]))
    assert merged == sorted(x for p in parts for x in p)


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 70)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 8)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 4)
    rng = random.Random(5)
    same = [0.5, -0.25, 0.125]
    rows = [(i, same if i % 3 == 0 else [rng.gauss(0, 1) for _ in range(3)]) for i in range(200)]
    rows += [(1000, None), (1001, [1.0, None, 0.0]), (1002, [float("nan")] * 3), rows[7]]
    found = nearest.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5, every=10)
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in rows[:200]}
    expected = []
    for q in range(0, 200, 10):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted(map(tuple, found.collect())) == expected


def test_vectors_of_several_lengths_and_one_that_is_too_long(spark):
    schema = "vec_id long, embedding array<double>, score string"
    rows = [(0, [1.0, 2.0, 4.0], "x"), (1, [1.0], "x"), (2, [], None), (3, [0.0, 1.0], "x")]
    found = nearest.top_inner_products(spark.createDataFrame(rows, schema), k=2, every=3, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 3, 2), (0, 2, 1, 1), (3, 1, 0, 2), (3, 2, 1, 0)]
    assert nearest.top_inner_products(spark.createDataFrame([], schema)).count() == 0
    huge = spark.createDataFrame([(0, [1e12], ""), (100, [1.0], "")], schema)
    with pytest.raises(Exception, match="too long for exact inner products"):
        nearest.top_inner_products(huge).collect()

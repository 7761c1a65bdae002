"""Page operators: extraction, URL judgement and archives, on made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import html_tree, url_filter, warc
from reelhouse.session import new_path

PAGES = "page_id long, url string, html string"


def page(n: int) -> str:
    return (f"<html><head><title>T</title><script>x='</p>'</script></head><body><div id=top{n}>Our "
            f"shop &amp; more</div><article><h1>Story {n}</h1><p>First <b>bold {n}<br>line<p>Then&nbsp;"
            f"{n * 7} &lt; 3</article><div class='comments'>me {n}!</div><!-- {n} --></body>")


def test_repeated_and_framing_parts_are_cut(spark):
    rows = [(n, "http://Site.example/a", page(n)) for n in range(40)]
    rows += [(40, None, None), (41, "x", ""), (42, "http://lone.example", "<p>Only <a b='>'>text")]
    got = {r.page_id: r.text for r in html_tree.extract_text(
        spark.createDataFrame(rows, PAGES)).collect()}
    assert got[5] == "Story 5\nFirst bold 5 line\nThen 35 < 3"
    assert (got[40], got[41], got[42]) == ("", "", "Only text")
    assert html_tree.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_names_of_elements_around_the_article_do_not_empty_a_page(spark):
    frames = ["<body class='sidebar-right'>{}</body>", "<div class='header-fixed'>{}</div>",
              "<form id=f>{}</form>"]
    inner = ["<article><p>Story {0} begins</article><div class=comments>me {0}, at length!</div>",
             "<p>Story {0} begins</p><div class=comments>me {0}!</div>"]
    rows = [(n, f"http://s{n % 6}.example/", frames[n % 3].format(inner[n % 2].format(n)))
            for n in range(60)]
    got = html_tree.extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in got} == {n: f"Story {n} begins" for n in range(60)}


@pytest.mark.parametrize("inside", ["<p data-id='related'>{}", "<p class='share'>{}",
                                    "<div class='header'>{}</div>"])
def test_article_text_stays_whatever_its_names(inside):
    page = f"<body><article><h1>Title</h1>{inside.format('Some words')}</article></body>"
    assert html_tree.main_text(page, set()) == "Title\nSome words"


@pytest.mark.parametrize("name", ["top-menu", "site-footer", "mainnav", "user-comments", "site-header"])
def test_compound_names_frame_a_page(name):
    page = f"<body><div class='{name}'>Frame</div><p>The story, which is longer</p></body>"
    assert html_tree.main_text(page, set()) == "The story, which is longer"


def test_tree_cuts_repeated_parts_and_changing_menus_without_names(spark):
    rows = [(n, f"http://s{n % 2}.example/", "<body><ul>" + "".join(
        f"<li><a href=/{n}{i}>Entry {n} {i}</a></li>" for i in range(4 + n % 3))
        + f"</ul><div>All rights reserved</div><section><p>Story {n}</p><p>It ends {n}</p></section>")
        for n in range(60)]
    got = html_tree.extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in got} == {n: f"Story {n}\nIt ends {n}" for n in range(60)}


def test_deeply_nested_pages_take_memory_in_proportion():
    depth = 20_000
    tracemalloc.start()
    text = html_tree.main_text("<div class=a>x" * depth + "</p></section>" * depth, set())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.count("x") == depth and peak < 50_000_000


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("allow", "ok.bad.org", "/x/")]
    urls = ["http://a.org/p", "http://BAD.org/x/1", "http://ok.bad.org/x/2", "http://notbad.org/x/",
            "ftp://bad.com/x/1?q#f", None, "no scheme", "http://org"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES)
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(8)] == ["org/", "bad.org/x/", "ok.bad.org/x/", "org/",
                                               None, None, None, None]
    assert (got[1].host, got[4].host, got[4].path, got[5].host) == ("bad.org", "bad.com", "/x/1", "")
    assert got[1].verdict == "block" and got[4].verdict in ("allow", "block")


def test_models_know_urls_that_they_have_not_seen(spark):
    # Made-up sites: shops that a rule blocks and journals that one allows, each with its own words.
    words = {"shop.example": ["sale", "cart", "deal", "coupon"], "news.example": ["world", "essay", "report"]}
    drawn = random.Random(2)
    urls = [f"http://{'www.' * (n % 2)}{host}/{'-'.join(drawn.choices(kinds, k=4))}"
            for host, kinds in words.items() for n in range(300)]
    pages = spark.createDataFrame([(n, url, None) for n, url in enumerate(urls)], PAGES)
    judged = url_filter.judge_urls(pages, [("block", "shop.example", "/"), ("allow", "news.example", "/")])
    unseen = judged.where(F.col("fold") == url_filter.TEST)
    assert unseen.count() > 50 and unseen.where("learned <> verdict").count() == 0


def test_markov_chances_add_up_to_one():
    import numpy as np
    model = url_filter.MarkovModel({"abab": 5, "babc": 2})
    chances = np.exp(model.log_chance).reshape(-1, url_filter.SYMBOLS)
    assert np.allclose(chances.sum(axis=1), 1)


def test_archives_round_trip_and_come_out_the_same_twice(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    monkeypatch.setattr(warc, "RANGE_BYTES", 20_000)
    texts = [f"<p>é {n}\r\n\r\n" + "x" * (n * 13) for n in range(100)] + ["y" * 1000] * 3 + ["z"] * 2 + [None]
    pages = spark.createDataFrame([(n, f"http://h/{n}", t) for n, t in enumerate(texts)], PAGES)
    runs = []
    for partitions in (2, 5):
        folder = new_path(spark, "warc")
        manifest = warc.write_warc(pages.repartition(partitions), folder)
        runs.append(sorted(map(tuple, manifest.collect())))
        got = {r.page_id: r for r in warc.read_warc(manifest, folder).collect()}
    assert runs[0] == runs[1] and len(runs[0]) > 3
    for n, text in enumerate(texts):
        payload = (text or "").encode()
        assert (got[n].payload_bytes, got[n].payload_digest) == (
            len(payload), hashlib.sha1(payload).hexdigest())
        assert got[n].refers_to == (102 if n in (100, 101) else None)
        assert got[n].html == (None if n in (100, 101) else (text or ""))


def test_every_range_has_a_writing_and_a_reading_task(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 20_000)
    pages = spark.createDataFrame([(n, f"http://h/{n}", "x" * 4000 + str(n)) for n in range(200)], PAGES)
    folder = new_path(spark, "warc")
    manifest = warc.write_warc(pages, f"file:{folder}")
    ranges = {r.range for r in manifest.collect()}
    assert len(ranges) > 40
    # Each writing task leaves one part of the manifest.
    assert manifest.select("range", F.input_file_name().alias("part")).distinct().groupBy(
        "part").count().where("count > 1").count() == 0
    tasks = warc.read_warc(manifest, folder).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == len(ranges) and sum(r["count"] for r in tasks) == 200


def test_rows_that_repeat_a_page_get_records_of_their_own(spark):
    rows = [(7, "u", "a"), (7, "u", "b"), (7, "u", "b"), (None, None, None), (None, "v", "c")]
    folder = new_path(spark, "warc")
    manifest = warc.write_warc(spark.createDataFrame(rows, PAGES), folder, "2020-02-02T00:00:00Z")
    got = warc.read_warc(manifest, folder).collect()
    assert sorted((r.page_id or 0, r.html) for r in got) == [(0, ""), (0, "c"), (7, "a"), (7, "b"), (7, "b")]
    ids = [fields["WARC-Record-ID"] for row in manifest.collect()
           for fields, _ in warc.read_records(gzip.open(f"{folder}/{row.file}"))]
    assert len(set(ids)) == len(rows)


def test_addresses_that_spark_takes_are_understood():
    assert warc.store_address("s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.open_store("file:/data/pages")[1] == "/data/pages"
    assert warc.open_store("/data/pages")[1] == "/data/pages"

"""Archives, URL verdicts and vector search on small made-up tables."""

import gzip
import urllib.parse

import numpy as np
import pytest

from propensity.llm import nearest_neighbours, url_filter, web_archives
from propensity.llm.url_filter import Rule

PAGES = "page_id long, url string, html string, id int"


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a.org/x y\r\n", "<p>é</p>", 1), (2, None, "<p>é</p>", 1), (9, "http://b.org", None, 1),
             (7, "http://c.org", "", 1), (8, "http://d.org", "z" * 300_000, 1), (None, "http://e.org", "q", 1)]
    folder = f"file://{tmp_path}/archives"
    records = web_archives.write_archives(spark.createDataFrame(pages, PAGES).coalesce(2), folder)
    index = web_archives.normalise_archives(web_archives.first_copies(records), folder)
    got = {r["id"]: r for r in web_archives.read_members(index).collect()}
    assert got.keys() == {5, 2, 9, 7, 8}
    first = {5: 2, 9: 7}
    for page, _, html, _ in pages[:5]:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), web_archives.payload_digest(payload))
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[page]) if page in first else ("response", None))
        assert r["payload"] is None if page in first else r["payload"] == payload
    for r in index.collect():  # every member can be read alone, and the sidecar lists it
        path = r["archive"].removeprefix("file://")
        with open(path, "rb") as file:
            file.seek(r["offset"])
            assert gzip.decompress(file.read(r["length"])).startswith(b"WARC/1.1")
        with open(path + ".index") as lines:
            assert any(line.startswith(f"{r['offset']} {r['length']} ") for line in lines)
    assert web_archives.write_archives(spark.createDataFrame([], PAGES), folder).count() == 0


def test_names_are_cut_into_known_words():
    words = {"free": 50, "bets": 20, "be": 90, "tsun": 1, "sun": 30}
    known = {(i, w): n for w, n in words.items() for i in range(11) if "freebetssun".startswith(w, i)}
    assert url_filter.best_cut("freebetssun", known, 200) == ["free", "bets", "sun"]
    assert url_filter.best_cut("xq", {}, 0) == ["xq"]


def test_hosts_of_any_script_are_judged_by_their_words(spark):
    text = "ставки новости bet 365 école jeux"  # addresses and text are made up for the test
    hosts = ["ставки.bad", "bet365.bad", "écoles.good", "новости.good", "ставкиновости.org", "СТАВКИ.org", "x365.org", "новости.org"]
    rows = [(i, f"http://{host}/", text) for i, host in enumerate(hosts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["host"]: r for r in url_filter.judge_urls(pages, [Rule("block", "bad"), Rule("allow", "good")]).collect()}
    assert got["СТАВКИ.org"]["block_score"] > 0 > got["новости.org"]["block_score"]
    assert got["x365.org"]["verdict"] == "block"
    assert abs(got["ставкиновости.org"]["block_score"] - got["СТАВКИ.org"]["block_score"] - got["новости.org"]["block_score"]) < 1e-9
    counts = {r["word"]: r["count"] for r in url_filter.count_words(pages, "html").collect()}
    assert counts == {word: len(hosts) for word in text.split()}


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "shop.com", "/en/")]
    urls = ["http://A.SHOP.com/en/1?x", "http://shop.com/fr/1", "http://notshop.com/en/", "http://shop.com", None, "no scheme",
            "x://freebets.org/en/2", "http://freebets.shop.com/en/3", "http://garden.com/fr/4", "http://garden.org/fr/9#é"]
    rows = [(i, u, "<b>free</b> bets garden shop free", 1) for i, u in enumerate(urls)]
    got = {r["id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert [got[i]["rule"] for i in range(len(urls))] == [
        "shop.com/en/", "com/", "com/", None, None, None, None, "shop.com/en/", "com/", None]
    for i, url in enumerate(urls):
        parts = urllib.parse.urlsplit(url if url and "://" in url else "")
        assert (got[i]["host"], got[i]["path"]) == (parts.netloc.lower(), parts.path)
    assert [got[i]["verdict"] for i in (0, 1, 2, 6, 7, 8, 9)] == ["block", "allow", "allow", "block", "block", "allow", "allow"]
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3_000, 24)).astype("float32")
    vectors[500:1500] = vectors[500]  # many copies of one vector
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(3000, None, ""), (3001, [0.0] * 24, ""), (3002, [float("nan")] * 24, ""), (3003, [None] * 24, ""), (3004, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).toPandas()
    wide, hits = vectors.astype(float), 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3_000), distance))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert own["score"].tolist() == pytest.approx(distance[own["id"]].tolist(), abs=1e-12)
        if 500 <= query < 1500:
            assert own["id"].tolist() == best.tolist()
        hits += len(set(best) & set(own["id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600
    assert nearest_neighbours.nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_repeated_rows_cost_no_neighbour(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((60, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, table, 10).collect()
    hits = 0
    for query in range(60):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = [r["id"] for r in found if r["query_id"] == query]
        assert len(own) == len(set(own)) == 10
        hits += len(set(own) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_long_words_in_host_names():
    long = "donaudampfschifffahrtsgesellschaft"
    known = {(0, long): 5, (len(long), "shop"): 9}
    assert url_filter.best_cut(long + "shop", known, 100) == [long, "shop"]

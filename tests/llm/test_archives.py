import hashlib
import random

from accountpulse.llm.archives import merge_captures, merge_runs, read_captures, url_key, write_archives


def test_pages_come_back_in_global_order(spark, tmp_path):
    rng = random.Random(4)
    # Made-up payloads for this test, among them record ends, headers and odd characters.
    payloads = [None, "", "WARC/1.1\r\n\r\n\r\n", "é\x00\r\n\r\n" * 300, "a" * 999, "a" * 1000, "日本" * 400, "x" * 300_000]
    pages = [(i, rng.choice([None, "", "http://a.example.org/x y", "HTTPS://www.B.example:80/?q=1\r\n", "http://[bad"]), rng.choice(payloads), "z") for i in range(400)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(7)
    write_archives(df, str(tmp_path / "archives"))
    read_captures(spark, str(tmp_path / "archives")).write.parquet(str(tmp_path / "runs"))
    rows = merge_captures(spark.read.parquet(str(tmp_path / "runs"))).collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows)
    assert sorted(r.page_id for r in rows) == list(range(400))
    last = {html: i for i, _, html, _ in pages if len((html or "").encode()) >= 1000}
    for row in rows:
        html = pages[row.page_id][2]
        data = (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        first = last.get(html, row.page_id)
        assert (row.record_type, row.refers_to) == (("response", None) if first == row.page_id else ("revisit", first))


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for count in range(12):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 9))) for _ in range(count)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys_group_hosts():
    assert url_key("https://www.Shop.example.com:443/A?b=1") == "com,example,shop)/a?b=1"
    assert url_key("") == ")/"


def test_empty_table_and_missing_id(spark, tmp_path):
    df = spark.createDataFrame([(None, None, None)], "page_id long, url string, html string")
    write_archives(df.limit(0), str(tmp_path / "none"))
    assert merge_captures(read_captures(spark, str(tmp_path / "none"))).collect() == []
    write_archives(df, str(tmp_path / "one"))
    assert [(r.page_id, r.payload_bytes) for r in read_captures(spark, str(tmp_path / "one")).collect()] == [(None, 0)]

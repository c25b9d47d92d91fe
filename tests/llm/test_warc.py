from servicelens.llm import warc


def test_archives_round_trip(spark):
    """Made-up pages: a null and an empty payload, copies, a repeated row, a null id."""
    pages = [(5, "http://a/x", "<p>one</p>"), (2, "http://a/y", "<p>one</p>"), (2, "http://a/y", "<p>one</p>"), (3, None, None),
             (4, "http://b/\r\nz", ""), (6, "http://c/", "é\r\n\r\nWARC/1.1\r\n" * 50), (None, "http://d/", "<p>one</p>")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_archives(df)
    rows = warc.read_archives(index).collect()
    assert len(rows) == len(pages)
    payloads = {r.page_id: r.payload for r in rows if r.record_type == "response"}
    assert payloads == {2: b"<p>one</p>", 3: b"", 6: pages[5][2].encode()}
    assert sorted((r.page_id or -1, r.refers_to) for r in rows if r.record_type == "revisit") == [(-1, 2), (2, 2), (4, 3), (5, 2)]
    assert all(r.payload_bytes == 10 and r.payload_digest == warc.payload_digest(b"<p>one</p>") for r in rows if r.refers_to == 2)
    entry = next(r for r in index.collect() if r.page_id == 6)
    headers, payload = warc.read_record(entry)
    assert headers["WARC-Type"] == "response" and payload == pages[5][2].encode()


def test_small_payloads_are_never_revisits(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(df, min_revisit_bytes=3)).collect()
    assert {r.page_id for r in rows if r.record_type == "revisit"} == {4}
    assert warc.read_archives(warc.write_archives(df.limit(0))).count() == 0


def test_every_payload_is_stored_once_for_pages_in_any_order(spark):
    """Made-up pages dealt anew between two reads, so that their order isn't stable."""
    pages = spark.range(0, 2_000, 1, 8).selectExpr("id % 50 AS page_id", "'u' AS url", "concat('<p>', id % 400, '</p>') AS html").repartition(8)
    rows = warc.read_archives(warc.write_archives(pages)).collect()
    assert len(rows) == 2_000 and len({r.payload for r in rows if r.record_type == "response"}) == sum(r.record_type == "response" for r in rows) == 400

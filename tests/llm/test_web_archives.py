"""Web archives of pages whose ids repeat."""

from wardlake.llm.warc import read_archives, write_archives


def test_repeated_ids_keep_one_record_a_row(spark, tmp_path):
    """Made-up pages: id 2 stands for three rows, of which only the copy of page 1 is a revisit."""
    rows = [(1, "same"), (2, "same"), (2, "other"), (2, None), (3, "other"), (None, "same")]
    pages = spark.createDataFrame([(k, "http://a.example/", html, "x") for k, html in rows], "page_id long, url string, html string, payload string")
    write_archives(pages, str(tmp_path / "archives"))
    found = read_archives(spark, str(tmp_path / "archives")).collect()
    assert all(r.problem is None for r in found)
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found)) == [
        (0, "response", 0, 4), (1, "response", 0, 4), (2, "response", 0, 0), (2, "response", 0, 5), (2, "revisit", 1, 4), (3, "revisit", 2, 5)]

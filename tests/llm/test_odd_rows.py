"""Rows that text operators once failed on or mixed up. All texts are made up."""

from cohortkit.llm import license_scan, web_archive


def test_odd_markup_doesnt_stop_the_archive(spark):
    pages = ["<p>one<![foo[ two ]]>three</p>", "<![foo[", "a <![CDATA[b]]> c", "<!", "<![if IE]>x<![endif]>"]
    rows = spark.createDataFrame([(f"<{i}>", "http://a/", "1970-01-01T00:00:00Z", p) for i, p in enumerate(pages)],
                                 "response_id string, target_uri string, date string, payload string")
    texts = {r.response_id: r.content for r in web_archive.derive_records(rows).where("type = 'conversion'").collect()}
    assert texts["<0>"] == "onethree" and texts["<2>"] == "a c" and texts["<4>"] == "x" and len(texts) == 5


def test_source_headers_type_and_digest_are_kept(spark):
    html = "<title>T</title><p>some &amp; text"
    rows = spark.createDataFrame(
        [("<1>", "u", "d", html, ["Server: x", "Vary: *"], "text/html; charset=UTF-8", "sha1:ABC"),
         ("<2>", "u", "d", html, None, "Text/Plain", None), ("<3>", "u", "d", "%PDF", [], "application/pdf", None), ("<4>", "u", "d", html, [], None, None)],
        "response_id string, target_uri string, date string, payload string, headers array<string>, content_type string, payload_digest string")
    found = {(r.response_id, r.type): r for r in web_archive.derive_records(rows).collect()}
    for kind in ("metadata", "conversion"):
        headers = found["<1>", kind].record.split("\r\n\r\n")[0].split("\r\n")
        assert {"WARC-Source-Header: Server: x", "WARC-Source-Header: Vary: *", "WARC-Source-Payload-Digest: sha1:ABC",
                "WARC-Source-Content-Type: text/html; charset=UTF-8", "WARC-Refers-To: <1>"} <= set(headers)
    assert [found[f"<{i}>", "conversion"].content for i in (1, 2, 3, 4)] == ["T\nsome & text".split("\n")[1], html, "", "some & text"]


def test_texts_without_ids_are_scanned_apart(spark):
    notice = dict(license_scan.known_notices())["MIT"].split()
    half = len(notice) // 2
    texts = [" ".join(notice[:half]), " ".join(notice[half:])]
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert license_scan.find_licenses(docs(*((None, t) for t in texts))).isEmpty()
    whole = " ".join(notice)
    found = license_scan.find_licenses(docs((None, whole), (None, whole + " and more"), (None, "SPDX-License-Identifier: MIT"), (5, whole), (None, None)))
    assert sorted((r.doc_id or 0, r.license) for r in found.collect()) == [(0, "MIT")] * 3 + [(5, "MIT")]

"""Derived records of a web archive: metadata and plain text for every response.

A WARC file keeps what a server sent as ``response`` records. For each of
them this makes a ``metadata`` record with what its page says about itself
and a ``conversion`` record with its text. Both refer to the response and
repeat its address, date and digest, so they can be used without it and
traced back to it.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

_SILENT = {"script", "style", "noscript", "template"}
_BLOCKS = {"p", "div", "br", "li", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "title", "ul", "ol", "table",
           "section", "article", "header", "footer", "nav", "main", "pre", "blockquote", "hr"}
# Content types of responses that are read as HTML; other texts are taken as they are.
_HTML = "^(text/html|application/xhtml)"
_PAGE = pa.struct([("title", pa.string()), ("language", pa.string()), ("links", pa.list_(pa.string())),
                   ("text", pa.string())])


class _Page(HTMLParser):
    """Collects a page's title, language, links and visible text."""

    def __init__(self) -> None:
        super().__init__()
        self.title, self.language, self.links, self.parts, self.inside = [], None, [], [], []

    def handle_starttag(self, tag, attrs):
        values = dict(attrs)
        if tag == "html":
            self.language = values.get("lang")
        if tag == "a" and values.get("href"):
            self.links.append(values["href"])
        if tag in _SILENT or tag == "title":
            self.inside.append(tag)
        if tag in _BLOCKS:
            self.parts.append("\n")

    def parse_marked_section(self, i, report=1):
        # browsers read sections like <![CDATA[...]]> as comments, whatever their keyword
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag):
        if tag in self.inside:
            self.inside.remove(tag)
        if tag in _BLOCKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if "title" in self.inside:
            self.title.append(data)
        elif not self.inside:
            self.parts.append(data)


def _read_page(html: str | None) -> dict:
    page = _Page()
    page.feed(html or "")
    page.close()
    lines = (" ".join(line.split()) for line in "".join(page.parts).split("\n"))
    return {"title": " ".join("".join(page.title).split()), "language": page.language, "links": page.links,
            "text": "\n".join(filter(None, lines))}


def page_content(html: Column) -> Column:
    """What an HTML page holds: title, language, links and visible text, as a struct."""
    @F.arrow_udf("title string, language string, links array<string>, text string")
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([_read_page(h) for h in pages.to_pylist()], _PAGE)

    return read(html)


def record_id(*parts: Column) -> Column:
    """A record's address, always the same for the same parts."""
    digits = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(F.coalesce(content, F.lit("")), 256))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each of ``responses(response_id, target_uri, date, payload)``.

    Further columns are used where they are there: ``headers`` (an array of
    the response's HTTP header lines) and ``content_type`` go into both
    records, and ``payload_digest`` replaces the digest of the payload.
    Responses of a type other than HTML give their text as it is, or none if
    they are no text.

    Returns (response_id, type, record_id, target_uri, content, record), the
    last with the record's headers and content as they stand in a WARC file.
    A null payload counts as empty; headers without a value are left out.
    Repeated responses give repeated records; other columns are ignored.
    """
    kept = {"headers": "array<string>", "content_type": "string", "payload_digest": "string"}
    given = responses.select("response_id", "target_uri", "date", "payload", *(
        (F.col(c) if c in responses.columns else F.lit(None)).cast(t).alias(c) for c, t in kept.items()))
    is_html = F.coalesce(F.lower("content_type").rlike(_HTML), F.lit(True))
    # a page without markup keeps its text; only HTML is parsed
    plain = F.when(F.lower("content_type").startswith("text/"), F.coalesce("payload", F.lit(""))).otherwise("")
    parsed = page_content(F.when(is_html, F.col("payload")))
    read = given.select("response_id", "target_uri", "date", "headers", "content_type", is_html.alias("is_html"), plain.alias("plain"),
                        F.coalesce("payload_digest", digest(F.col("payload"))).alias("source_digest"), parsed.alias("page"))
    read = read.withColumn("page", F.when(F.col("is_html"), F.col("page")).otherwise(F.col("page").withField("text", F.col("plain"))))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))
    fields = F.concat(*(F.coalesce(x, F.lit("")) for x in (
        line("title", F.nullif(F.col("page.title"), F.lit(""))), line("language", F.col("page.language")),
        line("source-digest", F.col("source_digest")),
        F.array_join(F.transform("page.links", lambda link: line("outlink", link)), ""))))
    kinds = F.explode(F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("mime"), fields.alias("content")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=UTF-8").alias("mime"),
                 F.col("page.text").alias("content"))))
    made = read.select("response_id", "target_uri", "date", "source_digest", "headers", "content_type", kinds.alias("made")).select(
        "*", "made.*").withColumn("record_id", record_id(F.col("response_id"), F.col("type")))
    headers = [line(name, value) for name, value in (
        ("WARC-Type", F.col("type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Refers-To", F.col("response_id")),
        ("WARC-Target-URI", F.col("target_uri")), ("WARC-Date", F.col("date")),
        ("WARC-Source-Payload-Digest", F.col("source_digest")),
        ("WARC-Source-Content-Type", F.col("content_type")), ("WARC-Block-Digest", digest(F.col("content"))),
        ("Content-Type", F.col("mime")), ("Content-Length", F.octet_length("content").cast("string")))]
    headers.append(F.array_join(F.transform("headers", lambda header: line("WARC-Source-Header", header)), ""))
    record = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(h, F.lit("")) for h in headers), F.lit("\r\n"), F.col("content"))
    return made.select("response_id", "type", "record_id", "target_uri", "content", record.alias("record"))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files to a new folder."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def derive_pages(spark: SparkSession, root: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Metadata and text records of every stored page. Pages have no time of their own, so all get ``date``."""
    pages = load_table(spark, root, "pages").select(
        record_id(F.col("page_id").cast("string"), F.col("url")).alias("response_id"), F.col("url").alias("target_uri"),
        F.lit(date).alias("date"), F.col("html").alias("payload"))
    return derive_records(pages)

"""Archives: round trips, pushed conditions and files of other origin."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import warc
from shoplens.llm.archives import PUSHDOWN, archive_pages, page_records
from shoplens.llm.settings import with_setting

# Made-up pages: copies, an empty and a missing one, odd urls, binary-looking text.
PAGES = [(1, "http://a.example/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/ x\r\ny", ""),
         (4, "u", None), (5, "u", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 3), (5, "u", "<p>other</p>"),
         (None, "u", "<p>é</p>"), (None, "u", "alone"), (9, "long", "x" * 300_000), (9, "long", "x" * 300_000)]


def plain(pages, least=0):
    texts = [(i, (html or "").encode()) for i, _, html in pages]
    for i, text in texts:
        same = [j for j, t in texts if t == text and j is not None and len(t) >= least]
        kept = max(same, default=None) if sum(t == text for _, t in texts) > 1 else None
        seen = kept is not None and kept != i
        digest = base64.b32encode(hashlib.sha1(text).digest()).decode()
        yield i, len(text), digest, "revisit" if seen else "response", kept if seen else None


def test_round_trip_equals_plain_loop(spark, save):
    rows = [(*p, "x", k) for k, p in enumerate(PAGES)]
    folder = save(pages=(rows, "page_id long, url string, html string, payload string, digest long"))
    got = [tuple(r) for r in archive_pages(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(plain(PAGES), key=str)
    assert spark.conf.get(PUSHDOWN) == "false"


def test_no_pages(spark, save):
    folder = save(pages=([], "page_id long, url string, html string"))
    assert archive_pages(spark, folder).collect() == []


def test_small_payloads_are_never_revisited(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    kinds = {r.record_id: r.record_type for r in page_records(pages, 3).collect()}
    assert [kinds[f"urn:page:{k}"] for k in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]


def foreign(kind, uri, block, content_type="text/plain"):
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {uri}\r\nContent-Type: {content_type}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", ["each", "whole", "no"])
def test_reads_files_of_other_origin(spark, tmp_path, packed):
    blocks = [b"a" * 200_000, b"", b"\r\n\r\nb", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nbody"]
    records = [foreign("resource" if k < 3 else "response", f"u{k}", b, "text/plain" if k < 3 else "application/http")
               for k, b in enumerate(blocks)]
    data = {"each": b"".join(map(gzip.compress, records)), "whole": gzip.compress(b"".join(records)),
            "no": b"".join(records)}[packed]
    (tmp_path / ("x.warc" if packed == "no" else "x.warc.gz")).write_bytes(data)
    spark.dataSource.register(warc.WarcSource)
    with with_setting(spark, PUSHDOWN, "true"):
        read = spark.read.format("warc").load(str(tmp_path))
        assert [bytes(r.payload) for r in read.collect()] == [*blocks[:3], b"body"]
        found = read.where(F.col("target_uri").isin("u2", "u3") & (F.col("payload_bytes") > 3)).select("target_uri")
        assert [r[0] for r in found.collect()] == ["u2", "u3"]
        sizes = spark.read.format("warc").schema("target_uri string").load(str(tmp_path))
        assert [r[0] for r in sizes.collect()] == ["u0", "u1", "u2", "u3"]


def test_skipped_payloads_are_not_inflated(tmp_path):
    rows = [{"record_type": kind, "target_uri": kind, "payload": bytes(500_000)} for kind in ("resource", "metadata")]
    members = [warc._member(warc.record_bytes(r)) for r in rows]
    members[0] = members[0][:200] + b"\xff" * (len(members[0]) - 200)  # made-up damage
    (tmp_path / "x.warc.gz").write_bytes(b"".join(members))
    reader = warc.WarcReader(str(tmp_path), ["target_uri", "payload"])
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "metadata")])) == []
    assert [r[0] for part in reader.partitions() for r in reader.read(part)] == ["metadata"]
    with pytest.raises(warc.ArchiveError):
        list(warc.WarcReader(str(tmp_path), ["payload"]).read(reader.partitions()[0]))


def test_stopped_tasks_leave_nothing_to_read(spark, tmp_path):
    spark.dataSource.register(warc.WarcSource)
    broken = spark.range(50).repartition(4).selectExpr(
        "'resource' as record_type", "string(id) as record_id",
        "if(id = 33, cast(raise_error('made-up fault') as binary), cast('x' as binary)) as payload")
    with pytest.raises(Exception):
        broken.write.format("warc").mode("append").save(str(tmp_path))
    reader = warc.WarcReader(str(tmp_path), ["record_id"])
    assert [p.paths for p in reader.partitions()] == [[]]
    with pytest.raises(Exception, match="appended"):
        broken.write.format("warc").mode("overwrite").save(str(tmp_path))

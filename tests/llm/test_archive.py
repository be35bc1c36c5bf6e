"""The page archive: exact round trip, one stored copy per payload, damage noticed. All pages are made up."""

import hashlib

import pytest

from wardlens.llm import archive

LONG, OTHER = "<p>né</p>" * 20, "<p>other</p>" * 20


def pages(spark):
    rows = [
        (5, "http://a.example/x", LONG), (3, None, LONG), (9, "http://b.example/\r\nWARC-Type: fake", LONG), (4, "", OTHER),
        (6, "u", "short"), (7, "u", "short"), (1, "u", None), (2, "u", ""), (8, "u", "x" * 300_000), (4, "", OTHER),
        (None, "n", OTHER),
    ]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")


def test_pages_come_back_and_copies_refer_to_the_first(spark, tmp_path):
    archive.write_archive(pages(spark), str(tmp_path))
    got = sorted((tuple(r) for r in archive.archive_report(spark, str(tmp_path)).collect()), key=str)
    refers = {5: 3, 9: 3, None: 4}
    expected = []
    for r in pages(spark).collect():
        data = (r.html or "").encode()
        kind = "revisit" if r.page_id in refers else "response"
        expected.append((r.page_id, len(data), hashlib.sha256(data).hexdigest(), kind, refers.get(r.page_id)))
    assert got == sorted(expected, key=str)
    stored = spark.read.parquet(f"{tmp_path}/payloads")
    assert stored.count() == stored.select("digest").distinct().count() == 5


def test_records_are_whole_warc_records(spark, tmp_path):
    archive.write_archive(pages(spark), str(tmp_path))
    records = archive.read_archive(spark, str(tmp_path)).select("id", "payload", archive.warc_bytes().alias("record"))
    for r in records.collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert int(fields[b"Content-Length"]) == len(rest) - 4
        http, _, body = rest[:-4].partition(b"\r\n\r\n")
        assert body == (b"" if fields[b"WARC-Type"] == b"revisit" else bytes(r.payload))
        assert http.endswith(str(len(r.payload)).encode())


def test_damaged_payload_is_an_error(spark, tmp_path):
    archive.write_archive(pages(spark).filter("page_id = 6"), str(tmp_path))
    spark.createDataFrame([], "digest string, payload binary").write.mode("overwrite").parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        archive.read_archive(spark, str(tmp_path)).collect()


def test_no_pages(spark, tmp_path):
    archive.write_archive(pages(spark).limit(0), str(tmp_path))
    assert archive.archive_report(spark, str(tmp_path)).count() == 0

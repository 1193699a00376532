"""Web archives: exact round trips through monolithic and normalised files."""

import gzip
import hashlib
import io

import pytest

from annalist.llm.warc import archive_pages, arrow_uri, format_record, inflated, normalise, read_archives, read_stream

SCHEMA = "key long, url string, payload string, archive string"


def test_pages_come_back_and_copies_become_revisits(spark):
    long, other = "é" * 600, "x" * 1000
    rows = [(1, "http://a/\r\nX: 1", long, ""), (2, None, long, ""), (3, "u", "short", ""), (4, "u", "short", ""),
            (5, "u", None, ""), (6, "u", "", ""), (7, "u", other, ""), (8, "u", "\r\n\r\nWARC/1.0\r\n", ""),
            (None, "u", long, ""), (9, "u", other, ""), (9, "u", other, ""), (10, "u", "y" * 999, ""), (11, "u", "y" * 999, "")]
    got = archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert sorted((r.key or 0, r.payload_bytes, r.payload_digest) for r in got) == sorted(
        (k or 0, len((t or "").encode()), digest(t)) for k, _, t, _ in rows)
    assert sorted((r.key or 0, r.refers_to) for r in got if r.record_type == "revisit") == [(0, 2), (1, 2), (7, 9), (9, 9)]
    archives = spark.createDataFrame([(a,) for a in {r.archive for r in got}], "archive string")
    payloads = {r.key: bytes(r.payload) for r in read_archives(archives, payloads=True).collect() if r.record_type == "response"}
    assert payloads[2] == long.encode() and payloads[8] == b"\r\n\r\nWARC/1.0\r\n" and payloads[5] == b""


def test_normaliser_gives_each_record_its_own_member(tmp_path):
    records = [({"WARC-Type": "metadata", "WARC-Record-ID": f"<urn:record:{i}:a-{i}>"}, bytes([i]) * i * 70_000) for i in range(5)]
    source = io.BytesIO(gzip.compress(b"".join(format_record(h, b) for h, b in records)))
    target, index = io.BytesIO(), io.BytesIO()
    normalise(source, target, index, lambda n, headers, block: (records[n][0], block))
    for (offset, length, _, record_id), (headers, block) in zip(
            (line.split() for line in index.getvalue().decode().splitlines()), records, strict=True):
        member = target.getvalue()[int(offset):int(offset) + int(length)]
        (found, content), = read_stream(inflated(io.BytesIO(member)))
        assert (found["warc-record-id"], content) == (record_id, block)
    assert len(list(read_stream(inflated(io.BytesIO(target.getvalue()))))) == 5


def test_hadoop_names_of_object_stores():
    assert [arrow_uri(u) for u in ("s3a://b/x", "s3n://b/x", "gs://b/s3a://", "/tmp/x")] == ["s3://b/x", "s3://b/x", "gs://b/s3a://", "/tmp/x"]


def test_cut_archive_is_an_error():
    data = format_record({"WARC-Type": "metadata"}, b"abc" * 100)
    for end in (20, 200):
        with pytest.raises(ValueError):
            list(read_stream(io.BytesIO(data[:end]).read))


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], SCHEMA)).collect() == []

import base64
import glob
import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aislewise.llm.warc import read_chunks, read_pages, running_digests, write_pages


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    pages = ["", None, "é" * 50, "short", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 64, "x" * 65,
             "ü€😀" * 500, "\r\n" * 40, "a" * 300_000]
    pages += [rng.choice(pages) for _ in range(60)] + ["".join(rng.choices("abc é\r\n", k=rng.randrange(400)))
                                                       for _ in range(60)]
    out = [(i * 3 - 9, "http://example.org/a b\r\nX: y" if i % 5 else None, p, "clash")
           for i, p in enumerate(pages)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("least", [0, 60])
def test_round_trip(spark, rows, tmp_path, least):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archive = write_pages(pages, str(tmp_path), least_revisit=least, chunk_bytes=64)
    got = {r.page_id: r for r in read_pages(spark, archive).collect()}
    assert len(got) == len(rows) and all(r.intact for r in got.values())
    data = {i: (p or "").encode() for i, _, p, _ in rows}
    for page, payload in data.items():
        first = min(i for i, other in data.items() if other == payload) if len(payload) >= least else page
        want = (len(payload), digest(payload), "response" if first == page else "revisit",
                None if first == page else first)
        assert (got[page].payload_bytes, got[page].payload_digest, got[page].record_type,
                got[page].refers_to) == want
    chunks = read_chunks(spark, archive)
    assert chunks.agg(F.max(F.octet_length("chunk"))).first()[0] <= 64
    stored = {r.page: b"".join(c.chunk for c in sorted(r.chunks))
              for r in chunks.where("record_type != 'revisit'").groupBy("page")
              .agg(F.collect_list(F.struct("number", "chunk")).alias("chunks")).collect()}
    assert all(data[page] == payload for page, payload in stored.items())


def test_files_follow_the_format(spark, rows, tmp_path):
    archive = write_pages(spark.createDataFrame(rows, "page_id long, url string, html string, x string"),
                          str(tmp_path), chunk_bytes=1000)
    seen, total, responses, referred, about = [], 0, set(), set(), set()
    for path in glob.glob(f"{archive.folder}/*.gz"):
        data = gzip.open(path).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(fields) and b"X" not in fields
            seen.append(fields[b"WARC-Record-ID"])
            if b"WARC-Segment-Total-Length" in fields:
                assert fields[b"WARC-Type"] == b"continuation"
            total += fields[b"WARC-Type"] in (b"response", b"revisit")
            if fields[b"WARC-Type"] == b"response":
                responses.add(fields[b"WARC-Record-ID"])
            referred.add(fields.get(b"WARC-Refers-To"))
            about.add((fields[b"WARC-Record-ID"], None) if fields[b"WARC-Type"] == b"warcinfo" else (fields[b"WARC-Warcinfo-ID"], None))
            data = rest[size + 4:]
    assert len(set(seen)) == len(seen) and total == len(rows) and all(re.match(rb"<urn:(page|uuid):.*>$", r) for r in seen)
    assert len(about) == 1 and len(referred) > 1 and referred - {None} <= responses


def test_digests_are_carried_over_batches(spark):
    rows = [(f"r{k}", n, bytes([k, n % 256]) * 3) for k in range(3) for n in range(1, 40)]
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(conf)
    spark.conf.set(conf, 7)
    try:
        got = running_digests(spark.createDataFrame(rows, "record string, number int, chunk binary")
                              .repartition(4)).collect()
    finally:
        spark.conf.set(conf, before)
    for r in got:
        payload = b"".join(c for k, n, c in rows if k == r.record and n <= r.number)
        assert (r.bytes_so_far, r.sha1_so_far) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_repeated_rows_and_no_rows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (None, "u", "other")],
                                  "page_id long, url string, html string")
    got = sorted(((r.page_id, r.record_type, r.refers_to)
                  for r in read_pages(spark, write_pages(pages, str(tmp_path))).collect()), key=str)
    assert got == sorted([(1, "response", None), (1, "response", None), (2, "revisit", 1),
                          (None, "response", None)], key=str)
    assert read_pages(spark, write_pages(pages.limit(0), str(tmp_path))).count() == 0

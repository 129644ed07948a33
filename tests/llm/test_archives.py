"""Tests for WARC archives and fixity audits. All pages and data corruption are synthetic."""

import gzip
import hashlib
import random
import shutil
import struct
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, pairs, generate_text
from tests.support.tables import assert_rows_equal, at, collect_rows
from tileloom.llm.fixity import audit_replica, diff_merkle_trees, build_merkle_trees
from tileloom.llm.warc import index_archives, read_records, write_archives
from tileloom.store import Store

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    *(
        (number, f"http://site.test/{number}", f"<p>{generate_text(30, number)}</p>")
        for number in range(900)
    ),
    *(
        (1000 + number, "http://site.test/é", html)
        for number, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (2000, "http://site.test/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (2001, "http://site.test/long", generate_text(90_000, "long")),
    *[(2002, None, "twice")] * 2,
    (None, "http://site.test/unnamed", "no id"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    store = Store(str(tmp_path_factory.mktemp("archive")))
    pages_df = (
        spark.createDataFrame(ROWS, PAGES_SCHEMA)
        .selectExpr("*", "1 AS file", "2 AS serial")
        .repartition(3)
    )
    index_df = write_archives(pages_df, store, at())
    return store, index_df, build_merkle_trees(index_df, store)


@pytest.fixture
def replica(archive, tmp_path):
    return Store(str(shutil.copytree(archive[0].root, tmp_path / "replica")))


def corrupt_entry(store, entry):
    path = Path(store.uri(entry["file"]))
    content = bytearray(path.read_bytes())
    content[entry["offset"] + entry["length"] // 2] ^= 1
    path.write_bytes(content)


def test_records_round_trip(archive):
    store, index_df, _ = archive
    records_df = read_records(index_df.drop("page_id", "url"), store).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "headers['warc-target-uri'] AS url",
        "if(headers['warc-truncated'] IS NULL, string(block), NULL) AS html",
    )
    assert_rows_equal(records_df, [dict(zip(records_df.columns, row)) for row in ROWS])
    assert gzip.decompress(store.read(index_df.first().file)).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    store = Store(str(tmp_path))
    pages_df = spark.createDataFrame(
        [(1, "http://a/\r\nContent-Length: 0", "body")], PAGES_SCHEMA
    )
    record = read_records(write_archives(pages_df, store, at()), store).first()
    assert (record.headers["warc-target-uri"], record.block) == (
        "http://a/%0D%0AContent-Length:%200",
        b"body",
    )


def test_scanning_archives_rebuilds_index(archive):
    store, index_df, _ = archive
    assert_rows_equal(index_archives(index_df, store), index_df.drop("page_id", "url"))


def test_uncompressed_and_corrupt_archives_are_fully_indexed(spark, tmp_path):
    blocks = [b"", b"WARC/1.0\r\n\r\n", random.Random(0).randbytes(200_000), b"last"]
    records = [
        b"WARC/1.0\r\nX: a\r\n b\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
        for block in blocks
    ]
    raw = b"".join(records)
    gzipped = b"".join(map(gzip.compress, records))
    store = Store(str(tmp_path))
    files = {
        "/plain": raw,
        "/cut": raw[:-6],
        "/junk": gzipped + b"junk" * 50_000,
        "/cut.gz": gzipped[:-6],
    }
    files["/empty"] = b""
    for name, content in files.items():
        store.write(name, [content])
    index_df = index_archives(
        spark.createDataFrame(
            [(name,) for name in [*files, "/absent", None]], "file string"
        ),
        store,
    )
    rows = collect_rows(read_records(index_df, store).orderBy("record"))
    expected = {"/plain": blocks, "/junk": [*blocks, None], "/empty": []}
    for name, content in files.items():
        file_rows = [row for row in rows if row["file"] == name]
        assert sum(row["length"] for row in file_rows) == len(content)
        assert [row["block"] for row in file_rows] == expected.get(
            name, [*blocks[:3], None]
        )
    assert all(row["error"] or dict(row["headers"])["x"] == "a b" for row in rows)


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
def test_corrupt_record_does_not_affect_other_records(spark, tmp_path, pack):
    blocks = [random.Random(i).randbytes(150_000 if i == 3 else 99) for i in range(250)]
    records = [
        pack(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block))
        for block in blocks
    ]
    store = Store(str(tmp_path))
    start = sum(map(len, records[:3]))
    for offset in (0, 12, 100_000 if pack is gzip.compress else 15):
        content = bytearray(b"".join(records))
        content[start + offset] ^= 1
        store.write(f"/{offset}", [content])
    index_df = index_archives(
        spark.createDataFrame(
            [(f"/{path.name}",) for path in tmp_path.iterdir()], ["file"]
        ),
        store,
    )
    rows = collect_rows(read_records(index_df, store).orderBy("file", "record"))
    assert [row["block"] for row in rows] == [*blocks[:3], None, *blocks[4:]] * 3


def test_merkle_roots_match_reference(archive):
    store, index_df, trusted_df = archive
    for root in collect_rows(trusted_df.filter("level = 3")):
        content, entries_df = store.read(root["file"]), index_df.filter(
            index_df["file"] == root["file"]
        ).orderBy("record")
        spans = [
            *pairs(collect_rows(entries_df), "offset", "length"),
            (len(content), 1),
        ]
        level = [
            b"\0" + struct.pack(">QQ", offset, length) + content[offset:][:length]
            for offset, length in spans
        ]
        for _ in range(3):
            digests = [hashlib.sha256(node).hexdigest().encode() for node in level]
            level = [
                b"\1" + b"".join(digests[start : start + 16])
                for start in range(0, len(digests), 16)
            ]
        assert [hashlib.sha256(node).hexdigest() for node in level] == [root["digest"]]


def test_intact_replica_has_no_merkle_diff(archive, replica):
    _, index_df, trusted_df = archive
    assert [
        df.count()
        for df in diff_merkle_trees(
            trusted_df, build_merkle_trees(index_df.union(index_df), replica)
        )
    ] == [0] * 4


def test_bit_flip_changes_single_merkle_branch(archive, replica):
    _, index_df, trusted_df = archive
    entry = index_df.filter("record = 270").first()
    corrupt_entry(replica, entry)
    branch = [
        collect_rows(df)
        for df in diff_merkle_trees(trusted_df, build_merkle_trees(index_df, replica))
    ]
    expected = [[(entry.file, position)] for position in (0, 1, 16, 270)]
    assert [pairs(nodes, "file", "position") for nodes in branch] == expected
    assert all(
        node["offset"] <= entry.offset < node["offset"] + node["length"]
        for (node,) in branch
    )


def test_audit_classifies_each_corruption_type(archive, replica):
    _, index_df, trusted_df = archive
    entries = {
        (entry["file"], entry["record"]): entry for entry in collect_rows(index_df)
    }
    appended_file, truncated_file, missing_file = sorted({file for file, _ in entries})
    corrupt_entry(replica, entries[appended_file, 0])
    corrupt_entry(replica, entries[appended_file, 17])
    replica.write(appended_file, [replica.read(appended_file), b"more"])
    replica.write(
        truncated_file,
        [replica.read(truncated_file)[: entries[truncated_file, 290]["offset"] + 5]],
    )
    Path(replica.uri(missing_file)).unlink()

    expected = {
        key: (
            "missing"
            if key[0] == missing_file or key > (truncated_file, 290)
            else "intact"
        )
        for key in entries
    }
    expected |= {
        (appended_file, 0): "altered",
        (appended_file, 17): "altered",
        (truncated_file, 290): "truncated",
    }
    expected[appended_file, sum(file == appended_file for file, _ in entries)] = (
        "appended"
    )
    audit_rows = collect_rows(audit_replica(index_df, trusted_df, replica))
    assert {
        (row["file"], row["record"]): row["status"] for row in audit_rows
    } == expected
    assert len(audit_rows) == len(expected)


def test_empty_table(spark, tmp_path):
    store = Store(str(tmp_path))
    index_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), store, at())
    assert (
        audit_replica(index_df, build_merkle_trees(index_df, store), store).count() == 0
    )

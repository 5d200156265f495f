import gzip
import hashlib

from treelift.llm.warc import BOUNDARY, SEGMENT, VERSION, archived_payloads, chunked, pieces, read_archives, unchunked, whole_records, write_archives

SCHEMA = "page_id long, url string, html string, record_id string"


def test_framing_round_trip():
    for payload in (b"", b"x", "é東".encode() * 20_000, BOUNDARY.encode() * 3, b"0\r\n\r\n"):
        assert unchunked(chunked(payload)) == payload
        assert BOUNDARY.encode() not in chunked(payload)
        assert b"".join(pieces(payload, 7)) == payload
    assert unchunked(b"5\r\nab") is None and unchunked(b"zz\r\n") is None


def test_pages_survive_the_archive(spark, tmp_path):
    big = "é<p>text</p>\r\n\r\n" * 20_000
    copy = "same page " * 200
    rows = [(1, "http://a/1", big, "r"), (2, None, None, None), (3, "http://a/\r\nb c", "", "r"), (4, "u", copy, "r"), (9, "u", copy, "r"), (6, None, copy, "r"),
            (7, "u", "short", "r"), (8, "u", "short", "r"), (8, "u", "short", "r"), (10, "u", f"about {VERSION} records {BOUNDARY}1\r\nWARC-Record-ID: <x>\r\n\r\n", "r"), (None, "u", "no id", None)]
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    records = read_archives(spark, path)
    found = {}
    for r in archived_payloads(records).collect():
        found.setdefault(r.page_id, []).append(r)
    assert sum(map(len, found.values())) == len(rows) and len(found[8]) == 2
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        assert (found[page_id][0].payload_bytes, found[page_id][0].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: (v[0].record_type, v[0].refers_to) for k, v in found.items() if k in (4, 6, 9, 7, 8)} == {
        4: ("revisit", 9), 6: ("revisit", 9), 9: ("response", None), 7: ("response", None), 8: ("response", None)}
    text = "".join(gzip.open(f, "rt", newline="").read() for f in (tmp_path / "warc").glob("part-*"))
    assert text.count("WARC-Type: continuation") == len(chunked(big.encode())) // SEGMENT


def test_broken_records_have_no_payload(spark, tmp_path):
    # An archive made up for this test, with a lost segment, a wrong length and a foreign record.
    def record(fields, block):
        return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    archive = (record({"WARC-Type": "response", "WARC-Record-ID": "<a>", "WARC-Segment-Number": 1}, "HTTP/1.1 200 OK\r\n\r\nabc")
               + record({"WARC-Type": "continuation", "WARC-Record-ID": "<a3>", "WARC-Segment-Origin-ID": "<a>", "WARC-Segment-Number": 3, "WARC-Segment-Total-Length": 25}, "def")
               + record({"WARC-Type": "continuation", "WARC-Record-ID": "<b2>", "WARC-Segment-Origin-ID": "<b>", "WARC-Segment-Number": 2, "WARC-Segment-Total-Length": 25}, "def")
               + record({"WARC-Type": "response", "WARC-Record-ID": "<b>", "WARC-Segment-Number": 1}, "HTTP/1.1 200 OK\r\n\r\nabc")
               + record({"WARC-Type": "response", "WARC-Record-ID": "<c>"}, "HTTP/1.1 200 OK\r\n\r\nplain body"))
    (tmp_path / "own.warc").write_text(archive, newline="")
    found = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path / "own.warc")).collect()}
    assert found == {"<a>": None, "<b>": b"abcdef", "<c>": b"plain body"}


def test_foreign_archives(spark, tmp_path):
    # Archives made up for this test: an older version, a record within a payload and a record that claims too much.
    def record(version, name, block, length=None):
        return f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {length or len(block)}\r\n\r\n{block}\r\n\r\n"

    inner = "HTTP/1.1 200 OK\r\n\r\n" + record("1.0", "inner", "x") + record("1.1", "inner2", "")
    archive = record("1.0", "a", "HTTP/1.1 200 OK\r\n\r\none") + record("1.0", "b", inner) + record("1.0", "c", "short", 60) + record("1.1", "d", "h\r\n\r\ntwo\r\n\r\n") + record("1.0", "e", inner)
    for name, opened in (("a.warc", open), ("b.warc.gz", gzip.open)):
        with opened(tmp_path / name, "wb") as file:
            file.write(archive.encode())
        found = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path / name)).collect()}
        body = inner.partition("\r\n\r\n")[2].encode()
        assert found == {"<a>": b"one", "<b>": body, "<c>": None, "<d>": b"two\r\n\r\n", "<e>": body}


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_missed_boundary_loses_no_record():
    first, second = (f"1\r\nWARC-Record-ID: <{name}>\r\nContent-Length: 5\r\n\r\na\r\n\r\n".encode() for name in "ab")
    assert [block for _, block in whole_records(iter([first + BOUNDARY.encode() + second]))] == [b"a\r\n\r\n"] * 2

"""Packages that the test writes come back record by record."""

import gzip
import hashlib
import io
import json
import zipfile

import pytest

from kindred.llm import warc


def record(number: int, payload: bytes, kind: str = "response", refers_to: int | None = None, http: bool = True) -> bytes:
    content = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + payload if http else payload
    refers = f"WARC-Refers-To: <r{refers_to}>\r\n" if refers_to is not None else ""
    content_type = "application/http; msgtype=response" if http else "text/html"
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <r{number}>\r\nwarc-target-uri: http://a.example/?q=a:b\r\n{refers}"
    return f"{head}Content-Type: {content_type}\r\nContent-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def package(path, members: dict[str, bytes], method=zipfile.ZIP_STORED, wide=False, comment=b"") -> None:
    with zipfile.ZipFile(path, "w", method) as out:
        out.comment = comment
        for name, data in members.items():
            with out.open(name, "w", force_zip64=wide) as member:
                member.write(data)


def test_records_come_back(spark, tmp_path):
    payloads = [b"", b"<p>one</p>", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(range(256)) * 9000]
    plain = [record(i, p) for i, p in enumerate(payloads)]
    zipped = [gzip.compress(record(10 + i, p, http=i % 2 == 0)) for i, p in enumerate(payloads)]
    lines, at = [], 0
    for data in zipped:
        lines.append(f"example,a)/ 2024 {json.dumps({'filename': 'b.warc.gz', 'offset': str(at), 'length': str(len(data))})}\n")
        at += len(data)
    # The first file has no index, the second one has; neither has the third, whose records are gzipped.
    package(tmp_path / "a.wacz", {"archive/a.warc": b"".join(plain), "datapackage.json": b"{}"}, comment=b"PK\5\6 made up to mislead")
    package(tmp_path / "b.wacz", {"archive/b.warc.gz": b"".join(zipped), "indexes/index.cdx.gz": gzip.compress("".join(sorted(lines)).encode())}, wide=True)
    package(tmp_path / "c.wacz", {"archive/c.warc.gz": b"".join(gzip.compress(record(20 + i, p)) for i, p in enumerate(payloads))})
    (tmp_path / "other.zip").write_bytes(b"not read")
    found = warc.read_records(spark, str(tmp_path)).collect()
    assert {r.record_id: bytes(r.payload) for r in found} == {f"<r{10 * k + i}>": p for k in range(3) for i, p in enumerate(payloads)}
    assert all(r.error is None and r.target_uri == "http://a.example/?q=a:b" and r.headers["warc-type"] == "response" for r in found)


def test_damage_is_reported(spark, tmp_path):
    (tmp_path / "a.wacz").write_bytes(b"no package at all")
    (tmp_path / "b.wacz").write_bytes(b"")  # Spark doesn't list empty files
    package(tmp_path / "c.wacz", {"archive/a.warc": record(1, b"x")}, zipfile.ZIP_DEFLATED)
    package(tmp_path / "d.wacz", {"archive/a.warc": record(2, b"x") + b"junk"})
    line = json.dumps({"filename": "a.warc", "offset": 5, "length": 50})
    package(tmp_path / "e.wacz", {"archive/a.warc": record(3, b"x"), "indexes/index.cdxj": f"a 2024 {line}\n".encode()})
    package(tmp_path / "f.wacz", {})
    found = warc.read_records(spark, str(tmp_path)).collect()
    assert sorted((r.archive[-6], r.record_id, r.error is not None) for r in found if r.record_id) == [("d", "<r2>", False)]
    assert sorted(r.archive[-6] for r in found if r.error) == ["a", "c", "d", "e"]


def test_revisits_take_the_payload_of_their_original(spark, tmp_path):
    body = b"x" * 3000
    records = [record(1, body), record(2, b"", "revisit", 1), record(3, b"", "revisit", 1), record(4, b"", "revisit", 99), record(5, b"", "request")]
    package(tmp_path / "a.wacz", {"archive/a.warc": b"".join(records)})
    facts = warc.payload_facts(warc.measured(warc.read_records(spark, str(tmp_path)))).collect()
    full = (3000, hashlib.sha1(body).hexdigest())
    assert {r.record_id: (r.payload_bytes, r.payload_digest) for r in facts} == {"<r1>": full, "<r2>": full, "<r3>": full, "<r4>": (None, None)}


@pytest.mark.parametrize("members", [0, 1, 70_000])
def test_directories(members):
    """More than 65,535 members need a ZIP64 directory."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(members):
            package.writestr(f"m{i}", b"ab")
    found = list(warc.members(out, len(out.getvalue())))
    assert [m.name for m in found] == [f"m{i}" for i in range(members)] and all(m.size == 2 and m.stored for m in found)
    assert all(out.getvalue()[warc.member_start(out, m):][:2] == b"ab" for m in found[-1:])

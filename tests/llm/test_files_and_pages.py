"""Archives, token files and web pages, on small made-up inputs."""

from __future__ import annotations

import gzip

import numpy as np

from edulake.llm import archives, token_files


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    fields = archives.FIELDS[version]
    about = f"{version} 0 test\n{' '.join(fields)}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, body in records:
        known = {"URL": url, "IP-address": "192.0.2.7", "Archive-date": "20240102030405", "Content-type": "text/html", "Archive-length": str(len(body))}
        out += " ".join(known.get(f, "-") for f in fields).encode() + b"\n" + body + b"\n"
    return out


def test_legacy_archives_become_warc(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    tricky = b"WARC/1.0\r\n\r\nhttp://x 1 2 3 4\n\xff\x00"
    files = [
        ("a.arc", arc(1, [("http://a/1", http + b"same"), ("http://a/with space", http + tricky), ("http://a/3", http)])),
        ("b.arc.gz", gzip.compress(arc(2, [("http://b/1", http + b"same"), ("dns:b", b"plain")]))), ("empty.arc", b""), ("cut.arc", arc(1, [("http://c", b"x" * 50)])[:-20]),
    ]
    source = spark.createDataFrame(files, "path string, content binary")
    archives.convert(source, f"{scratch}/warc")
    got = {r.url: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert sorted(got) == ["dns:b", "http://a/1", "http://a/3", "http://a/with space", "http://b/1"]
    same = [got["http://a/1"], got["http://b/1"]]
    assert sorted(r.record_type for r in same) == ["response", "revisit"]
    revisit, kept = sorted(same, key=lambda r: r.record_type != "revisit")
    assert revisit.refers_to == kept.record_id
    assert {(r.payload_bytes, r.payload_digest) for r in same} == {(4, archives.digest(b"same"))}
    assert got["http://a/with space"].payload_digest == archives.digest(tricky)
    assert got["http://a/3"].payload_bytes == 0
    assert got["dns:b"].record_type == "resource"
    assert got["dns:b"].date == "2024-01-02T03:04:05Z"


def test_files_of_one_name_keep_every_page(spark, scratch):
    files = [(f"{year}/p.arc", arc(1, [(f"http://a/{year}", b"text of %d" % year)])) for year in (2023, 2024)]
    archives.convert(spark.createDataFrame(files, "path string, content binary"), f"{scratch}/warc-of-years")
    got = archives.read_warc(spark, f"{scratch}/warc-of-years").collect()
    assert sorted((r.url, r.record_type, r.refers_to) for r in got) == [(f"http://a/{year}", "resource", None) for year in (2023, 2024)]
    assert {r.payload_digest for r in got} == {archives.digest(b"text of %d" % year) for year in (2023, 2024)}


def test_records_behind_damage_are_read(spark):
    # Made-up archives, damaged on purpose.
    whole = arc(2, [(f"http://a/{k}", b"text %d\n of a page" % k) for k in range(6)])
    second, third = whole.index(b"http://a/1"), whole.index(b"http://a/2")
    line = whole[second : whole.index(b"\n", second)]
    damaged = {"header": line[:-2] + b"x", "long": line[:-2] + b"150", "short": line[:-2] + b"9", "endless": line[:-2] + b"99999"}
    files = [(f"{name}.arc", whole.replace(line, bad)) for name, bad in damaged.items()]
    files += [("packed.arc", gzip.compress(files[1][1])), ("version.arc", b"?" + whole), ("whole.arc", whole)]
    source = spark.createDataFrame(files, "path string, content binary")
    got = sorted(r.url for r in archives.arc_records(source).collect())
    assert got == sorted([f"http://a/{k}" for k in (0, 2, 3, 4, 5)] * 5 + [f"http://a/{k}" for k in range(6)] * 2)
    rejects = {r.file: (r.offset, r.n_bytes) for r in archives.arc_rejects(source).collect()}
    changed = {f"{name}.arc": (second, third - second + len(bad) - len(line)) for name, bad in damaged.items()}
    assert rejects == changed | {"packed.arc": changed["long.arc"], "version.arc": (0, whole.index(b"http://a/0") + 1)}


def test_lengths_across_blocks(spark):
    rng = np.random.default_rng(1)
    files = {f"f{k}": [*map(int, rng.integers(1, 50, k % 4))] + [0] * (k % 3) + [40] for k in range(12)}
    flat = {name: b"".join(np.r_[np.full(n, 9), 7].astype("<u2").tobytes() for n in sizes) for name, sizes in files.items()}
    flat |= {"open": np.array([1, 7, 2, 3], "<u2").tobytes(), "odd": np.array([1, 7], "<u2").tobytes() + b"\n", "none": b""}
    files |= {"open": [1, 2], "odd": [1], "none": []}
    source = spark.createDataFrame([*flat.items()], "path string, content binary")
    for size in (1, 5, 1000):
        got = token_files.document_lengths(token_files.token_blocks(source, size), 7).collect()
        assert {n: [r.n_tokens for r in sorted((x for x in got if x.path == n), key=lambda x: x.document)] for n in files} == files

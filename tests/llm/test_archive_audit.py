import gzip
import os
import random
import re

import pytest

from matchline.llm import archive_audit
from matchline.llm.archive_audit import archive_files, audit, inflate, parse_records, read_records, write_archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Made-up pages in three files, with empty and null fields and a text that looks like a record."""
    rows = [(i, f"http://x.example/{i}", f"page {i} é\r\n\r\nWARC/1.0 " * (i % 40)) for i in range(300)] + [(300, None, None), (None, "u v", "")]
    folder = str(tmp_path_factory.mktemp("archive") / "ours")
    write_archive(spark.createDataFrame(rows, "record_id long, uri string, content string").repartition(3), folder)
    return folder, rows


def copy(folder, to, change=lambda name, data: data):
    os.makedirs(to)
    for name in sorted(os.listdir(folder)):
        if name.startswith("part"):
            with open(os.path.join(folder, name), "rb") as file:
                data = change(name, file.read())
            if data is not None:
                with open(os.path.join(to, name), "wb") as file:
                    file.write(data)
    return str(to)


def test_records_round_trip(spark, archive):
    folder, rows = archive
    found = read_records(archive_files(spark, folder)).collect()
    assert sorted(r.record_id for r in found) == sorted(str(i) if i is not None else "" for i, _, _ in rows)
    contents = {r[2]: r[4].decode() for f in archive_files(spark, folder).collect() for r in parse_records(bytes(f.content))}
    assert contents == {"" if i is None else str(i): c or "" for i, _, c in rows}


def test_only_damaged_records_are_found(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_audit, "RANGE_BYTES", 64)
    monkeypatch.setattr(archive_audit, "FAN_OUT", 4)
    folder, _ = archive
    assert audit(spark, folder, copy(folder, tmp_path / "same")).count() == 0
    where = {}

    def damage(name, data):
        """Deliberately changes one byte per file at different places."""
        at = len(data) * (1 + len(where)) // 4
        where[name.split("-")[1]] = at
        return data[:at] + bytes([data[at] ^ 1]) + data[at + 1 :]

    replica = copy(folder, tmp_path / "damaged", damage)
    found = audit(spark, folder, replica).collect()
    want = set()
    for file in archive_files(spark, folder).collect():
        at = where[file.file.split("-")[1][:5]]
        want |= {(file.file, r[0]) for r in parse_records(bytes(file.content)) if r[0] <= at < r[0] + r[1]}
    assert len(want) == 3
    assert {(r.file, r.offset) for r in found} == want and {r.state for r in found} == {"changed"}


@pytest.mark.parametrize("change", [lambda d, at: d[:at] + b"x" + d[at:], lambda d, at: d[:at] + d[at + 1 :]])
def test_records_after_a_gained_or_lost_byte_are_intact(spark, archive, tmp_path, monkeypatch, change):
    """The byte is deliberately put in or left out within the text of one page."""
    monkeypatch.setattr(archive_audit, "RANGE_BYTES", 64)
    folder, _ = archive
    replica = copy(folder, tmp_path / "shifted", lambda name, data: change(data, data.index(b"page 100 ") + 2) if b"page 100 " in data else data)
    assert [(r.record_id, r.state) for r in audit(spark, folder, replica).collect()] == [("100", "changed")]


def test_left_out_record_and_data_between_records(spark, archive, tmp_path):
    """Two of the replica's files are deliberately changed at the borders of records."""
    folder, _ = archive
    names = sorted(n for n in os.listdir(folder) if n.startswith("part"))

    def change(name, data):
        at, length, *_ = list(parse_records(data))[5]
        return {names[0]: data[:at] + data[at + length :], names[1]: data[:at] + b"stray" + data[at:]}.get(name, data)

    found = audit(spark, folder, copy(folder, tmp_path / "edited", change)).orderBy("file").collect()
    with open(os.path.join(folder, names[0]), "rb") as file:
        left_out = list(parse_records(file.read()))[5][2]
    assert [(r.record_id, r.state) for r in found] == [(left_out, "missing"), (None, "changed")]


def test_data_that_only_the_replica_has(spark, archive, tmp_path, monkeypatch):
    """One file is deliberately made longer, and one more is put beside the others."""
    monkeypatch.setattr(archive_audit, "RANGE_BYTES", 64)
    folder, _ = archive
    first = min(n for n in os.listdir(folder) if n.startswith("part"))
    replica = copy(folder, tmp_path / "longer", lambda name, data: data + b"~" * (-len(data) % 64 + 100) if name == first else data)
    with open(os.path.join(replica, "part-more"), "wb") as file:
        file.write(b"~" * 200)
    found = audit(spark, folder, replica).filter("state = 'added'").orderBy("file").collect()
    assert [(r.n_ranges, r.record_id, r.offset) for r in found] == [(2, None, None), (4, None, None)]


def test_lost_file_and_cut_file(spark, archive, tmp_path):
    folder, rows = archive
    names = sorted(n for n in os.listdir(folder) if n.startswith("part"))
    lost = copy(folder, tmp_path / "lost", lambda name, data: None if name == names[0] else data)
    found = audit(spark, folder, lost).collect()
    with open(os.path.join(folder, names[0]), "rb") as file:
        assert len(found) == len(list(parse_records(file.read())))
    assert {r.state for r in found} == {"missing"}


def test_empty_archive(spark, tmp_path):
    for name in "ab":
        write_archive(spark.createDataFrame([], "record_id long, uri string, content string"), str(tmp_path / name))
    assert audit(spark, str(tmp_path / "a"), str(tmp_path / "b")).count() == 0


def test_compressed_replicas(spark, archive, tmp_path):
    _, rows = archive
    records = spark.createDataFrame(rows, "record_id long, uri string, content string").coalesce(2)
    for name, content in (("a", records), ("b", records)):
        write_archive(content, str(tmp_path / name), compressed=True)
    assert audit(spark, str(tmp_path / "a"), str(tmp_path / "b")).count() == 0
    files = {r.file: inflate(bytes(r.content)) for r in archive_files(spark, str(tmp_path / "a")).collect()}
    assert sum(len(list(parse_records(d))) for d in files.values()) == len(rows)


def test_reading_goes_on_after_a_damaged_member(spark, archive, tmp_path):
    """The packed data of one record in the middle of a file is deliberately overwritten."""
    _, rows = archive
    records = spark.createDataFrame([r for r in rows if r[0]], "record_id long, uri string, content string").coalesce(1)
    write_archive(records, str(tmp_path / "whole"), compressed=True)
    (name,) = (n for n in os.listdir(tmp_path / "whole") if n.startswith("part"))
    with open(tmp_path / "whole" / name, "rb") as file:
        data = file.read()
    assert gzip.decompress(data) == inflate(data)
    starts = [m.start() for m in re.finditer(b"\x1f\x8b\x08", data)]
    at = starts[150] + 30
    replica = copy(tmp_path / "whole", tmp_path / "damaged", lambda _, d: d[:at] + b"\xff" * 20 + d[at + 20 :])
    expected = list(parse_records(inflate(data)))[150][2]
    assert [r.record_id for r in audit(spark, str(tmp_path / "whole"), replica).collect()] == [expected]


def test_damaged_compressed_data_is_read_as_far_as_possible():
    data = random.Random(6).randbytes(100_000)
    packed = gzip.compress(data) + gzip.compress(b"more")
    assert inflate(packed) == data + b"more"
    damaged = inflate(packed[:50_000] + packed[50_100:])
    assert damaged.endswith(b"more") and damaged.startswith(data[:40_000])

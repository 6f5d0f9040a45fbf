"""Reading a load directory: every line once, numbered 1..n within its file."""

import os

import pytest
from load_lines import lines_frame

from quayload.operators.scan import rechunk_csv, write_chunks
from quayload.sources import lines as lines_mod


def _write(folder, name, rows):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(r + "\n" for r in rows))


@pytest.fixture()
def load_dir(tmp_path):
    folder = str(tmp_path / "in")
    files = {
        "accounts.csv/part-0.csv": ["id,name"] + [f"a{i},'name {i}'" for i in range(3000)],
        "accounts.csv/part-1.csv": ["id,name"] + [f"b{i},x" for i in range(1500)] + ["", "b-last,y"],
        "cases.csv": ["id,subject"] + [f"c{i},'it''s {i}'" for i in range(2500)],
        "readme.txt": ["not data"],
    }
    for name, rows in files.items():
        _write(folder, name, rows)
    return folder, files


@pytest.mark.parametrize("limit", [lines_mod.BROADCAST_SPLIT_LIMIT, 0])
def test_lines_are_numbered_across_splits(spark, load_dir, monkeypatch, limit):
    folder, files = load_dir
    monkeypatch.setattr(lines_mod, "BROADCAST_SPLIT_LIMIT", limit)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small splits, so every file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = lines_mod.read_load_directory(spark, folder, root="load")
        assert lines_mod.split_bound(spark.read.text(f"{folder}/*")) > len(files)
        got = {(r["file_path"], r["line_no"], r["raw"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(f"load/{name}", i, raw) for name, rows in files.items() for i, raw in enumerate(rows, start=1)}
    assert got == want
    assert df.count() == sum(len(rows) for rows in files.values())


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,name\r\n1,one\rtwo\r\n\n2,x")
    got = lines_mod.read_load_directory(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["raw"]) for r in got] == [(1, "id,name\r"), (2, "1,one\rtwo\r"), (3, ""), (4, "2,x")]


def test_chunks_of_similar_file_names_stay_apart(spark, tmp_path):
    files = {f"load/{name}.csv/{part}": ["id", *(f"{name} {i}" for i in range(5)), ""] for name in ("a b", "a_b", "a%b") for part in ("x=1", "x_1")}
    chunks = rechunk_csv(lines_frame(spark, files), 2)
    write_chunks(chunks, str(tmp_path / "chunks"))
    written = spark.read.text(str(tmp_path / "chunks"))
    assert sorted(map(tuple, written.select("source", "chunk", "value").collect())) == sorted(map(tuple, chunks.collect()))
    assert len(list((tmp_path / "chunks").glob("*/*/*.txt"))) == 2 * len(files)

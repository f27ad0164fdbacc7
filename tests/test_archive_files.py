"""Listing and decoding raw profile files written by the test itself.

The files hold made-up profiles encoded as JSON, read back with a JSON
decoder; one file is deliberately corrupt and one is a partial upload.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa

from aerostrata.sources.archive_files import (_decode_batches
                                              )


def _write(folder, name, payload):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(payload)


def _json_decoder(raw: bytes) -> dict:
    return json.loads(raw.decode("utf-8"))


def test_files_are_decoded_in_small_groups():
    """A task that reads many files hands on the first ones before it decodes the last."""
    seen = []
    content = json.dumps({"pressure": [0.5] * 40_000}).encode()  # made up, 200 kB
    whole = pa.RecordBatch.from_pydict({"file_id": range(30), "path": ["p"] * 30, "length": [1] * 30,
                                        "modified_at": [None] * 30, "content": [content] * 29 + [None]})
    parts = _decode_batches(lambda raw: seen.append(1) or _json_decoder(raw))(iter([whole]))
    first = next(parts)
    assert len(seen) == first.num_rows <= 6
    rest = list(parts)
    assert [k for part in [first, *rest] for k in part.column("file_id").to_pylist()] == list(range(30))
    assert rest[-1].column("pressure").to_pylist()[-1] is None


def test_csv_files_round_trip_through_the_line_parser(spark, tmp_path):
    from aerostrata.sources.csv_lines import classify_lines, read_csv_lines, typed_rows
    from aerostrata.schema import CSV_HEADER
    folder = tmp_path / "exports"
    folder.mkdir()
    # made-up export: a byte-order mark, CRLF endings, a repeated header, a
    # blank line, 'nan', padded fields, '888.0' and one short line
    text = ("﻿" + CSV_HEADER + "\r\n"
            "100.5,150.0,0.01,1.0,2.0,6.0,1422748800.5,,,888.0,o,2015-02-01 00:00:00.5\r\n"
            "\r\n" + CSV_HEADER + "\r\n"
            " 101.0 , nan ,0.009,1.0,2.0,6.0,1422748801.0,101.0,1e11,888,o,2015-02-01 00:00:01\r\n"
            "1,2,3\r\n")
    (folder / "export_000.csv").write_bytes(text.encode("utf-8"))
    lines = read_csv_lines(spark, str(folder))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5, 6]
    kinds = {r.line_no: r.kind for r in classify_lines(lines).collect()}
    assert kinds == {1: "header", 2: "data", 3: "blank", 4: "header", 5: "data", 6: "bad"}
    rows = {r.line_no: r for r in typed_rows(classify_lines(lines)).collect()}
    assert rows[2].orbit == 888 and rows[2].alt_den is None
    assert str(rows[2].datetime) == "2015-02-01 00:00:00.500000"
    assert rows[5].alt_temp == 101.0 and rows[5].temp is None and rows[5].density == 1e11


def test_csv_lines_keep_their_numbers_across_blocks(spark, tmp_path):
    from aerostrata.sources.csv_lines import read_csv_lines
    wanted = {}
    for name, count in (("a.csv", 3000), ("b c+d.csv", 1), ("d.csv", 700)):
        own = ["" if k % 7 == 3 else f"line {k} of {name}" + "\r" * (k % 2) for k in range(count)]
        (tmp_path / name).write_bytes(("\n".join(own) + "\n").encode())
        wanted |= {(name, k + 1): line for k, line in enumerate(own)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(wanted) and {(r.file_name, r.line_no): r.line for r in rows} == wanted

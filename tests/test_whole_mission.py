"""The atlas, the common altitude grid and the rebuild from raw files."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from aerostrata.functions.batches import BATCH_BYTES
from aerostrata.plans import climatology, raw_archive
from aerostrata.sources import archive_files
from aerostrata.sources.archive_files import decode_json


@pytest.mark.parametrize("y_axis, single", [("alt_temp", climatology.climatology_grid),
                                            ("pressure", climatology.climatology_grid_pressure)])
def test_atlas_holds_the_single_grids(spark, sf_small, y_axis, single):
    atlas = climatology.climatology_atlas(spark, sf_small, orbits=(701, 999)).toPandas()
    own = atlas[(atlas.x_axis == "lon") & (atlas.y_axis == y_axis)]
    want = single(spark, sf_small).toPandas().sort_values(["x_bin", "y_bin"], ignore_index=True)
    got = own.sort_values(["x_bin", "y_bin"], ignore_index=True)[want.columns]
    assert len(want)
    pd.testing.assert_frame_equal(got, want, rtol=1e-9)


def test_json_decoder_keeps_nothing_of_a_broken_file():
    # A made-up file with a missing temperature and one longitude for all levels.
    whole = json.dumps({"temp": [[100.0, None], [101.0, 180.0]], "pressure": [0.01, 0.009],
                        "location_info": [[[100.0, 101.0], [1, 2], 30.0, None, [5, 6]]]}).encode()
    read = decode_json(whole)
    assert math.isnan(read["temp"][0][1]) and read["density"] is None
    assert read["location"]["lon"] == 30.0 and math.isnan(read["location"]["lst"])
    for broken in (whole[:-3], b"", b"[1]"):
        with pytest.raises(ValueError):
            decode_json(broken)


def test_decoded_table_has_a_row_for_every_listed_file(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_profile_files.parquet").toPandas()
    listed = raw[raw.path.str.contains(r"temperature_profiles_v01r00/[^/]*$")].set_index("file_id")
    got = raw_archive.decode_archive_files(spark, sf_small).toPandas().set_index("file_id")
    assert sorted(got.index) == sorted(listed.index) and len(got)
    for file_id, row in got.iterrows():
        try:
            temp = decode_json(bytes(listed.content[file_id]))["temp"]
        except ValueError:
            assert row.drop(["path", "length", "modified_at"]).isna().all()
            continue
        if temp is None:
            assert row.temp is None
        else:
            np.testing.assert_array_equal(np.array(row.temp, float), [t for _, t in temp])


def test_tasks_receive_few_files_at_a_time(spark, tmp_path, monkeypatch):
    # 30 made-up files of 200 kB, read by one task.
    content = json.dumps({"pressure": [0.5] * 40_000}).encode()
    rows = [(k, f"/a/temperature_profiles_v01r00/temp_{700 + k}in_v01r00.sav", len(content), None, content)
            for k in range(30)]
    spark.createDataFrame(rows, "file_id long, path string, length long, modified_at timestamp, "
                          "content binary").coalesce(1).write.parquet(f"{tmp_path}/raw_profile_files.parquet")
    noted, split = tmp_path / "received", archive_files.split_by_size

    def noting(batches, column):
        for batch in batches:
            with noted.open("a") as out:
                print(batch.num_rows, file=out)
            yield from split([batch], column)

    monkeypatch.setattr(archive_files, "split_by_size", noting)
    before = spark.conf.get(BATCH_BYTES, None)
    decoded = raw_archive.decode_archive_files(spark, str(tmp_path))
    assert decoded.where("size(pressure) = 40000").count() == 30
    received = [int(line) for line in noted.read_text().split()]
    assert sum(received) == 30 and max(received) <= 6
    assert spark.conf.get(BATCH_BYTES, None) == before

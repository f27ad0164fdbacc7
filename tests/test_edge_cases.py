"""Rows at the edges of what the jobs accept. All values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from aerostrata.operators.robust import sigma_clip
from aerostrata.plans.csv_load import load_sample_csv, quarantined_lines
from aerostrata.session import work_dir
from aerostrata.sources.csv_lines import classify_lines
from pyspark.sql import functions as F


def clipped_directly(values):
    rounds, kept = 0, np.array(values)
    while len(kept) > 1:
        inside = kept[np.abs(kept - kept.mean()) <= 3 * kept.std(ddof=1)]
        if len(inside) == len(kept):
            break
        rounds, kept = rounds + 1, inside
    return rounds, kept


def test_clipping_goes_on_until_nothing_is_left_to_remove(spark):
    values = [0.0, 1.0] * 10 + [float(8 * 1.9 ** k) for k in range(14)]
    rounds, kept = clipped_directly(values)
    assert rounds > 8
    row = sigma_clip(spark.createDataFrame([(1, v) for v in values], "bin int, temp double"), ["bin"]).first()
    assert (row.rounds, row.kept, row.removed) == (rounds, len(kept), len(values) - len(kept))
    assert row.clipped_mean == pytest.approx(kept.mean())


def test_csv_lines_at_the_edges(spark):
    fields = ",".join(["1.0"] * 9)
    lines = [f"{fields},2100000000,i,2020-01-01 00:00:00\r", f"{fields},3000000000,i,2020-01-01 00:00:00",
             "\r\r", "\r"]
    frame = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines)],
                                  "file_name string, line_no int, line string")
    kinds = [r.kind for r in classify_lines(frame).orderBy("line_no").collect()]
    assert kinds == ["data", "bad", "bad", "blank"]
    for kept in (0, 1):  # an export without bad lines, then one without good ones
        root, out = work_dir(spark, "export"), work_dir(spark, "load")
        frame.where(F.col("line_no") == kept).write.parquet(f"{root}/csv_lines.parquet")
        assert load_sample_csv(spark, root, out).count() == 1 - kept
        assert quarantined_lines(spark, out).count() == kept

"""Every query with reference SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from aerostrata.plans import (
                              csv_load)


def test_csv_load_quarantines_every_rejected_line(spark, sf_mid, tmp_path):
    from aerostrata.plans.csv_load import csv_validation_report, quarantined_lines
    out = str(tmp_path / "load")
    loaded = csv_load.load_sample_csv(spark, sf_mid, out_dir=out)
    bad = quarantined_lines(spark, out)
    report = csv_validation_report(spark, sf_mid).agg({"good_lines": "sum", "bad_lines": "sum"}).first()
    assert loaded.count() == report["sum(good_lines)"]
    assert bad.count() == report["sum(bad_lines)"]
    assert bad.where("reason IS NULL OR line IS NULL").count() == 0

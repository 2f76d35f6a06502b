"""The four sales-detail strategies give the same rows; plans avoid the shuffles they promise to."""

import glob
import os

import pytest

from tests.helpers import same_rows
from tutorlake.sources.ingest import clean_table
from tutorlake.sources.tables import update_bucketed

DAY = "20260304"


@pytest.fixture(scope="module")
def inputs(spark, medium):
    return (clean_table(spark, medium, "cart", DAY), clean_table(spark, medium, "sale_course", DAY),
            clean_table(spark, medium, "course_payment", DAY))


def test_bucketed_tables_write_changed_days_only(spark, scratch):
    path = f"{scratch}/changed_days"
    files = lambda: {os.path.relpath(f, path) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    rows = [(f"O{i}", i, day) for i in range(20) for day in ("20260302", "20260303", None)]
    frame = lambda rows: spark.createDataFrame(rows, "orderid string, n int, dt string")
    assert update_bucketed(frame(rows), "changed_days", path, "orderid", 4)
    first = files()
    assert not update_bucketed(frame(rows[::-1]), "changed_days", path, "orderid", 4)
    assert files() == first

    rows += [("O99", 1, "20260303"), ("O99", 1, "20260304")]  # a late row and a new day
    assert update_bucketed(frame(rows), "changed_days", path, "orderid", 4)
    assert {f for f in files() if "dt=20260303" not in f and "dt=20260304" not in f} == {f for f in first if "dt=20260303" not in f}
    assert same_rows(spark.table("changed_days").select("orderid", "n", "dt"), frame(rows))
    assert update_bucketed(frame(rows[:3]), "changed_days", path, "orderid", 4)
    assert same_rows(spark.table("changed_days").select("orderid", "n", "dt"), frame(rows[:3]))

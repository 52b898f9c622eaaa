"""CSV files, their raw copies and what tells them apart. The records are made up for the test."""

import glob
import tempfile

import pytest

from quarry.sources.csv import HeaderMismatch, read_text_csv
from quarry.sources.files import copy_files, reconcile_files
from quarry.sources.sinks import write_csv

ROWS = [('a "quoted", part', "  padded "), ("two\nlines", ""), ("é", "\\"), ("same", "same"), ("same", "same")]


@pytest.fixture
def copied(spark):
    path = f"{tempfile.mkdtemp(prefix='files-test-')}/export"
    write_csv(spark.createDataFrame(ROWS, "x string, y string").coalesce(1), path)
    copy_files(spark, path, ["x", "y"], f"{path}-copy")
    records, files = (spark.read.parquet(f"{path}-copy/{name}") for name in ("records", "files"))

    def compare(changed=records):
        return reconcile_files(spark, path, ["x", "y"], changed, files).first()

    return path, records, compare


def test_values_come_back_after_the_byte_order_mark(spark, copied):
    (file,) = glob.glob(f"{copied[0]}/*.csv")
    with open(file, "rb") as data:
        assert data.read(7) == b"\xef\xbb\xbfx,y\n"
    assert [tuple(r) for r in read_text_csv(spark, copied[0], ["x", "y"]).collect()] == ROWS
    with pytest.raises(HeaderMismatch):
        copy_files(spark, copied[0], ["y", "x"], f"{copied[0]}-other")


def test_lost_changed_and_repeated_records(copied):
    _, records, compare = copied
    assert tuple(compare()) == (5, 5, True, 0, 0, 0, True)
    assert sorted(r.record for r in records.collect()) == [2, 3, 4, 5, 6]
    assert tuple(compare(records.where("record != 3"))) == (5, 4, True, 1, 0, 1, False)
    assert tuple(compare(records.unionByName(records.where("record = 5")))) == (5, 6, True, 0, 1, 1, False)
    assert tuple(compare(records.replace("é", "e"))) == (5, 5, True, 0, 0, 2, False)
    assert tuple(compare(records.limit(0))) == (5, 0, True, 5, 0, 5, False)


def test_changed_and_missing_files(spark, copied):
    path, records, compare = copied
    (file,) = glob.glob(f"{path}/*.csv")
    with open(file, "rb") as data:
        own = data.read()
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    for changed in (own.replace(b"padded", b"packed"), own.replace(b"x,y", b"x,z")):
        with open(file, "wb") as data:
            data.write(changed)
        # the local file system keeps a checksum beside each file that Spark wrote
        jvm.FileSystem.getLocal(spark.sparkContext._jsc.hadoopConfiguration()).setVerifyChecksum(False)
        got = compare()
        assert not got.digest_matches and not got.matches and got.missing_numbers == 0
    write_csv(spark.createDataFrame(ROWS[:0], "x string, y string"), path)
    assert tuple(compare()) == (0, 5, False, 0, 0, 5, False)
    assert not reconcile_files(spark, f"{path}-gone", ["x", "y"], records, spark.read.parquet(f"{path}-copy/files")).first().matches

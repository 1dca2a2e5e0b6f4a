"""Versions of a published table: what stays readable, and what readers keep alive."""

import os

import pytest

from checkmart import jobs
from checkmart.sources.lake import PublishedTable
from tests.conftest import assert_same_rows, data_root


def test_one_version_a_month(spark, tmp_path):
    found = jobs.expire_table_versions(spark, data_root("sf0.001"), str(tmp_path))
    assert_same_rows(found, jobs.EXPIRE_TABLE_VERSIONS_SQL, data_root("sf0.001"))
    assert len([f for f in os.listdir(tmp_path / "check_rows") if f.startswith("v=")]) == min(3, found.count())


def test_a_begun_read_outlives_its_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "t", keep=2)
    first = table.publish(spark.range(1))
    with table.reading(first) as rows:
        others = [table.publish(spark.range(n)) for n in (2, 3)]
        assert table.versions() == others
        with pytest.raises(FileNotFoundError), table.reading(first):
            pass
        assert rows.count() == 1
    table.expire()
    assert not (tmp_path / "t" / first).exists()
    with table.reading() as rows:
        assert rows.count() == 3


def test_a_failed_publication_keeps_the_last_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "t", keep=1)
    table.publish(spark.range(4))
    with pytest.raises(Exception, match="broken"):
        table.publish(spark.range(2).selectExpr("raise_error('broken') as id"))
    with table.reading() as rows:
        assert rows.count() == 4


def test_versions_of_another_publisher_stay(spark, tmp_path):
    old = PublishedTable(spark, str(tmp_path), "t", keep=1)
    kept = old.publish(spark.range(1))
    PublishedTable(spark, str(tmp_path), "t", keep=1).publish(spark.range(2))
    assert (tmp_path / "t" / kept).exists()

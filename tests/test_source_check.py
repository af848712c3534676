"""The check of a data source: folders and catalogs, missing parts, and errors that are no absence."""

from __future__ import annotations

import os

import duckdb
import pytest

from clientele import schemas
from clientele.plans import audit
from clientele.session import new_work_dir
from clientele.sources.collections import Catalog, Tables

from .conftest import rows_of_spark, sf_dir


def expected(folder: str) -> list[tuple]:
    con, rows = duckdb.connect(), []
    for name, fields in schemas.JOB_FIELDS.items():
        path = f"{folder}/{name}.parquet"
        if not os.path.exists(path):
            rows += [(name, field, False, 0, 0) for field in fields]
            continue
        have = {r[0] for r in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()}
        for field in fields:
            n, filled = con.execute(f"SELECT count(*), count({field if field in have else 'NULL'}) "
                                    f"FROM read_parquet('{path}')").fetchone()
            rows.append((name, field, field in have, n, n - filled))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_files_and_catalog_give_the_same(spark, sf):
    folder = sf_dir(sf)
    want = expected(folder)
    assert len(want) == 34
    assert rows_of_spark(audit.source_check(spark, folder)) == want
    place = new_work_dir(spark, "catalog")
    spark.sql(f"CREATE DATABASE crm LOCATION '{place}'")
    try:
        for name in schemas.JOB_FIELDS:
            if os.path.exists(f"{folder}/{name}.parquet"):
                spark.read.parquet(f"{folder}/{name}.parquet").write.saveAsTable(f"crm.{name}")
        source = Catalog(spark, "crm")
        assert rows_of_spark(audit.check_source(source)) == want
        assert rows_of_spark(source.read("brands", schemas.BRANDS)) == rows_of_spark(
            Tables(spark, folder).read("brands", schemas.BRANDS))
        assert source.read("tags", schemas.ID_ONLY, missing_ok=True).count() == 0
        with pytest.raises(LookupError):
            source.read("tags", schemas.ID_ONLY)
    finally:
        spark.sql("DROP DATABASE crm CASCADE")


def test_each_collection_has_its_own_options(spark):
    folder = new_work_dir(spark, "csv").removeprefix("file:")
    os.makedirs(folder)
    for name, text in (("brands", "_id;name\n1;a\n2;\n"), ("deals", "_id,name\n1,x\n")):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    source = Tables(spark, folder, "csv", {"header": "true"}, {"brands": {"sep": ";"}})
    found = {r[:2]: r[2:] for r in rows_of_spark(audit.check_source(source))}
    assert found["brands", "name"] == (True, 2, 1) and found["deals", "_id"] == (True, 1, 0)
    assert found["tags", "_id"] == (False, 0, 0) and found["customers", "status"] == (False, 0, 0)


def test_a_broken_collection_is_no_missing_one(spark):
    folder = new_work_dir(spark, "broken").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/brands.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="brands.parquet"):
        audit.source_check(spark, folder).collect()

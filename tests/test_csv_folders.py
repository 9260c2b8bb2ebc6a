"""Folders of delivered CSV files: reading in splits, the refresh from them, stored exports."""

from __future__ import annotations

import os

import pytest

from claimlake.plans import jobs, layers
from claimlake.sources import csv_files, feeds
from claimlake.sources.store import CatalogStore, PathStore
from claimlake.specs import RAW_CLAIM_HEADER_ALIASES, RAW_CLAIMS_TABLE


def rows(df, without=("SYSTEM_TIMESTAMP",)):
    return sorted(map(tuple, df.drop(*without).collect()), key=str)


def write_files(lines, folder):
    """Each delivered file as one CSV file, all of them in one folder."""
    os.makedirs(folder)
    files: dict[str, list[str]] = {}
    for r in lines.orderBy("FILE_NAME", "LINE_NO").collect():
        files.setdefault(r.FILE_NAME, []).append(r.LINE)
    for i, (name, texts) in enumerate(files.items()):
        with open(os.path.join(folder, f"{i}-{os.path.basename(name)}"), "w", encoding="utf-8", newline="") as out:
            out.writelines(f"{t}\n" for t in texts)


@pytest.fixture(scope="module")
def delivered(spark, data_root, tmp_path_factory):
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("delivered"))
    write_files(feeds.claim_lines(spark, source), f"{root}/claims")
    write_files(feeds.contract_lines(spark, source), f"{root}/contracts")
    return source, root


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_raw_rows_do_not_depend_on_the_splits(spark, delivered, split):
    source, root = delivered
    want, rejected = layers.parse_raw(feeds.claim_lines(spark, source), RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES)
    want, missing = rows(want), sorted(r.MISSING_COLUMNS for r in rejected.collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = csv_files.read_lines(spark, f"{root}/claims")
        if split == "700b":
            assert lines.select("LINE_NO.SPLIT").distinct().count() > 10
        got, rejected = layers.parse_raw(lines, RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES)
        assert rows(got) == want
        assert sorted(r.MISSING_COLUMNS for r in rejected.collect()) == missing
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_differ_in_header_order_and_marks(spark, tmp_folder):
    # Made-up files: a byte-order mark, Windows line ends, another order, a missing column.
    files = {
        "a.csv": "﻿SOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRACT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE\r\n"
                 "s,CL_1,c,7,1,01.02.2020,1.5,\r\n\r\n",
        "b.csv": "CLAIM_ID,SOURCE_SYSTEM,CONTRACT_SOURCE_SYSTEM,CONTRAT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE\nCL_2,s,\"c,d\",8",
        "c.csv": "CLAIM_ID,SOURCE_SYSTEM\nCL_3,s\n",
        "d.csv": "",
    }
    for name, text in files.items():
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    got, rejected = layers.parse_raw(csv_files.read_lines(spark, tmp_folder), RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES)
    assert rows(got) == [("s", "CL_1", "c", "7", "1", "01.02.2020", "1.5", None), ("s", "CL_2", "c,d", "8", None, None, None, None)]
    (bad,) = rejected.collect()
    assert bad.FILE_NAME.endswith("/c.csv") and bad.MISSING_COLUMNS.startswith("CONTRACT_SOURCE_SYSTEM,CONTRAT_ID")


def test_full_refresh_lists_rejected_files(spark, delivered, tmp_folder):
    source, _ = delivered
    store = PathStore(tmp_folder)
    jobs.full_refresh(spark, source, store)
    _, rejected = layers.parse_raw(feeds.claim_lines(spark, source), RAW_CLAIMS_TABLE, RAW_CLAIM_HEADER_ALIASES)
    assert rows(store.read(spark, "10_raw", "rejected_CLAIM")) == rows(rejected)


def test_stopped_catalog_write_keeps_the_old_rows(spark, tmp_folder):
    from pyspark.sql import functions as F

    store = CatalogStore(location=f"{tmp_folder}/wh", sidecar_base=f"{tmp_folder}/sc")
    store.prepare(spark, ["10_raw"])
    store.write(spark.range(5), "10_raw", "stopped_table")
    with pytest.raises(Exception):
        store.write(spark.range(9).where(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped by the test"))).isNull()), "10_raw", "stopped_table")
    assert store.read(spark, "10_raw", "stopped_table").count() == 5
    store.write(store.read(spark, "10_raw", "stopped_table").where("id < 2"), "10_raw", "stopped_table")
    assert store.read(spark, "10_raw", "stopped_table").count() == 2

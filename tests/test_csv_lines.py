"""Parsing delivered CSV files held one physical line per row."""

from __future__ import annotations

from pyspark.sql import functions as F
from claimlake.sources import csv_lines

HEADER = "SOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRAT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE"

# Made-up delivered files exercising every line rule.
LINES = [
    ("a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("a.csv", 2, 'S3,CL_1,C3,99000001,"1",01.01.2020,"1,5",01.01.2020 10:00\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, HEADER + "\r"),
    ("a.csv", 5, "S3,CL_2,,  7 ,\"\",02.01.2020\r"),
    ("a.csv", 6, "S3,CL_3,C3,8,2,03.01.2020,5,03.01.2020 10:00,EXTRA\r"),
    ("b.csv", 1, '"CLAIM_ID","CONTRACT_ID",SOURCE_SYSTEM,CONTRACT_SOURCE_SYSTEM,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE,CURRENCY'),
    ("b.csv", 2, "RX_9,123,S4,C4,2,04.01.2020,9,04.01.2020 11:00,EUR"),
    ("c.csv", 1, "SOURCE_SYSTEM,CLAIM_ID,CONTRAT_ID"),
    ("c.csv", 2, "S,CL_5,5"),
    ("d.csv", 1, HEADER),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "FILE_NAME string, LINE_NO bigint, LINE string")


def test_malformed_lines(spark):
    got = sorted(
        (r.FILE_NAME, r.LINE_NO, r.KIND, r.FIELDS, r.EXPECTED)
        for r in csv_lines.malformed_lines(_lines(spark)).collect()
    )
    assert got == [
        ("a.csv", 3, "BLANK", None, 8),
        ("a.csv", 4, "REPEATED_HEADER", None, 8),
        ("a.csv", 5, "SHORT", 6, 8),
        ("a.csv", 6, "LONG", 9, 8),
    ]


def test_open_quotes_line_separators_and_very_many_quotes(spark):
    many = ",".join(['"a,b"'] * 20_000)
    lines = ['a,"b,c', '"x ,y",z', '"\x85"', '""', 'a"b,c"d,e', many]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in frame.select("i", csv_lines.parse_fields(F.col("line")).alias("f")).collect()}
    assert [got[i] for i in range(5)] == [["a", '"b,c'], ["x ,y", "z"], ["\x85"], [None], ['a"b,c"d', "e"]]
    assert got[5] == ["a,b"] * 20_000

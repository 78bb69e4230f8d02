"""Readers and writers: workbook releases, CSV releases, declared schemas, sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from edrates.plans.clean import clean_sites
from edrates.plans.site_registry import register_sites, with_site_ids
from edrates.sources import read_csv_extract, read_extract, write_table
from edrates.sources.workbooks import read_workbooks, sheet_rows
from tests.workbook_fixture import workbook_bytes

HEADER = ["AreaCode", "AreaName", "AreaType", "EstimatedPopulation", "AreaSqKm", "PopulationDensity"]


def _folder(files: dict[str, bytes]) -> str:
    d = tempfile.mkdtemp(prefix="wb-")
    for name, data in files.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(data)
    return d


def test_sheet_rows_reads_shared_and_inline_strings():
    rows = [["title"], HEADER, ["S1", "Board, One", "Health board", 100.5, None, "*"]]
    for shared in (True, False):
        got = sheet_rows(workbook_bytes({"Notes": [["x"]], "Data": rows}, shared), "Data")
        assert got[1] == HEADER
        assert got[2] == ["S1", "Board, One", "Health board", "100.5", None, "*"]


def test_read_workbooks_types_and_nulls(spark):
    # two made-up releases of the area table, with a title row above the header
    a = workbook_bytes({"Data": [["Area table"], HEADER,
                                 ["S1", "North", "Health board", 1000, 10.0, 100.0],
                                 ["C1", "Town", "Council area", 500, "*", None]]})
    b = workbook_bytes({"Data": [["Area table"], HEADER, ["S2", "South", "Health board", 2000, 20.0, 100.0]]},
                       shared=False)
    folder = _folder({"r1.xlsx": a, "r2.xlsx": b, "notes.txt": b"ignored"})
    df = read_workbooks(spark, folder, "area_density", "Data", skip=1)
    rows = {r["AreaCode"]: r for r in df.collect()}
    assert set(rows) == {"S1", "C1", "S2"}
    assert rows["S1"]["EstimatedPopulation"] == 1000.0
    assert rows["C1"]["AreaSqKm"] is None and rows["C1"]["PopulationDensity"] is None
    assert dict(df.dtypes)["EstimatedPopulation"] == "double"


def test_read_workbooks_by_position(spark):
    wb = workbook_bytes({"S": [["code", "type", "x", "pop"], ["S1", "Health board", "n", 7]]})
    folder = _folder({"a.xlsx": wb})
    df = read_workbooks(spark, folder, "area_density", 1,
                        columns=["AreaCode", "AreaType", "unused", "EstimatedPopulation"])
    r = df.first()
    assert (r["AreaCode"], r["AreaType"], r["EstimatedPopulation"], r["AreaName"]) == (
        "S1", "Health board", 7.0, None)


def test_csv_site_list_round_trip(spark):
    # a made-up site list with the awkward cells of the published file
    text = ('TreatmentLocationCode,HB,TreatmentLocationName,TreatmentLocationPostcode,'
            'CurrentDepartmentType,FileType,Comments,Status\n'
            'A1,B1,"General  Hospital, Annexe ",AB1 2CD,Type 1,Episode,None,Open\n'
            'A2,B1,Minor Unit,AB1 3CD,Type 3,Aggregate,,Closed\n')
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "sites.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    sites = clean_sites(read_csv_extract(spark, path, "ae_sites")).orderBy("site_code").collect()
    assert sites[0]["name"] == "General Hospital, Annexe"
    assert sites[0]["comments"] == "None" and sites[1]["comments"] is None
    assert [s["is_open"] for s in sites] == [True, False]


def test_csv_files_may_order_their_columns_differently(spark):
    # made-up lookup rows; the second file lacks a column and has one too many
    d = tempfile.mkdtemp(prefix="csv+ ")
    for name, text in {"a": "DataZone,HB,CA,SIMD2020V2CountryQuintile\nZ1,B1,C1,3\n", "c": "",
                       "b": 'SIMD2020V2CountryQuintile,Note,HB,DataZone\n*,x,"B ""2"", é",Z2\n5,y, B3,Z3\n'}.items():
        with open(os.path.join(d, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = {tuple(r) for r in read_csv_extract(spark, d, "zone_lookup").collect()}
    assert rows == {("Z1", "B1", "C1", 3), ("Z2", 'B "2", é', None, None), ("Z3", " B3", None, 5)}


def test_site_ids_last(spark):
    """Made-up sites: loads in order give the same ids as one load, and known sites keep theirs."""
    sites = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2), ("A", 3), ("d", 3)], "TreatmentLocation string, first_month int")
    base = tempfile.mkdtemp(prefix="registry-")
    once = {tuple(r) for r in register_sites(f"{base}/once", 0, sites).collect()}
    for load in range(4):
        ids = register_sites(f"{base}/monthly", load, sites.where(F.col("first_month") <= min(load + 1, 3)))
    assert {tuple(r) for r in ids.collect()} == once == {(1, "a"), (2, "b"), (3, "c"), (4, "A"), (5, "d")}
    table = spark.createDataFrame([("d",), ("x",)], "TreatmentLocation string")
    assert {tuple(r) for r in with_site_ids(table, ids).collect()} == {("d", 5), ("x", None)}


def test_write_table_never_overwrites(spark, sf0001):
    df = read_extract(spark, sf0001, "area_density")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    write_table(df, out)
    assert spark.read.parquet(out).count() == df.count()
    with pytest.raises(Exception):
        write_table(df, out)


def test_declared_schema_prunes_and_pushes_filters(spark, sf0001):
    df = read_extract(spark, sf0001, "ae_timing").where(F.col("Month") == 202001).select("HBT")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Month), EqualTo(Month,202001)]" in plan
    assert "ReadSchema: struct<Month:int,HBT:string>" in plan

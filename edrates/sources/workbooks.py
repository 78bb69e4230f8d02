"""Load folders of spreadsheet workbook releases (``.xlsx``) as typed tables.

Each workbook is one file; the ``binaryFile`` source spreads the files of a
release folder over tasks and each task reads its workbooks' sheet XML with
``zipfile`` and ``xml.etree`` (shared and inline strings, numbers, booleans).
Rows above the header are skipped, columns are matched to the declared schema
by header text or by position, and values are cast with ``try_cast``; text
such as ``*`` in a numeric column becomes null.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from edrates.schemas import SCHEMAS
from edrates.session import new_output_dir
from edrates.sources.sinks import write_table

_M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def sheet_rows(content: bytes, sheet: str | int = 1) -> list[list[str | None]]:
    """Cell texts of one sheet, row by row (``sheet`` is a name or a 1-based index)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_M}si")]
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{_R}id")) for s in wb.iter(f"{_M}sheet")]
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG}Relationship")}
        if isinstance(sheet, int):
            rid = sheets[sheet - 1][1]
        else:
            rid = dict(sheets)[sheet]
        target = rels[rid].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{_M}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.iter(f"{_M}c")):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find(f"{_M}v")
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                cells[idx] = _text(c)
            elif kind == "b" and v is not None:
                cells[idx] = "TRUE" if v.text == "1" else "FALSE"
            else:
                cells[idx] = v.text if v is not None else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbooks of a folder: path, content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def parse_workbooks(files: DataFrame, name: str, sheet: str | int = 1, skip: int = 0, columns: Sequence[str] | None = None,
                    null_tokens: Sequence[str] = ("*", ":")) -> DataFrame:
    """Read every workbook in ``files`` (path, content) into table ``name``'s declared schema.

    ``skip`` rows are dropped above the header row.  With ``columns`` the sheet
    columns are taken by position and named by that list; otherwise header
    texts are matched to the declared column names.  A ``release`` column gives
    the source file of each row.  A task holds the rows of one workbook at a time.
    """
    schema = SCHEMAS[name]
    fields = [f.name for f in schema.fields]
    positional = list(columns) if columns else None
    raw_schema = StructType([StructField("release", StringType()), StructField("row_number", IntegerType())]
                            + [StructField(f, StringType()) for f in fields])

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)[skip:]
                if not rows:
                    continue
                names = positional or [(h or "").strip() for h in rows[0]]
                where = {n: i for i, n in enumerate(names) if n in fields}
                out = []
                for k, r in enumerate(rows[1:], start=1):
                    if any(v not in (None, "") for v in r):
                        places = (where.get(f) for f in fields)
                        out.append((path, k, *[r[i] if i is not None and i < len(r) else None for i in places]))
                yield pd.DataFrame(out, columns=[f.name for f in raw_schema.fields])

    text = files.mapInPandas(parse, raw_schema)
    cols = [F.col("release"), F.col("row_number")]
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() != "string":
            cleaned = F.when(F.trim(c).isin(list(null_tokens)), None).otherwise(F.trim(c))
            c = cleaned.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def read_workbooks(spark: SparkSession, folder: str, name: str, sheet: str | int = 1,
                   skip: int = 0, columns: Sequence[str] | None = None,
                   null_tokens: Sequence[str] = ("*", ":"), glob: str = "*.xlsx") -> DataFrame:
    """The workbooks of a folder as one table; see ``parse_workbooks``."""
    return parse_workbooks(workbook_files(spark, folder, glob), name, sheet, skip, columns, null_tokens)


def load_workbook_releases(density_files: DataFrame, indicator_files: DataFrame, density_sheet: str | int = 1,
                           indicator_sheet: str | int = 1, skip: int = 0) -> dict[str, DataFrame]:
    """Load the workbooks (path, content) of both reference tables and write each as a typed table; returns the written tables."""
    loaded = {}
    for name, files, sheet in (("area_density", density_files, density_sheet), ("zone_indicators", indicator_files, indicator_sheet)):
        rows = parse_workbooks(files, name, sheet, skip)
        table = write_table(rows, new_output_dir(files.sparkSession, f"{name}-release"))
        loaded[name] = files.sparkSession.read.schema(rows.schema).parquet(table)
    return loaded

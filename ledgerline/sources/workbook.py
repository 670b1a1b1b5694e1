"""Decode landed ``.xlsx`` workbooks into the cell-grid schema, on the executors.

``binaryFile`` lists and reads the files; ``mapInPandas`` decodes each file's
bytes with the standard library (an ``.xlsx`` is a zip of XML parts), so the
work is spread over tasks by file and nothing passes through the driver. Each
sheet becomes rectangular rows of strings: a missing cell is ``''`` and rows
keep their sheet position in ``row_idx``. A file that cannot be decoded yields
one row with ``error`` set and no cells, so a bad file is reported, not fatal.

A workbook is one zip and cannot be split, so one file is decoded by one task.
A task holds about one decoded workbook at a time, however many files it has;
all later operators work on the grid and scale by rows.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = (
    "agency_code string, source_path string, sheet_idx int, sheet_name string, row_idx long, cells array<string>, error string"
)
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_OUT_ROWS = 2_000  # sheet rows given back to Spark at once
_COL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(ref: str) -> tuple[int, int]:
    letters, digits = _COL.match(ref).groups()
    col = 0
    for ch in letters:
        col = col * 26 + (ord(ch) - 64)
    return col - 1, int(digits) - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.find("m:sheets", _NS):
        t = target[s.get(_REL)]
        out.append((s.get("name"), t.lstrip("/") if t.startswith("/") else f"xl/{t}"))
    return out


def _cell_value(c, shared: list[str]) -> str:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text(node) if node is not None else ""
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return ""
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return _number(v.text) if kind in (None, "n") else v.text


def _number(text: str) -> str:
    """The shortest decimal text of the same 64-bit float, without exponent or a fraction of zero."""
    number = format(Decimal(repr(float(text))), "f")
    number = number.rstrip("0").rstrip(".") if "." in number else number
    return "0" if number == "-0" else number


def decode_xlsx(content: bytes) -> list[tuple[int, str, int, list[str]]]:
    """(sheet_idx, sheet_name, row_idx, cells) for every row of every sheet of one workbook."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for sheet_idx, (name, part) in enumerate(_sheet_targets(z)):
            grid: dict[int, dict[int, str]] = {}
            width = 0
            for _, r in ET.iterparse(io.BytesIO(z.read(part))):
                if r.tag != f"{{{_NS['m']}}}row":
                    continue
                for c in r.findall("m:c", _NS):
                    col, row = _col_index(c.get("r"))
                    if value := _cell_value(c, shared):
                        grid.setdefault(row, {})[col] = value
                        width = max(width, col + 1)
                r.clear()
            for row in range(max(grid) + 1 if grid else 0):
                cells = grid.get(row, {})
                rows.append((sheet_idx, name, row, [cells.get(i, "") for i in range(width)]))
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["agency_code", "source_path", "sheet_idx", "sheet_name", "row_idx", "cells", "error"]
    out = []
    for batch in batches:
        for agency, path, content in zip(batch["agency_code"], batch["path"], batch["content"]):
            try:
                out += [(agency, path, *row, None) for row in decode_xlsx(bytes(content))]
            except Exception as exc:
                out.append((agency, path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
            while len(out) >= _OUT_ROWS:
                yield pd.DataFrame(out[:_OUT_ROWS], columns=columns)
                out = out[_OUT_ROWS:]
    if out:
        yield pd.DataFrame(out, columns=columns)


def decode_files(files: DataFrame) -> DataFrame:
    """Cell grid of every ``.xlsx`` file (``agency_code, path, content``) that is not an editor's lock file."""
    name = F.substring_index("path", "/", -1)
    return files.filter(F.lower(name).endswith(".xlsx") & ~name.startswith("~$")).mapInPandas(_decode_batches, GRID_SCHEMA)


def workbook_cell_scan(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Cell grid of every workbook under ``folder`` (recursively), plus ``agency_code`` from the path."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.regexp_extract("path", r"landing/([^/]+)/", 1).alias("agency_code"), "path", "content")
    )
    return decode_files(files)

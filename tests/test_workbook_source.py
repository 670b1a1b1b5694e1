"""Decoding .xlsx workbooks written here (contents made up for the test) into the cell grid."""

import tempfile
import zipfile
from pathlib import Path

import pandas as pd

from ledgerline.operators import structure as S
from ledgerline.sources import workbook
from ledgerline.sources.workbook import decode_xlsx, workbook_cell_scan

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet(rows):
    out = []
    for r, cells in rows:
        cs = "".join(cells)
        out.append(f'<row r="{r}">{cs}</row>')
    return f'<worksheet {MAIN}><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_xlsx(path: Path, sheets: dict[str, str], shared: list[str]):
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {MAIN} {REL}><sheets>{names}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="x"/>' for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{sst}</sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)


def test_decode_shared_inline_numbers_and_gaps(tmp_path):
    shared = ["SNAP Food Benefits APPLICATIONS", "Region", "Disposed", "Timely", "Percent", "TOTAL"]
    rows = [
        (1, ['<c r="A1" t="s"><v>0</v></c>']),
        (2, ['<c r="A2" t="s"><v>1</v></c>', '<c r="B2" t="s"><v>2</v></c>', '<c r="C2" t="s"><v>3</v></c>',
             '<c r="D2" t="s"><v>4</v></c>']),
        (3, ['<c r="A3" t="inlineStr"><is><t>01</t></is></c>', '<c r="B3"><v>1200</v></c>', '<c r="D3"><v>0.95</v></c>']),
        (5, ['<c r="A5" t="s"><v>5</v></c>']),
    ]
    p = tmp_path / "timeliness-jan-2024.xlsx"
    write_xlsx(p, {"Timeliness": _sheet(rows), "Notes": _sheet([(1, ['<c r="A1" t="inlineStr"><is><t>n</t></is></c>'])])}, shared)
    got = decode_xlsx(p.read_bytes())
    assert got[0] == (0, "Timeliness", 0, ["SNAP Food Benefits APPLICATIONS", "", "", ""])
    assert got[2] == (0, "Timeliness", 2, ["01", "1200", "", "0.95"])
    assert got[3] == (0, "Timeliness", 3, ["", "", "", ""])
    assert got[4][2:] == (4, ["TOTAL", "", "", ""])
    assert got[5] == (1, "Notes", 0, ["n"])


def test_scan_folder_into_grid_with_bad_file_reported(spark):
    root = Path(tempfile.mkdtemp(prefix="landing-")) / "landing" / "AGC9" / "timeliness"
    root.mkdir(parents=True)
    shared = ["SNAP Food Benefits APPLICATIONS", "SNAP Food Benefits REDETERMINATIONS", "Region", "Disposed", "Timely", "Percent"]
    hdr = ['<c r="A{r}" t="s"><v>2</v></c>', '<c r="B{r}" t="s"><v>3</v></c>', '<c r="C{r}" t="s"><v>4</v></c>',
           '<c r="D{r}" t="s"><v>5</v></c>']
    rows = [
        (1, ['<c r="A1" t="s"><v>0</v></c>']),
        (2, [h.format(r=2) for h in hdr]),
        (3, ['<c r="A3" t="inlineStr"><is><t>01</t></is></c>', '<c r="B3"><v>10</v></c>', '<c r="C3"><v>9</v></c>',
             '<c r="D3"><v>0.9</v></c>']),
        (4, ['<c r="A4" t="s"><v>1</v></c>']),
        (5, [h.format(r=5) for h in hdr]),
        (6, ['<c r="A6" t="inlineStr"><is><t>03</t></is></c>', '<c r="B6"><v>4</v></c>', '<c r="C6"><v>2</v></c>',
             '<c r="D6"><v>0.5</v></c>']),
    ]
    write_xlsx(root / "timeliness-feb-2024.xlsx", {"Timeliness": _sheet(rows)}, shared)
    (root / "broken-mar-2024.xlsx").write_bytes(b"not a zip")
    grid = workbook_cell_scan(spark, str(root.parents[1])).cache()
    errors = grid.filter(grid.error.isNotNull()).collect()
    assert len(errors) == 1 and errors[0]["source_path"].endswith("broken-mar-2024.xlsx")
    cells = grid.filter(grid.error.isNull()).drop("error")
    assert {r["agency_code"] for r in cells.collect()} == {"AGC9"}
    detail = sorted((r["processing_type"], r["region"], r["disposed"]) for r in S.section_detail_extract(cells).collect())
    assert detail == [("Applications", "01", "10"), ("Redeterminations", "03", "4")]


def test_many_workbooks_are_given_back_in_small_parts(tmp_path):
    p = tmp_path / "caseload-jan-2024.xlsx"
    write_xlsx(p, {"Sheet": _sheet([(r, [f'<c r="A{r}"><v>{r}</v></c>']) for r in range(1, 701)])}, [])
    files = pd.DataFrame({"agency_code": "AGC9", "path": [f"{i}.xlsx" for i in range(20)], "content": [p.read_bytes()] * 19 + [b"not a zip"]})
    parts = list(workbook._decode_batches(iter([files])))
    assert max(map(len, parts)) <= 2_000
    rows = pd.concat(parts)
    assert rows["error"].notna().sum() == 1
    assert rows[rows["error"].isna()].groupby("source_path")["cells"].agg(list).tolist() == [[[str(r)] for r in range(1, 701)]] * 19


def test_a_sheet_is_read_row_by_row(tmp_path):
    """Memory for a large sheet stays near that of its texts, as no tree of the whole sheet is built."""
    import tracemalloc

    p = tmp_path / "caseload-jan-2024.xlsx"
    write_xlsx(p, {"Sheet": _sheet([(r, [f'<c r="{c}{r}"><v>{r}</v></c>' for c in "ABCDEFGH"]) for r in range(1, 5_001)])}, [])
    content = p.read_bytes()
    tracemalloc.start()
    rows = decode_xlsx(content)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == 5_000
    assert peak < 300 * 40_000  # bytes for each cell

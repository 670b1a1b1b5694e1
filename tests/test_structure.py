"""Cell-grid structure repair on small workbooks built here (values are made up for the tests)."""

from ledgerline.operators import conform
from ledgerline.operators import structure as S

GRID = "agency_code string, source_path string, sheet_idx int, sheet_name string, row_idx long, cells array<string>"

SECTIONED = [
    ["Monthly report", "", "", ""],
    ["SNAP Food Benefits APPLICATIONS", "", "", ""],
    ["Region", "Disposed", "Timely", "Percent"],
    ["01", "1,200", "1,140", "95.00%"],
    ["MEPD", "", "", ""],
    ["( Blank )", "", "", ""],
    ["UNKNOWN", "8", "4", "0.5"],
    ["TOTAL", "1,208", "1,144", "94.70%"],
    ["SNAP Food Benefits REDETERMINATIONS", "", "", ""],
    ["Region", "Disposed", "Timely", "Percent"],
    ["02/09", "400", "300", "0.75"],
    ["TOTAL", "400", "300", "0.75"],
    ["Notes on applications", "", "", ""],
]


def grid(spark, files, sheet_name="Timeliness", agency="AGC1"):
    rows = []
    for path, sheet_rows in files.items():
        for i, cells in enumerate(sheet_rows):
            rows.append((agency, path, 0, sheet_name, i, cells))
    return spark.createDataFrame(rows, GRID)


def test_sections_give_detail_and_totals(spark):
    cells = grid(spark, {"landing/AGC1/timeliness/2024/timeliness-snap-jan-2024.xlsx": SECTIONED})
    detail = sorted(tuple(r) for r in S.section_detail_extract(cells).drop("source_path").collect())
    assert detail == [
        (3, "Applications", "01", "1,200", "1,140", "95.00%"),
        (4, "Applications", "MEPD", None, None, None),
        (10, "Redeterminations", "02/09", "400", "300", "0.75"),
    ]
    totals = sorted((r["processing_type"], r["row_idx"]) for r in S.control_totals(cells).collect())
    assert totals == [("Applications", 7), ("Redeterminations", 11)]
    rec = {r["processing_type"]: r for r in S.control_total_reconcile(cells).collect()}
    assert (rec["Applications"]["diff_disposed"], rec["Applications"]["diff_timely"]) == (8, 4)
    assert (rec["Redeterminations"]["diff_disposed"], rec["Redeterminations"]["diff_timely"]) == (0, 0)
    assert S.timeliness_structure_errors(cells).count() == 0


def test_sections_in_either_order_and_notes_inside(spark):
    swapped = [SECTIONED[0]] + SECTIONED[8:12] + SECTIONED[1:8]
    swapped.insert(3, ["Note: applications are counted", "", "", ""])
    cells = grid(spark, {"a/timeliness-jan-2024.xlsx": swapped})
    got = sorted((r["processing_type"], r["region"]) for r in S.section_detail_extract(cells).collect())
    assert got == [("Applications", "01"), ("Applications", "MEPD"), ("Redeterminations", "02/09")]


def test_shifted_table_and_missing_cells(spark):
    rows = [list(r) for r in SECTIONED]
    rows[3] = ["01", "10", "", "0.5"]
    cells = grid(spark, {"a/t-jan-2024.xlsx": rows})
    r = [x for x in S.section_detail_extract(cells).collect() if x["region"] == "01"][0]
    assert (r["disposed"], r["timely"], r["percent"]) == ("10", None, "0.5")


def test_structure_errors_are_listed_not_raised(spark):
    missing = SECTIONED[:8]
    repeated = SECTIONED + [["SNAP Food Benefits APPLICATIONS", "", "", ""]]
    no_header = SECTIONED[:2] + SECTIONED[3:]
    cells = grid(spark, {"a/m-jan-2024.xlsx": missing, "a/r-jan-2024.xlsx": repeated, "a/h-jan-2024.xlsx": no_header,
                         "a/nomonth.xlsx": SECTIONED})
    errs = sorted(tuple(r) for r in S.timeliness_structure_errors(cells).unionByName(S.period_errors(cells)).collect())
    assert errs == [
        ("a/h-jan-2024.xlsx", "HEADER_MISSING:Applications"),
        ("a/m-jan-2024.xlsx", "SECTION_MISSING:Redeterminations"),
        ("a/nomonth.xlsx", "NO_PERIOD"),
        ("a/r-jan-2024.xlsx", "SECTION_REPEATED:Applications"),
    ]
    assert S.section_detail_extract(cells).select("source_path").distinct().collect()[0][0] == "a/nomonth.xlsx"


ELIG = [
    ["SNAP Cases and Eligible Individuals by County, January 2024"] + [""] * 9,
    ["County Name ", "Number of Cases", "Number of Eligible Individuals", "Individuals: Ages < 5", "Individuals: Ages 5 - 17",
     "Individuals: Ages 18 - 59", "Individuals: Ages 60 - 64", "Individuals: Ages 65 +", "Total SNAP Payments", "Avg Payment / Case"],
    ["  MCDARROW\t", "1,200", "2,000", "100", "200", "1,500", "100", "100", "$1,000.00", "$0.83"],
    [""] * 10,
    ["STATE OFFICE", "5", "5", "0", "0", "5", "0", "0", "$1.00", "$0.20"],
    ["State Total¹", "1,205", "2,005", "100", "200", "1,505", "100", "100", "$1,001.00", "$0.83"],
    ["Notes: made up for the test"] + [""] * 9,
]


def test_eligibility_bronze_selects_sheet_and_truncates(spark):
    rows = []
    for i, c in enumerate(ELIG):
        rows.append(("AGC1", "landing/AGC1/eligibility/2024/snap-jan-2024.xls", 0, " snap cnty  web data", i, c))
        rows.append(("AGC1", "landing/AGC1/eligibility/2024/snap-feb-2024.xls", 0, "Sheet1", i, c))
        rows.append(("AGC1", "landing/AGC1/eligibility/2024/snap-feb-2024.xls", 1, "Notes", i, c))
        if i < 3:
            rows.append(("AGC1", "landing/AGC1/eligibility/2024/snap-mar-2024.xls", 0, "Data", i, c))
    rows.append(("AGC1", "landing/AGC1/eligibility/2024/~$snap-jan-2024.xls", 0, "x", 0, ["lock"]))
    cells = spark.createDataFrame(rows, GRID)
    sel = {r["source_path"].split("/")[-1]: (r["chosen_sheet_idx"], r["status"]) for r in S.sheet_select(cells).collect()}
    assert sel["snap-jan-2024.xls"] == (0, "MATCHED")
    assert sel["snap-feb-2024.xls"] == (None, "NO_SHEET")
    assert sel["snap-mar-2024.xls"] == (0, "ONLY_SHEET")
    bronze, rejected = conform.eligibility_bronze(cells)
    assert sorted(r["row_idx"] for r in bronze.collect()) == [2, 3, 4, 5]
    assert sorted((r["source_path"].split("/")[-1], r["reason"]) for r in rejected.collect()) == [
        ("snap-feb-2024.xls", "NO_SHEET"), ("snap-mar-2024.xls", "NO_STATE_TOTAL"),
    ]
    silver = conform.convert_eligibility(conform.standardize_eligibility(conform.clean_eligibility(bronze))).collect()
    assert [(r["county_name"], r["case_count"], str(r["total_snap_payments"])) for r in silver] == [("McDarrow", 1200, "1000.00")]
    empties = S.drop_empty_rows(cells.filter(cells.source_path.endswith("jan-2024.xls"))).collect()
    assert [(r["data_rows"], r["empty_rows"]) for r in empties if "~$" not in r["source_path"]] == [(5, 1)]
    excl = [r for r in S.exclude_entities(cells).collect() if r["source_path"].endswith("snap-jan-2024.xls")]
    assert [(r["rows_in"], r["rows_excluded"]) for r in excl if "~$" not in r["source_path"]] == [(4, 2)]


def test_repeated_header_reported_not_removed(spark):
    rows = ELIG[:2] + [ELIG[1]] + ELIG[2:]
    cells = grid(spark, {"e/snap-jan-2024.xls": rows})
    assert [r["row_idx"] for r in S.repeated_headers(cells).collect()] == [2]


def test_layout_detect(spark):
    cells = grid(spark, {"t.xlsx": SECTIONED, "e.xls": ELIG})
    got = {r["source_path"]: r["sectioned"] for r in S.layout_detect(cells).collect()}
    assert got == {"t.xlsx": True, "e.xls": False}


def test_same_result_after_reshuffling_rows(spark):
    cells = grid(spark, {"a/t-jan-2024.xlsx": SECTIONED, "b/t-feb-2024.xlsx": SECTIONED[::-1][::-1]})
    base = sorted(tuple(r) for r in S.section_detail_extract(cells).collect())
    shuffled = cells.repartition(7).orderBy("row_idx", ascending=False)
    assert sorted(tuple(r) for r in S.section_detail_extract(shuffled).collect()) == base

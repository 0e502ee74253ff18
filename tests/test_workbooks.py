"""Tests for reading and reshaping workbooks. The corrupt files used here are synthetic."""

from collections import Counter
from datetime import date

from tests import brute_force
from tests.builders import day, sheet_xml, table, xlsx
from tests.compare import assert_same_rows, rows
from wardlens.ingest import queries, workbooks
from wardlens.ingest.sheets import SheetLayout
from wardlens.sources.formats import read_csv
from wardlens.sources.xlsx import BYTES_PER_SPLIT

FLU_SHEET = sheet_xml(
    {
        2: [None, "Published", day(30)],
        13: [None, None, None, None, day(9), None, day(0), "2024-01-05", day(1), None],
        14: [None] * 4 + ["Name", "Early", "General", "\tCritical\xa0", "General", " "],
        15: [None, "ENGLAND", None, None, None, 99, 19, 1, 23, 99],
        17: [None, "North", None, "T1", "Alpha", 99, 12, " 1e1 ", 14, 99],
        18: [None, None, None, None, "Beta", 99, 7, "-", "1,234", 99],
        19: [None, "North", None, "T3", "Gamma"],
    }
)


def scan_workbook_files(spark, files):
    entries = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    return workbooks.scan_workbooks(table(spark, "workbooks", entries))


def test_reads_all_cell_types(spark):
    cells = {
        '<c t="s"><v>0</v></c>': (" Côte & co", None),
        '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t> b</t></r></is></c>': (
            "a\r b",
            None,
        ),
        '<c s="1"><v>45621</v></c>': (None, date(2024, 11, 25)),
        '<c s="2"><v>45621.75</v></c>': (None, date(2024, 11, 25)),
        '<c t="d"><v>2024-11-25T10:00:00</v></c>': (None, date(2024, 11, 25)),
        '<c s="1" t="s"><v>0</v></c>': (" Côte & co", None),
        '<c s="1"><v>1e30</v></c>': ("1e30", None),
        '<c s="3"><v>1234.50</v></c>': ("1234.50", None),
        '<c s="4"><v>0.5</v></c>': ("0.5", None),
        '<c t="e"><v>#N/A</v></c>': ("#N/A", None),
        '<c t="b"><v>1</v></c>': ("TRUE", None),
        "<c><f>1+1</f><v>2</v></c>": ("2", None),
        '<c t="str"><f>A1</f><v>text</v></c>': ("text", None),
    }
    sheet = f"""<row>{"".join(cells)}<c s="3"/><c><f>A1</f></c></row>
        <row r="9"><c r="AB9"><v>1</v></c></row>"""
    shared_strings = (
        "<si><r><t> Côte</t></r><r><t> &amp; co</t></r><rPh><t>phonetic</t></rPh></si>"
    )

    actual_df = workbooks.filled_cells(
        scan_workbook_files(spark, {"a.xlsx": xlsx({"Tab": sheet}, shared_strings)})
    )

    expected = [(0, col, *value) for col, value in enumerate(cells.values())] + [
        (8, 27, "1", None)
    ]
    assert rows(actual_df.drop("file_path", "sheet")) == expected


def test_supports_1904_date_system(spark):
    sheet = '<row><c s="1"><v>1</v></c></row>'
    content = xlsx({"Tab": sheet}, properties='<workbookPr date1904="1"/>')
    cells_df = workbooks.filled_cells(scan_workbook_files(spark, {"a.xlsx": content}))
    assert rows(cells_df, "cell_date") == [(date(1904, 1, 2),)]


def test_audit_reports_sheet_failure_reason(spark):
    valid_xlsx = xlsx({"Flu": sheet_xml({14: ["Region", "Code"]})})
    files = {
        "good": valid_xlsx,
        "empty": b"",
        "cut": valid_xlsx[:-30],
        "bad xml": xlsx({"Flu": FLU_SHEET, "RSV": "<row>"}),
        "bad string": xlsx({"Flu": '<row><c t="s"><v>9</v></c></row>'}),
        "bad row": xlsx({"Flu": '<row r="9999999999"><c><v>1</v></c></row>'}),
        "misnamed": xlsx({"flu ": FLU_SHEET}),
        "no tabs": xlsx({}),
        "short": xlsx({"Flu": sheet_xml({13: ["Title"]})}),
        "blank": xlsx({"Flu": ""}),
    }
    audit = workbooks.audit_sheets(scan_workbook_files(spark, files), ["Flu"]).collect()

    assert all((row.status == "ok") == (not row.detail) for row in audit)
    assert {row.file_path: (row.status, row.filled_cells) for row in audit} == {
        "good": ("ok", 2),
        **dict.fromkeys(["empty", "cut"], ("unreadable_file", None)),
        **dict.fromkeys(
            ["bad xml", "bad string", "bad row"], ("unreadable_file", None)
        ),
        **dict.fromkeys(["misnamed", "no tabs"], ("missing_sheet", None)),
        "short": ("too_short", 1),
        "blank": ("too_short", 0),
    }


def test_large_file_is_split_across_tasks_and_fully_rejected_if_corrupt(spark):
    large_sheet = sheet_xml({row: [row] for row in range(15_000)})
    valid_xlsx = xlsx({"A": large_sheet, "B": large_sheet, "C": large_sheet})
    scanned_df = scan_workbook_files(
        spark,
        {
            "sound": valid_xlsx,
            "damaged": xlsx({"A": large_sheet, "B": large_sheet + "<row>"}),
        },
    )

    assert len(valid_xlsx) > BYTES_PER_SPLIT
    assert scanned_df.filter("file_path = 'damaged' AND sheet IS NULL").count() > 1
    assert rows(
        workbooks.filled_cells(scanned_df).groupBy("file_path", "sheet").count()
    ) == [("sound", sheet, 15_000) for sheet in "ABC"]


def test_extract_folder_deduplicates_files_by_content(spark, tmp_path):
    input_dir = tmp_path / "returns"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name in ("b.xlsx", "a.xlsx", "0.txt"):
        (input_dir / name).write_bytes(xlsx({"Notes": FLU_SHEET, "Flu": FLU_SHEET}))
    (input_dir / "empty.xlsx").write_bytes(b"")

    workbooks.extract_folder(spark, str(input_dir), str(output_dir))
    extracted_df = workbooks.extract_folder(spark, str(input_dir), str(output_dir))

    assert rows(extracted_df) == [
        ("a.xlsx", day(0), None, None, "Beta", "Flu_General", 7),
        ("a.xlsx", day(0), "North", "T1", "Alpha", "Flu_Critical", 10),
        ("a.xlsx", day(0), "North", "T1", "Alpha", "Flu_General", 12),
        ("a.xlsx", day(1), "North", "T1", "Alpha", "Flu_General", 14),
    ]
    assert_same_rows(
        read_csv(spark, f"{output_dir}/extracted.csv", extracted_df.schema),
        extracted_df,
    )
    assert rows(read_csv(spark, f"{output_dir}/extraction_summary.csv")) == [
        (4, day(0), day(1), 2, 2, 2, "Flu_Critical\nFlu_General", "North")
    ]
    skipped = rows(
        read_csv(spark, f"{output_dir}/skipped_sheets.csv"), "file_path", "status"
    )
    assert (
        skipped
        == [("a.xlsx", "missing_sheet")] * 4 + [("empty.xlsx", "unreadable_file")] * 5
    )


def test_extract_supports_custom_layout_and_sheet(spark, tmp_path):
    grid = {
        0: [None] * 3 + [day(0)],
        1: [None] * 3 + ["Open"],
        2: ["Alpha", "T1", "North", 5],
    }
    content = xlsx({"Cots": sheet_xml(grid)})
    files_df = table(
        spark, "workbooks", [{"file_path": "a.xlsx", "file_bytes": content}]
    )
    layout = SheetLayout(
        0, 1, 2, region_col=2, code_col=1, name_col=0, first_value_col=3
    )

    extracted_df = workbooks.extract_files(files_df, str(tmp_path), ["Cots"], layout)

    assert rows(extracted_df) == [
        ("a.xlsx", day(0), "North", "T1", "Alpha", "Cots_Open", 5)
    ]


def test_sample_cells_match_brute_force(spark, sample_dir):
    expected = {
        (path, sheet, *position): value
        for path, content in brute_force.read_spreadsheet_files(sample_dir).items()
        for sheet, grid in (brute_force.read_workbook(content) or {}).items()
        for position, value in grid.items()
    }
    cells = queries.scan_workbook_cells(spark, sample_dir).collect()

    assert len(cells) == len(expected)
    assert {cell[:4]: cell.cell_text or cell.cell_date for cell in cells} == expected


def test_sample_audit_matches_brute_force(spark, sample_dir):
    def audit_sheet(workbook, sheet):
        if workbook is None:
            return "unreadable_file", None
        if sheet not in workbook:
            return "missing_sheet", None
        is_long_enough = any(row >= 14 for row, _ in workbook[sheet])
        return "ok" if is_long_enough else "too_short", len(workbook[sheet])

    expected = [
        (path, sheet, *audit_sheet(brute_force.read_workbook(content), sheet))
        for path, content in brute_force.read_spreadsheet_files(sample_dir).items()
        for sheet in brute_force.SHEETS
    ]
    assert rows(
        queries.audit_workbook_sheets(spark, sample_dir).drop("detail")
    ) == sorted(expected)


def test_sample_extraction_matches_brute_force(spark, sample_dir):
    extracted_df = queries.extract_workbooks(spark, sample_dir)
    assert Counter(rows(extracted_df)) == Counter(brute_force.extract(sample_dir))

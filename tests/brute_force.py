"""Regex-based reference parser for the sample workbooks, independent of the library code."""

import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow.parquet as pq

SHEETS = ["Total G&A beds", "Adult G&A beds", "Adult critical care", "Flu", "RSV"]


def read_spreadsheet_files(data_dir: str) -> dict[str, bytes]:
    files = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    return {
        f["file_path"]: f["file_bytes"]
        for f in files
        if f["file_path"].endswith(".xlsx")
    }


def read_workbook(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str | date]] | None:
    """Return each sheet's values keyed by (row, column), or None if the file isn't a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def parse_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    styles = parts["xl/styles.xml"]
    date_format_ids = [
        "14",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', styles),
    ]
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', styles.partition("<cellXfs")[2])
    rels = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )

    def parse_value(attrs: str, inner_xml: str) -> str | date:
        if 't="inlineStr"' in attrs:
            return parse_text(inner_xml)
        raw_value = re.search(r"<v>(.*?)</v>", inner_xml)[1]
        style = re.search(r's="(\d+)"', attrs)
        if style and format_ids[int(style[1])] in date_format_ids:
            return date(1899, 12, 30) + timedelta(int(float(raw_value)))
        return (
            parse_text(shared_strings[int(raw_value)])
            if 't="s"' in attrs
            else raw_value
        )

    def parse_cells(xml: str) -> dict[tuple[int, int], str | date]:
        matches = re.findall(r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', xml, re.S)
        return {
            (
                int(row) - 1,
                sum(26**i * (ord(c) - 64) for i, c in enumerate(letters[::-1])) - 1,
            ): (parse_value(attrs, inner_xml))
            for letters, row, attrs, inner_xml in matches
        }

    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["xl/workbook.xml"])
    return {
        html.unescape(name): parse_cells(parts[f"xl/{rels[rid]}"])
        for name, rid in sheets
    }


def extract(data_dir: str) -> list[tuple]:
    """Return (file, date, region, code, name, metric, value) for numeric cells in ``SHEETS``.

    Files are deduplicated by content.
    """
    number_pattern = re.compile(r" *[+-]?[0-9.]+(e[+-]?[0-9]+)? *", re.I)
    return [
        (*labels, metric, float(text))
        for *labels, metric, text in extract_labelled_cells(data_dir)
        if metric.partition("_")[0] in SHEETS and number_pattern.fullmatch(text)
    ]


def extract_labelled_cells(data_dir: str) -> list[tuple]:
    """Like ``extract``, but return the raw text of every labelled cell in every sheet."""
    first_path_by_content = {}
    for path, content in sorted(read_spreadsheet_files(data_dir).items()):
        first_path_by_content.setdefault(content, path)

    records = []
    for content, path in first_path_by_content.items():
        for sheet, grid in (read_workbook(content) or {}).items():
            for (row, col), cell in grid.items():
                dates = [
                    d
                    for c in range(5, col + 1)
                    if isinstance(d := grid.get((13, c)), date)
                ]
                label = grid.get((14, col), "").strip()
                region, code, name = (grid.get((row, c)) for c in (1, 3, 4))
                if row >= 15 and dates and label and name:
                    metric = f"{sheet}_{label}"
                    records.append(
                        (path, dates[-1], region, code, name, metric, str(cell))
                    )
    return records

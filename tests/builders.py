"""Builders for small test tables and files. All trusts, locations and values are synthetic."""

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.tables import literal_table

MONDAY = date(2024, 1, 1)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, 2 a custom date, 3 a number with a unit and 4 a time of day.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;beds a day&quot;"/>
        <numFmt numFmtId="166" formatCode="hh:mm"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
        <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>
        <xf numFmtId="165"/><xf numFmtId="166"/>
    </cellXfs>
</styleSheet>"""


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return MONDAY + timedelta(days=offset)


def at(offset: int, hour: int = 8) -> datetime:
    return datetime.combine(day(offset), time(hour))


def table(spark: SparkSession, name: str, rows: Sequence[Mapping] = ()) -> DataFrame:
    """Build an input table from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return literal_table(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[name]
    )


def tables(spark: SparkSession, **rows: Sequence[Mapping]) -> dict[str, DataFrame]:
    """Build all input tables, leaving unspecified ones empty."""
    return {name: table(spark, name, rows.get(name, ())) for name in SCHEMAS}


def save_tables(output_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Like ``tables``, but write Parquet files to ``output_dir`` and return its path."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def trust(
    key: int, region: str | None = "North", code: str = "", name: str = ""
) -> dict:
    return {
        "org_key": key,
        "trust_code": code or f"T{key}",
        "trust_name": name or f"Trust {key}",
        "region_name": region,
    }


def report(
    offset: int, key: int | None, metric: str, value: float | None, **overrides
) -> dict:
    return {
        "report_date": day(offset),
        "org_key": key,
        "trust_code": f"T{key}",
        "metric_name": metric,
        "metric_value": value,
        "reported_at": at(offset + 1),
        **overrides,
    }


def beds(
    offset: int, key: int, occupied: float | None, capacity: float | None = 100
) -> list[dict]:
    return [
        report(offset, key, "beds_occupied", occupied),
        report(offset, key, "beds_open", capacity),
    ]


def make_complete_reports(days: int, trusts: int, metrics: int) -> list[dict]:
    """Build one report for every combination of day, trust and metric."""
    grid = product(range(days), range(trusts), range(metrics))
    return [report(offset, key, f"metric_{n}", key + n) for offset, key, n in grid]


def region_city_row(region: str = "North", city: str = "Norton") -> dict:
    return {"region_name": region, "city": city, "is_proxy": False, "other_cities": []}


def temperature(offset: int, degrees: float | None, city: str = "Norton") -> dict:
    return {"obs_date": day(offset), "city": city, "temp_mean": degrees}


def searches(offset: int, volume: int | None, keyword: str = "cold and flu") -> dict:
    return {"week_start": day(offset), "search_volume": volume, "keyword": keyword}


def landed_file_row(
    path: str, feed: str, body: str | None, subject: str = "Norton", run: int = 0
) -> dict:
    return {
        "file_path": path,
        "feed": feed,
        "subject": subject,
        "extract_date": day(run),
        "body": body,
    }


def weather_body(days: int = 2, **overrides) -> str:
    """Build a JSON weather response from 1 January 2024; series s has value 10 * s + i on day i."""
    start_s = (MONDAY - date(1970, 1, 1)).days * 86_400
    response = {
        "latitude": 51.5,
        "longitude": -1,
        "start_s": start_s,
        "end_s": start_s + days * 86_400,
        "step_s": 86_400,
        "utc_offset_s": 0,
        "variables": [
            [10 * series + index for index in range(days)] for series in range(8)
        ],
    }
    return json.dumps({**response, **overrides})


def write_landing_folder(landing_dir: Path, files: Sequence[Mapping]) -> str:
    """Write ``landed_files`` rows as files under ``landing_dir`` and return its path."""
    for file in files:
        subject = quote(file["subject"], safe=" ,&+")
        name = Path(file["file_path"]).name
        path = landing_dir / file["feed"] / str(file["extract_date"]) / subject / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["body"] or "").encode())
    return str(landing_dir)


def xlsx(
    sheets: Mapping[str, str], shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Parts are numbered in reverse tab order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(n)} r:id="{part}"/>' for n, part in parts.items()
    )
    rel_types = {part: "worksheet" for part in parts.values()}
    rel_types |= {"/xl/styles.xml": "styles", "strings.xml": "sharedStrings"}
    rels_xml = "".join(
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for part, rel_type in rel_types.items()
    )
    xml_by_part = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"{properties}<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "styles.xml": _STYLES_XML,
        "strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        **{
            parts[
                name
            ]: f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            for name, rows in sheets.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, text in xml_by_part.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{part}"), text)
    return buffer.getvalue()


def sheet_xml(grid: Mapping[int, Sequence]) -> str:
    """Render a sheet's row XML from values keyed by row index. Supports up to 26 columns."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + col)}{row_num}", v)
            for col, v in enumerate(values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    return "".join(render_row(index + 1, values) for index, values in grid.items())

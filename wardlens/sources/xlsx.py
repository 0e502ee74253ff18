"""Read XLSX files into a DataFrame of cells.

Spark has no built-in spreadsheet reader, so tasks parse the files in Python. They only extract
cells: header handling, cleaning and reshaping are left to DataFrame operations.
"""

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.sizing import tasks_for

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY = pa.struct(
    [
        ("file_path", pa.string()),
        ("sheet", pa.string()),
        ("row_idx", pa.int32()),
        ("col_idx", pa.int32()),
        ("cell_text", pa.string()),
        ("cell_date", pa.date32()),
        ("error", pa.string()),
    ]
)
_ENTRIES_PER_BATCH = 50_000

# A file gets roughly one split per megabyte, capped at about the expected number of sheets.
BYTES_PER_SPLIT = 2**20
MAX_SPLITS = 8

# Valid row and column indices under the XLSX sheet size limits.
_ROWS, _COLUMNS = range(1_048_576), range(16_384)

# IDs of the built-in XLSX number formats that represent dates.
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
# Ignore quoted text, escapes, padding and bracketed colours or locales when detecting date formats.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
# XML doesn't allow most control characters, so they are escaped, e.g. as _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")

# Exceptions that a corrupt archive, part or cell can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_workbooks(
    files: DataFrame, sheets: Collection[str] | None = None
) -> DataFrame:
    """Parse each workbook in ``file_bytes`` into cells, optionally limited to the given sheets.

    Returns one row per non-empty cell, plus a marker row per sheet with a null ``row_idx``. Every
    file also has status rows with a null ``sheet``, whose ``error`` is set if parsing failed.
    Indices are zero-based. The sheets of a large file are split across several tasks.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        entries = (
            entry for split in splits for entry in _iter_entries(sheets, **split)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY))

    num_splits = F.least(
        F.floor(F.length("file_bytes") / BYTES_PER_SPLIT) + 1, F.lit(MAX_SPLITS)
    )
    return (
        files.select("file_path", "file_bytes", num_splits.alias("shares"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        # Parsing the files costs far more than shuffling them.
        .repartition(tasks_for(files, BYTES_PER_SPLIT), "file_path", "share")
        .mapInArrow(parse_batches, from_arrow_schema(pa.schema(_ENTRY)))
    )


def _iter_entries(
    sheets: Collection[str] | None,
    file_path: str,
    file_bytes: bytes,
    shares: int,
    share: int,
) -> Iterator[tuple]:
    error = None
    try:
        workbook = _Workbook(file_bytes)
        selected_sheets = [
            sheet for sheet in workbook.sheets if sheets is None or sheet in sheets
        ]
        for sheet in selected_sheets[share::shares]:
            yield file_path, sheet, None, None, None, None, None
            yield from (
                (file_path, sheet, *cell, None) for cell in workbook.cells(sheet)
            )
    except _CORRUPT_FILE_ERRORS as exc:
        error = f"{type(exc).__name__}: {exc}"
    yield file_path, None, None, None, None, None, error


class _Workbook:
    """An open XLSX file, with the shared strings and styles that its cells reference."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = self._part("xl/workbook.xml")
        by_id, by_type = {}, {}
        for rel in self._part("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            by_id[rel.attrib["Id"]] = by_type[
                posixpath.basename(rel.attrib["Type"])
            ] = part

        self.sheets = {}
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets[attributes["name"]] = by_id[attributes["id"]]

        uses_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904 else date(1899, 12, 30)
        strings = by_type.get("sharedStrings")
        styles = by_type.get("styles")
        self._strings = (
            [_join_text_runs(item) for item in self._part(strings)] if strings else []
        )
        self._date_styles = _date_styles(self._part(styles)) if styles else set()

    def cells(self, sheet: str) -> Iterator[tuple[int, int, str | None, date | None]]:
        row_idx = -1
        for _, row in ElementTree.iterparse(self._archive.open(self.sheets[sheet])):
            if row.tag.endswith("}row"):
                row_idx = int(row.get("r", row_idx + 2)) - 1
                col_idx = -1
                namespace = row.tag.removesuffix("row")
                for cell in row.findall(f"{namespace}c"):
                    col_idx = (
                        _column_index(cell.get("r")) if cell.get("r") else col_idx + 1
                    )
                    if row_idx not in _ROWS or col_idx not in _COLUMNS:
                        raise ValueError(f"A cell of {sheet!r} lies outside the sheet")
                    cell_text, cell_date = self._value(cell, namespace)
                    if cell_text or cell_date:
                        yield row_idx, col_idx, cell_text, cell_date
                row.clear()

    def _value(
        self, cell: ElementTree.Element, namespace: str
    ) -> tuple[str | None, date | None]:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(f"{namespace}is"))), None
        if not raw_value:
            return None, None
        if cell_type == "s":
            return self._strings[int(raw_value)], None
        if cell_type == "b":
            return ("TRUE" if raw_value == "1" else "FALSE"), None
        try:
            if cell_type == "d":
                return None, date.fromisoformat(raw_value.partition("T")[0])
            if cell_type == "n" and cell.get("s", "0") in self._date_styles:
                return None, self._day_zero + timedelta(math.floor(float(raw_value)))
        except (OverflowError, ValueError):
            return raw_value, None
        return raw_value, None

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(name))


def _join_text_runs(string: ElementTree.Element) -> str:
    runs = string.findall("{*}t") + string.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        )
        has_month = "m" in letters and letters.isdisjoint("hs")
        is_date[custom_format.get("numFmtId")] = has_month or not letters.isdisjoint(
            "dy"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1

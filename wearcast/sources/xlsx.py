"""Executor-side spreadsheet parsing: decode the bytes of an .xlsx file into raw cells.

Cell values are interpreted by Spark expressions in ``wearcast.sources.workbooks``.
"""

import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell types. A date is a numeric cell with a date or time format.
NUMBER, DATE, BOOLEAN, TEXT, ERROR = range(5)

SHEET_SCHEMA = (
    "problem string, places array<int>, headers array<string>, seq bigint, "
    "cells array<struct<kind: tinyint, number: double, text: string>>"
)

# Constants from the XLSX format: the built-in date and time format IDs, the column limit, the
# epoch of date serials, and the offset of the 1904 date system from that epoch.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
MAX_COLUMNS = 16_384
EXCEL_EPOCH = datetime(1899, 12, 30, tzinfo=UTC)
EPOCH_1904_OFFSET_DAYS = 1462

_CELLS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.int8()), ("number", pa.float64()), ("text", pa.string())])
)
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    MemoryError,
    OSError,
    OverflowError,
    RuntimeError,
    SyntaxError,
    ValueError,
    zlib.error,
)
_ROWS_PER_BATCH = 4096

Cell = tuple[int, float | None, str | None]


def decode_uploads(
    wanted: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each upload's ``content`` into the rows of its first sheet, keeping other columns.

    Every upload yields a record with ``seq`` 0, the only one with ``headers`` set. A corrupt file
    yields only that record, with the error in ``problem``. ``places`` holds the zero-based index
    of the first column matching each ``wanted`` header, or -1 if the header is missing.
    """
    for batch in batches:
        uploads = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            error_message = None
            try:
                headers, chunks = _read_sheet(content.as_py() or b"")
            except _CORRUPT_WORKBOOK_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
                headers, chunks = [], [_rows_to_arrow_arrays([(0, [])])]
            column_indices = [
                headers.index(name) if name in headers else -1 for name in wanted
            ]
            upload = (
                uploads.slice(index, 1)
                .append_column("problem", pa.array([error_message], pa.string()))
                .append_column(
                    "places", pa.array([column_indices], pa.list_(pa.int32()))
                )
            )
            for seqs, cells in chunks:
                headers_array = pa.array(
                    [headers] + [None] * (len(seqs) - 1), pa.list_(pa.string())
                )
                records = upload.take([0] * len(seqs)).append_column(
                    "headers", headers_array
                )
                yield records.append_column("seq", seqs).append_column("cells", cells)
                headers = None


def _read_sheet(
    content: bytes,
) -> tuple[list[str | None], list[tuple[pa.Array, pa.Array]]]:
    """Return the text headers in row 1 and the row chunks. Any corruption fails the whole sheet."""
    headers = []

    def iter_records() -> Iterator[tuple[int, list[Cell | None]]]:
        yield 0, []
        for row_number, cells in _FirstSheetReader(content).rows():
            if row_number == 1:
                headers[:] = [
                    cell[2] if cell and cell[0] == TEXT else None for cell in cells
                ]
            elif cells:
                yield row_number - 1, cells

    chunks = [
        _rows_to_arrow_arrays(rows) for rows in batched(iter_records(), _ROWS_PER_BATCH)
    ]
    return headers, chunks


def _rows_to_arrow_arrays(
    rows: Iterable[tuple[int, list]],
) -> tuple[pa.Array, pa.Array]:
    seqs, cells = zip(*rows)
    return pa.array(seqs, pa.int64()), pa.array(cells, _CELLS_ARROW_TYPE)


class _FirstSheetReader:
    """Reads a workbook's first sheet in tab order, which may differ from the archive order."""

    def __init__(self, content: bytes):
        self.archive = ZipFile(io.BytesIO(content))
        workbook_part = self._links("").get("officeDocument", "xl/workbook.xml")
        workbook = self._parse(workbook_part)
        relationships = self._links(workbook_part)
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self.part = relationships[
            [value for key, value in sheet.items() if key.endswith("}id")][0]
        ]
        uses_1904_epoch = any(
            pr.get("date1904") in ("1", "true")
            for pr in workbook.findall("{*}workbookPr")
        )
        self.date_shift = EPOCH_1904_OFFSET_DAYS if uses_1904_epoch else 0
        self.strings = [
            _extract_text(item)
            for item in self._optional(relationships.get("sharedStrings"))
        ]
        self.date_styles = _find_date_style_ids(
            self._optional(relationships.get("styles"))
        )

    def rows(self) -> Iterator[tuple[int, list[Cell | None]]]:
        """Yield each row's number and its cells by column index, up to the last non-empty cell."""
        row_number = 0
        for _, row in ElementTree.iterparse(self.archive.open(self.part)):
            if not row.tag.endswith("}row"):
                continue
            previous_row_number = row_number
            row_number = int(row.get("r", row_number + 1))
            if row_number <= previous_row_number:
                raise ValueError(f"row {row_number} is out of order")
            namespace = row.tag.removesuffix("row")
            cells_by_column, column_index = {}, -1
            for element in row.findall(namespace + "c"):
                address = element.get("r")
                column_index = (
                    _parse_column_index(address) if address else column_index + 1
                )
                if cell := self._cell(element, namespace):
                    cells_by_column[column_index] = cell
            yield row_number, [
                cells_by_column.get(column_index)
                for column_index in range(max(cells_by_column, default=-1) + 1)
            ]
            row.clear()

    def _cell(self, element: Element, namespace: str) -> Cell | None:
        """Parse a cell. A value invalid for its type becomes ``ERROR`` without failing the row."""
        raw_value = element.findtext(namespace + "v")
        try:
            return self._typed_cell(element, namespace, raw_value)
        except (IndexError, ValueError):
            return ERROR, None, raw_value

    def _typed_cell(
        self, element: Element, namespace: str, raw_value: str | None
    ) -> Cell | None:
        match element.get("t", "n"):
            case "inlineStr":
                inline = element.find(namespace + "is")
                return None if inline is None else (TEXT, None, _extract_text(inline))
            case _ if not raw_value:
                return None
            case "n" if element.get("s", "0") in self.date_styles:
                return DATE, float(raw_value) + self.date_shift, None
            case "n":
                return NUMBER, float(raw_value), None
            case "s":
                return TEXT, None, self.strings[int(raw_value)]
            case "b":
                return BOOLEAN, float(raw_value in ("1", "true")), None
            case "d":
                timestamp = datetime.fromisoformat(raw_value)
                timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
                return DATE, (timestamp - EXCEL_EPOCH) / timedelta(days=1), None
            case "e":
                return ERROR, None, raw_value
        return TEXT, None, _unescape(raw_value)

    def _parse(self, part: str) -> Element:
        return ElementTree.parse(self.archive.open(part)).getroot()

    def _optional(self, part: str | None) -> Element:
        return (
            self._parse(part) if part in self.archive.namelist() else Element("absent")
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._optional(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets


def _extract_text(element: Element) -> str:
    """Extract and unescape plain or rich text, ignoring phonetic hints."""
    text_nodes = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    """Decode runs of ``_xHHHH_``, which are UTF-16 code units. A lone surrogate becomes U+FFFD."""

    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return re.sub("(?:_x[0-9A-Fa-f]{4}_)+", decode, text) if "_x" in text else text


def _find_date_style_ids(styles: Element) -> set[str]:
    """Return the IDs of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date[custom_format.get("numFmtId")] = bool(
            re.search("[ymdhs]", placeholders, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address."""
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= MAX_COLUMNS:
        raise ValueError(f"bad cell address {address}")
    return column_number - 1

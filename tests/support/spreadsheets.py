"""Helpers for building minimal .xlsx files."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

BUILT_IN_DATE, CUSTOM_DATE, WITH_UNIT = 1, 2, 3
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;mm/s&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def styled_cell(number: float, style: int = BUILT_IN_DATE) -> RawCell:
    return RawCell(f's="{style}"', f"<v>{number}</v>")


def inline_string_cell(*runs: str) -> RawCell:
    runs_xml = "".join(
        f'<r><t xml:space="preserve">{escape(run)}</t></r>' for run in runs
    )
    return RawCell('t="inlineStr"', f"<is>{runs_xml}<rPh><t>hint</t></rPh></is>")


def formula_cell(cached_value: float) -> RawCell:
    return RawCell("", f"<f>{cached_value}*1</f><v>{cached_value}</v>")


ERROR = RawCell('t="e"', "<v>#N/A</v>")
BLANK_CELL = RawCell(f's="{WITH_UNIT}"', "")


def build_workbook(
    rows: Sequence[Sequence],
    *,
    addressed: bool = True,
    date_1904: bool = False,
    tail: str = "",
) -> bytes:
    """Build a workbook with ``rows`` in its first tab, stored after a decoy sheet in the archive.

    Text is written as shared strings and None as an omitted cell. ``tail`` is appended to the
    sheet's XML.
    """
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, bool):
            value = RawCell('t="b"', f"<v>{int(value)}</v>")
        elif isinstance(value, str):
            shared_strings.append(value)
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif value is None:
            return "" if addressed else "<c/>"
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return (
            f"<c {render_ref_attribute(address)} {value.attributes}>{value.content}</c>"
        )

    def render_ref_attribute(address: str) -> str:
        return f'r="{address}"' if addressed else ""

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        xml_rows = (
            f"<row {render_ref_attribute(str(row_number))}>"
            + "".join(
                render_cell(value, f"{_column_letters(index)}{row_number}")
                for index, value in enumerate(row)
            )
            + "</row>"
            for row_number, row in enumerate(sheet_rows, start=1)
        )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(date_1904)}"/>'
            '<sheets><sheet name="Log" r:id="rId1"/><sheet name="Decoy" r:id="rId0"/></sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/worksheets/sheet1.xml": render_sheet([["Preset_1", "Preset_2"], [9, 9]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows) + tail,
    }
    items = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _links(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )

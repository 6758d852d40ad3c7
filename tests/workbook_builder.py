"""Builders for minimal synthetic XLSX files used in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook with ``sheet_data`` in its first sheet, stored second in the archive."""
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Tracts" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_sheet_row(*values) -> str:
    """Build the XML for a row of inline strings, numbers and booleans. ``None`` is an empty cell."""

    def build_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c t="b"><v>{value:d}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(build_cell, values))}</row>"

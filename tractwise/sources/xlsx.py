"""Parse cell values from a workbook's first sheet on executors, using only the standard library."""

import functools
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from enum import StrEnum
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised for a corrupt archive, a missing part or malformed XML.
READ_ERRORS = (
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

_CHUNK_BYTES = 1 << 15

# Matches row start tags with an explicit row number. Also consumes comments, CDATA sections and
# processing instructions to avoid false matches inside them.
_NUMBERED_ROW = re.compile(
    rb"""<(?:(?P<prefix>\w+:|)row\s(?:[^<>]*?\s)?r\s*=\s*["'](?P<number>\d+)["']"""
    rb"|!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z))",
    re.DOTALL,
)
_LONGEST_HEAD = 4 << 20

# Most cells are plain numbers, so consecutive ones are passed to the XML parser as one CDATA cell.
_NUMBER_CELL = (
    rb'<c r="[A-Z]++[0-9]++"(?:| s="[0-9]++")(?:| t="n")><v>[-+.0-9Ee]++</v></c>'
)
_NUMBER_RUN = re.compile(b"(%s(?:%s)*+)" % (_NUMBER_CELL, _NUMBER_CELL))
_NUMBER_IN_RUN = re.compile(r'<c r="([A-Z]++)[^>]*+><v>([^<]++)</v></c>')
_RUN_CELL_TYPE = "run of numbers"
_RUN_CELL_TEMPLATE = b'<c t="%s"><![CDATA[%%s]]></c>' % _RUN_CELL_TYPE.encode()

# Text and numeric cells are returned as raw strings, and error cells as None.
Cell = str | None
Row = tuple[int, dict[int, Cell]]


class BooleanCell(StrEnum):
    """A boolean cell value that behaves like a string but is distinguishable from a text cell."""

    TRUE = "TRUE"
    FALSE = "FALSE"


def iter_first_sheet_rows(content: bytes) -> Iterator[Row]:
    """Yield the row number and the cells, keyed by column number, of each non-empty row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        _, sheet_path, strings_path = _locate_parts(archive)
        items = (
            _iter_elements(_iter_chunks(archive, strings_path), "{*}sst", "si")
            if strings_path
            else ()
        )
        shared_strings = [_extract_text(*item) for item in items]
        row_no = 0
        for row, ns in _iter_elements(
            _collapse_number_runs(_iter_chunks(archive, sheet_path)),
            "*/{*}sheetData",
            "row",
        ):
            row_no = int(row.get("r", row_no + 1))
            if cells := _cells(row, ns, shared_strings):
                yield row_no, cells


def split_workbook(content: bytes, piece_bytes: int) -> Iterator[bytes]:
    """Split the first sheet into smaller workbooks that each repeat the header row.

    The sheet XML is streamed without parsing and split before rows with an explicit row number.
    If the row after the header has none, the workbook is yielded unsplit.
    """
    header_row_no, _ = next(iter_first_sheet_rows(content), (0, {}))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path, sheet_path, strings_path = _locate_parts(archive)
        common_paths = [
            n
            for n in archive.namelist()
            if n in (workbook_path, strings_path) or n.endswith(".rels")
        ]
        common_parts = {name: archive.read(name) for name in common_paths}
        stream = archive.open(sheet_path)
        xml = stream.read(_LONGEST_HEAD)
        first_data_row = next(
            (
                row
                for row in _find_row_starts(xml)
                if int(row["number"]) > header_row_no
            ),
            None,
        )
        if first_data_row:
            head, xml = xml[: first_data_row.start()], xml[first_data_row.start() :]
            tail = b"</%ssheetData></%sworksheet>" % (
                first_data_row["prefix"],
                first_data_row["prefix"],
            )
        if (
            not first_data_row
            or len(
                list(
                    iter_first_sheet_rows(
                        _zip_parts(common_parts | {sheet_path: head + tail})
                    )
                )
            )
            != 1
        ):
            yield content
            return

        # Every chunk duplicates the shared strings, so it must be large enough to amortize them.
        chunk_size = max(piece_bytes, 4 * sum(map(len, common_parts.values())))
        while True:
            if offset := next(
                (
                    row.start()
                    for row in _find_row_starts(xml)
                    if row.start() >= chunk_size
                ),
                None,
            ):
                yield _zip_parts(
                    common_parts | {sheet_path: head + xml[:offset] + tail}
                )
                xml = xml[offset:]
            elif data := stream.read(max(2 * chunk_size, len(xml))):
                xml += data
            else:
                break
        yield _zip_parts(common_parts | {sheet_path: head + xml})


def _find_row_starts(xml: bytes) -> Iterator[re.Match]:
    return (match for match in _NUMBERED_ROW.finditer(xml) if match["number"])


def _zip_parts(parts: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str, str | None]:
    """Return the archive paths of the workbook part, its first sheet and the shared strings."""
    workbook_path = dict(_read_relationships(archive, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    rels = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    return workbook_path, rels[rel_id][1], dict(rels.values()).get("sharedStrings")


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in ElementTree.fromstring(archive.read(rels_path))
    }


def _iter_chunks(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _collapse_number_runs(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Collapse each run of plain numeric cells into a single cell.

    Collapsing stops once ``<!`` is seen, as comments and CDATA can contain text resembling cells.
    """
    can_collapse, last_byte = True, b""
    for chunk in chunks:
        can_collapse = can_collapse and b"<!" not in last_byte + chunk
        last_byte = chunk[-1:]
        parts = _NUMBER_RUN.split(chunk) if can_collapse else [chunk]
        parts[1::2] = [_RUN_CELL_TEMPLATE % run for run in parts[1::2]]
        yield b"".join(parts)


def _iter_elements(
    chunks: Iterable[bytes], parent_path: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Stream the ``tag`` children of the element at ``parent_path``, each with its namespace."""
    builder = ElementTree.TreeBuilder()
    # A wrapper root element allows the tree to be read and pruned during parsing.
    root = builder.start("outer", {})
    parser = ElementTree.XMLParser(target=builder)

    def drain_children(completed: slice) -> Iterator[tuple[Element, str]]:
        for parent in root.findall(parent_path):
            for child in parent[completed]:
                if child.tag.endswith("}" + tag):
                    yield child, child.tag.removesuffix(tag)
            del parent[completed]

    for chunk in chunks:
        parser.feed(chunk)
        yield from drain_children(slice(-1))
    parser.close()
    yield from drain_children(slice(None))


def _extract_text(string: Element, ns: str) -> str:
    """Return the full text of a plain or rich text string, excluding phonetic hints."""
    return "".join(
        [run.findtext(ns + "t", "") for run in (string, *string.findall(ns + "r"))]
    )


@functools.cache
def _parse_column_number(letters: str) -> int:
    return functools.reduce(
        lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0
    )


def _cells(row: Element, ns: str, shared: list[str]) -> dict[int, Cell]:
    cells = {}
    column = 0
    for cell in row.findall(ns + "c"):
        address, cell_type = cell.get("r"), cell.get("t")
        if cell_type == _RUN_CELL_TYPE:
            parts = _NUMBER_IN_RUN.split(cell.text or "")
            cells.update(zip(map(_parse_column_number, parts[1::3]), parts[2::3]))
            column = _parse_column_number(parts[-3])
            continue
        column = (
            _parse_column_number(address.rstrip("0123456789"))
            if address
            else column + 1
        )
        if cell_type == "inlineStr":
            if (string := cell.find(ns + "is")) is not None:
                cells[column] = _extract_text(string, ns)
        elif value := cell.findtext(ns + "v"):
            if cell_type == "s":
                cells[column] = shared[int(value)]
            elif cell_type == "b":
                cells[column] = (
                    BooleanCell.TRUE
                    if value.strip() in ("1", "true")
                    else BooleanCell.FALSE
                )
            else:
                cells[column] = None if cell_type == "e" else value
    return cells

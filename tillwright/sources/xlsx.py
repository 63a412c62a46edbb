"""Read a workbook's first worksheet as text cells. Runs on executors and needs only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading a truncated, encrypted or otherwise corrupt workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's 1-based number and its non-empty cells, keyed by 0-based column index."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet_path, string_parts = _locate_parts(package)
        shared_strings = [
            _parse_rich_text(item)
            for part in string_parts
            for item in _iter_elements(package, part, "si")
        ]
        row_number = 0
        for row in _iter_elements(package, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_index = {}, -1
            for cell in _find_children(row, "c"):
                column_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else column_index + 1
                )
                if text := _parse_cell_text(cell, shared_strings):
                    cells[column_index] = text
            yield row_number, cells


def _locate_parts(package: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the ZIP member paths of the first worksheet and of any shared string tables."""
    first_sheet = [
        dict(sheet.attrib)
        for sheet in _iter_elements(package, "xl/workbook.xml", "sheet")
    ][0]
    sheet_rel_id = {
        _strip_namespace(name): value for name, value in first_sheet.items()
    }["id"]
    members_by_rel_id, string_parts = {}, []
    for relationship in _iter_elements(
        package, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_rel_id[relationship.get("Id")] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            string_parts.append(member)
    return members_by_rel_id[sheet_rel_id], string_parts


def _iter_elements(
    package: zipfile.ZipFile, member: str, name: str
) -> Iterator[Element]:
    """Stream the XML elements with local name ``name``, clearing each after use to free memory."""
    with package.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == name:
                yield element
                element.clear()


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, _find_children(cell, "is")))
    raw_value = "".join(value.text or "" for value in _find_children(cell, "v"))
    if not raw_value:
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n":
        return re.sub(r"\.0+\Z", "", raw_value)
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _unescape(raw_value)


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's rich text runs, excluding phonetic guides."""
    runs = (item, *_find_children(item, "r"))
    return "".join(
        _unescape(text.text or "") for run in runs for text in _find_children(run, "t")
    )


def _unescape(text: str) -> str:
    """Decode ``_x000D_``-style escapes, used for control characters and underscores that would start an escape."""
    if "_x00" not in text:
        return text
    return re.sub(
        r"_x(00[01][0-9A-Fa-f]|005[Ff])_", lambda match: chr(int(match[1], 16)), text
    )


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _find_children(element: Element, name: str) -> list[Element]:
    return [child for child in element if _strip_namespace(child.tag) == name]


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]

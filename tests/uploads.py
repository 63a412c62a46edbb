"""Landing file builders, and pure Python reference readers for verifying the Spark readers."""

from __future__ import annotations

import csv
import html
import io
import json
import re
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

from tests.support import sort_rows, read_extract_rows
from tillwright.functions.text import snake_case
from tillwright.sources import landing, schemas
from tillwright.sources.archive import ARCHIVES

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_orders_json(*lines: dict) -> str:
    """Serialize order lines as a multi-line JSON array using the source column names."""
    return json.dumps(
        [
            {key: line.get(snake_case(key)) for key in schemas.ORDER_REQUIRED_COLUMNS}
            for line in lines
        ],
        indent=1,
    )


def build_products_csv(*products: dict) -> str:
    """Serialize product listings as CSV with a header row."""
    buffer = io.StringIO()
    rows = [
        [product.get(name) for name in schemas.PRODUCT_SCHEMA.names]
        for product in products
    ]
    csv.writer(buffer).writerows([schemas.PRODUCT_HEADERS, *rows])
    return buffer.getvalue()


def build_text_row(*cells: str | None) -> str:
    """Build the XML for a worksheet row of inline strings, without cell references."""
    cells_xml = (
        (
            "<c/>"
            if cell is None
            else f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>'
        )
        for cell in cells
    )
    return f"<row>{''.join(cells_xml)}</row>"


def build_workbook(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook with the given rows in its first tab, stored as sheet2.xml after a dummy sheet1.xml."""
    members = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets><sheet name="Data" sheetId="2" r:id="b"/>'
            '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/></Relationships>'
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{build_text_row("Note")}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in members.items():
            package.writestr(name, text)
    return buffer.getvalue()


def build_customer_workbook(*customers: dict) -> bytes:
    """Build a customer workbook with a header row."""
    rows = [
        [customer.get(name) for name in schemas.CUSTOMER_SCHEMA.names]
        for customer in customers
    ]
    return build_workbook(
        "".join(build_text_row(*row) for row in (schemas.CUSTOMER_HEADERS, *rows))
    )


def as_bytes(body: str | bytes) -> bytes:
    """Return file content as bytes, encoding strings as UTF-8."""
    return body.encode() if isinstance(body, str) else body


def write_landing_files(landing_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files to a landing directory and return its path."""
    landing_dir.mkdir(exist_ok=True)
    for name, body in files.items():
        (landing_dir / name).write_bytes(as_bytes(body))
    return str(landing_dir)


def read_document(body: str) -> tuple[set, list]:
    document = json.loads(body)
    records = document if isinstance(document, list) else [document]
    python_types = {"string": (str,), "bigint": (int,), "double": (int, float)}
    fields = [
        (field.name, python_types[field.dataType.simpleString()])
        for field in schemas.ORDER_SOURCE_SCHEMA
    ]
    rows = [
        tuple(
            record[key] if type(record.get(key)) in allowed_types else None
            for key, allowed_types in fields
        )
        for record in records
    ]
    return {key for record in records for key in record}, rows


def read_table(body: str) -> tuple[set, list]:
    header, *records = filter(
        None, csv.reader(re.split("\r?\n", body.removeprefix("﻿")))
    )
    return set(header) - {""}, [
        tuple(field or None for field in (record + [""] * 6)[:6]) for record in records
    ]


def read_sheet(body: bytes) -> tuple[set, list]:
    """Parse the first worksheet with regular expressions, which is sufficient for the sample workbooks."""
    package = zipfile.ZipFile(io.BytesIO(body))
    members = {name: package.read(name).decode() for name in package.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', members["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="(.*?)"',
        members["xl/_rels/workbook.xml.rels"],
    )[1]

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv]\b[^>]*>([^<]*)", xml)))

    shared_strings = list(
        map(extract_text, members.get("xl/sharedStrings.xml", "").split("<si>")[1:])
    )

    def parse_cell(cell_type: str, xml: str) -> str:
        return (
            shared_strings[int(extract_text(xml))]
            if cell_type == "s"
            else extract_text(xml).removesuffix("" if cell_type else ".0")
        )

    cell_pattern = re.compile(r'<c r="([A-Z]+)\d+"(?: t="(\w+)")?>(.*?)</c>', re.DOTALL)
    header, *rows = (
        {
            column: parse_cell(cell_type, xml)
            for column, cell_type, xml in cell_pattern.findall(row)
        }
        for row in members[f"xl/{sheet_path}"].split("<row")[1:]
    )
    records = [
        tuple(row.get(column) or None for column in "ABCDEFGHIJK") for row in rows
    ]
    return set(header.values()) - {""}, list(filter(any, records))


def read_uploads(
    data_dir: str, source: landing.Source
) -> dict[int, tuple[set, list] | None]:
    """Map each archived file's ID to its headers and rows, parsed without Spark, or to None if unreadable."""
    reader = {"orders": read_document, "customers": read_sheet, "products": read_table}[
        source.name
    ]
    contents = {}
    for upload in read_extract_rows(data_dir, ARCHIVES[source.name]):
        try:
            contents[upload["file_id"]] = reader(upload["body"])
        except (ValueError, zipfile.BadZipFile):
            contents[upload["file_id"]] = None
    return contents


def read_accepted_uploads(data_dir: str, source: landing.Source) -> list[tuple]:
    """Return the sorted rows of all archived files with the required headers, each prefixed with its file ID."""
    return sort_rows(
        (file_id, *row)
        for file_id, content in read_uploads(data_dir, source).items()
        if content and content[0] >= set(source.required)
        for row in content[1]
    )

"""Tests for reading landing files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    customer,
    sort_rows,
    line,
    get_physical_plan,
    product,
    read_extract_rows,
    values,
)
from tests.uploads import (
    read_accepted_uploads,
    as_bytes,
    build_customer_workbook,
    write_landing_files,
    build_orders_json,
    build_products_csv,
    read_document,
    read_uploads,
    build_text_row,
    build_workbook,
)
from tillwright import scratch
from tillwright.functions.text import snake_case
from tillwright.plans import queries as plans
from tillwright.session import settings_changed
from tillwright.sources import landing, queries, schemas
from tillwright.sources.archive import ARCHIVES, restore_landing_folder
from tillwright.sources.workbooks import ROWS_PER_CHUNK

VALIDATION_COLUMNS = ("readable", "row_count", "missing_columns", "passed")
UNREADABLE_RESULT = (False, None, None, False)
CSV_HEADER = ",".join(schemas.PRODUCT_HEADERS)
SHEET_HEADER = build_text_row(*schemas.CUSTOMER_HEADERS)


@pytest.fixture
def load(spark, tmp_path):
    """Provide a loader that writes numbered landing files and returns validation results and accepted rows."""

    def load_files(source: landing.Source, *bodies: str | bytes) -> tuple[list, list]:
        landing_dir = write_landing_files(
            tmp_path,
            {
                f"{file_id} a+b%.{source.extension}": body
                for file_id, body in enumerate(bodies)
            },
        )
        scanned = landing.scan(spark, landing_dir, source)
        validation_df = landing.validate_files(scanned, source)
        accepted_df = landing.accepted_rows(
            scanned, validation_df.filter("NOT passed")
        ).drop("file_id", "file_name")
        return [
            row[1:] for row in values(validation_df, "file_id", *VALIDATION_COLUMNS)
        ], values(accepted_df)

    return load_files


def test_json_must_be_exactly_one_object_or_array_of_objects(load):
    json_array = build_orders_json(line())
    json_object = json_array[1:-1]
    malformed = [
        *(
            "",
            " ",
            "null",
            "7",
            '"text"',
            json_array[:-1],
            json_array[:-9],
            json_array + "]",
            json_array + " x",
            json_array + json_array,
            f"{json_array},{json_array}",
        ),
        *(
            f"{json_array},null]",
            f"{json_object},{json_object}",
            f"{json_object}\n{json_object}",
            f"[{json_object},null]",
            f"[{json_object},1]",
            f"[{json_object},[]]",
            f"[{json_array}]",
        ),
        *(
            f"[{json_object},]",
            json_array.replace('"', "'"),
            json_array.replace("10.0", "NaN"),
            json_array.replace("10.0", "010"),
        ),
    ]
    results, rows = load(landing.ORDERS, json_array, json_object, *malformed)
    assert results == [(True, 1, "", True)] * 2 + [UNREADABLE_RESULT] * len(malformed)
    assert rows == [tuple(line().values())] * 2


def test_required_json_key_must_be_top_level_in_at_least_one_object(load):
    (complete,) = json.loads(build_orders_json(line(profit=None)))
    incomplete = {
        key: value
        for key, value in complete.items()
        if key not in ("Profit", "Order ID")
    }
    with_nested_keys = incomplete | {
        "profit": 1,
        "Note": {"Profit": 1, "Order ID": "O-1"},
    }
    results, rows = load(
        landing.ORDERS,
        json.dumps([incomplete, complete, {}]),
        json.dumps([with_nested_keys]),
        "[]",
    )
    assert results[:2] == [(True, 3, "", True), (True, 1, "Order ID,Profit", False)]
    assert results[2] == (
        True,
        0,
        ",".join(sorted(schemas.ORDER_REQUIRED_COLUMNS)),
        False,
    )
    assert len(rows) == 3 and rows[0] == (None,) * 11


def test_json_type_mismatch_nulls_only_the_affected_field(load):
    mistyped = line(
        row_id=2**63, quantity=2.0, price="10.5", discount=False, profit={"Profit": 1}
    )
    partly_coercible = line(
        order_id=17,
        ship_mode={"by": ["air", True]},
        price=3,
        discount="NaN",
        profit=[1],
    )
    _, rows = load(landing.ORDERS, build_orders_json(mistyped, partly_coercible))
    assert rows == [
        tuple(
            line(
                row_id=None, quantity=None, price=None, discount=None, profit=None
            ).values()
        ),
        tuple(
            line(
                order_id="17",
                ship_mode='{"by":["air",true]}',
                price=3.0,
                discount=None,
                profit=None,
            ).values()
        ),
    ]


def test_reads_large_json_with_and_without_bom(load, sample_dir):
    uploads = [
        row["body"]
        for row in read_extract_rows(sample_dir, "manual_uploads")
        if row["source"] == "orders"
    ]
    largest = max(uploads, key=len).decode("utf-8-sig")
    results, rows = load(landing.ORDERS, largest, largest.encode("utf-8-sig"))
    _, expected = read_document(largest)
    assert results == [(True, len(expected), "", True)] * 2 and rows == sort_rows(
        expected * 2
    )


def test_native_json_reader_is_used_for_rows_but_not_validation(spark, tmp_path):
    scanned = landing.scan(
        spark,
        write_landing_files(tmp_path, {"1.json": build_orders_json(line())}),
        landing.ORDERS,
    )
    rows_plan = get_physical_plan(
        landing.accepted_rows(scanned, spark.sql("SELECT '2.json' AS file_name"))
    )
    assert "FileScan json" in rows_plan and "binaryFile" not in rows_plan
    assert "FileScan json" not in get_physical_plan(
        landing.validate_files(scanned, landing.ORDERS)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_fields_map_to_columns_by_position(load, line_end):
    records = {
        'A,Yard,Shade,"12"" pipe, steel",North,"9.5"': (
            "A",
            "Yard",
            "Shade",
            '12" pipe, steel',
            "North",
            "9.5",
        ),
        'B,"",, back\\,"slash\\",""': ("B", None, None, " back\\", "slash\\", None),
        "C,short": ("C", "short", None, None, None, None),
        "D,1,2,3,4, 5 ,surplus,more": ("D", "1", "2", "3", "4", " 5 "),
        '#E,a\rb,"c\rd",x,y,': ("#E", "a\rb", "c\rd", "x", "y", None),
        ",,,,,": (None,) * 6,
        CSV_HEADER: schemas.PRODUCT_HEADERS,
    }
    header = '"Product ID",Category,Sub-Category,Product Name, state ,Unit-Price'
    results, rows = load(
        landing.PRODUCTS, "﻿" + line_end.join(["", header, "", *records, "", ""])
    )
    assert results == [(True, len(records), "", True)]
    assert rows == sort_rows(records.values())


def test_csv_requires_headers_and_at_least_one_row(load):
    semicolon_csv = CSV_HEADER.replace(",", ";") + "\nA;B\n"
    renamed_header_csv = CSV_HEADER.replace("Sub-", "sub-") + "\nA"
    results, rows = load(
        landing.PRODUCTS, "", CSV_HEADER, renamed_header_csv, semicolon_csv, "\n"
    )
    required_columns = "Category,Product ID,Product Name,Sub-Category"
    assert results[:3] == [
        UNREADABLE_RESULT,
        (True, 0, "", False),
        (True, 1, "Sub-Category", False),
    ]
    assert results[3:] == [
        (True, 1, required_columns, False),
        (True, 0, required_columns, False),
    ]
    assert rows == []


def test_large_csv_file_is_split_across_tasks(spark, load):
    listings = [product(product_id=f"P-{number:04}") for number in range(2000)]
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        results, rows = load(landing.PRODUCTS, build_products_csv(*listings))
    assert results == [(True, 2000, "", True)]
    assert rows == [tuple(listing.values()) for listing in listings]


def test_all_xlsx_cell_types_are_read_as_strings(load):
    shared_strings = "<si><t> C-1 </t></si><si><r><t>Ann</t></r><r><t> Lee</t></r><rPh><t>アン</t></rPh></si><si><t/></si>"
    cells = (
        '<c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c>'
        '<c r="D3" t="e"><v>#ERROR!</v></c><c r="E3" t="inlineStr"><is><t>1 Elm_x000D_\nAyr</t></is></c>'
        '<c r="F3" t="str"><f>TRIM(A1)</f><v>1.0</v></c><c r="H3" t="b"><v>1</v></c>'
        '<c r="I3"><v>-12.50</v></c><c r="J3"><v>42420.0</v></c><c r="K3"/><c r="AA3"><v>1</v></c>'
    )
    blank_rows = '<row r="4"><c r="A4"/></row><row r="5"><c r="L5"><v>1</v></c></row>'
    results, rows = load(
        landing.CUSTOMERS,
        build_workbook(
            f'{SHEET_HEADER}<row r="3">{cells}</row>{blank_rows}', shared_strings
        ),
    )
    assert results == [(True, 1, "", True)]
    assert rows == [
        (
            " C-1 ",
            "Ann Lee",
            None,
            "#ERROR!",
            "1 Elm\r\nAyr",
            "1.0",
            None,
            "TRUE",
            "-12.50",
            "42420",
            None,
        )
    ]


def test_partially_corrupt_workbook_yields_no_rows(load):
    rows_xml = build_text_row("C-1", "Ann Lee") * (ROWS_PER_CHUNK + 5)
    malformed = [
        b"",
        b"not a workbook",
        build_customer_workbook(customer())[:-40],
        build_workbook(f"{SHEET_HEADER}{rows_xml}<row>"),
    ]
    results, rows = load(
        landing.CUSTOMERS,
        build_workbook(SHEET_HEADER + rows_xml),
        build_workbook(SHEET_HEADER),
        *malformed,
    )
    assert results == [
        (True, ROWS_PER_CHUNK + 5, "", True),
        (True, 0, "", True),
        *[UNREADABLE_RESULT] * len(malformed),
    ]
    assert len(rows) == ROWS_PER_CHUNK + 5


def test_restored_files_match_archived_contents(spark, sample_dir):
    landing_dir = Path(
        restore_landing_folder(spark, sample_dir, *landing.SOURCES).removeprefix(
            "file:"
        )
    )
    expected = {
        f"{upload['file_id']}.{source.extension}": as_bytes(upload["body"])
        for source in landing.SOURCES
        for upload in read_extract_rows(sample_dir, ARCHIVES[source.name])
    }
    assert {path.name: path.read_bytes() for path in landing_dir.iterdir()} == expected


@pytest.mark.parametrize(
    ("ingest", "source"),
    [
        (plans.bronze_orders_ingest, landing.ORDERS),
        (plans.bronze_customers_ingest, landing.CUSTOMERS),
        (plans.bronze_products_ingest, landing.PRODUCTS),
    ],
)
def test_ingest_matches_reference_readers(spark, sample_dir, ingest, source):
    ingested_df = ingest(spark, sample_dir)
    assert ingested_df.dtypes == [("file_id", "bigint")] + [
        (snake_case(field.name), field.dataType.simpleString())
        for field in source.schema
    ]
    assert values(ingested_df) == read_accepted_uploads(sample_dir, source)


def test_probe_and_header_mapping_match_reference_readers(spark, sample_dir):
    expected_results = []
    file_counts = Counter()
    collisions = set()
    for source in landing.SOURCES:
        for file_id, content in read_uploads(sample_dir, source).items():
            headers, rows = content or (set(), [])
            missing = ",".join(sorted(set(source.required) - headers))
            passed = not missing and (bool(rows) or source is landing.CUSTOMERS)
            expected_results.append(
                (
                    source.name,
                    file_id,
                    *(
                        (True, len(rows), missing, passed)
                        if content
                        else UNREADABLE_RESULT
                    ),
                )
            )
            name_counts = Counter(map(snake_case, headers))
            file_counts.update((source.name, header) for header in headers)
            collisions.update(
                (source.name, header)
                for header in headers
                if name_counts[snake_case(header)] > 1
            )

    assert values(queries.landing_file_probe(spark, sample_dir)) == sort_rows(
        expected_results
    )
    expected_mapping = [
        (*key, snake_case(key[1]), file_count, key in collisions)
        for key, file_count in file_counts.items()
    ]
    assert collisions and values(
        queries.source_header_mapping(spark, sample_dir)
    ) == sort_rows(expected_mapping)


def test_duplicate_files_reference_their_first_upload(spark, sample_dir):
    expected = []
    for source, archive in ARCHIVES.items():
        first_id_by_body = {}
        for file_id, body in sorted(
            (row["file_id"], row["body"])
            for row in read_extract_rows(sample_dir, archive)
        ):
            if body and first_id_by_body.setdefault(body, file_id) != file_id:
                expected.append(
                    (source, file_id, first_id_by_body[body], len(as_bytes(body)))
                )
    assert expected and values(
        queries.resent_landing_files(spark, sample_dir)
    ) == sorted(expected)


def test_duplicate_file_detection_scans_archive_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(scratch, "checkpoint", lambda df: df)
    plan = get_physical_plan(queries.resent_landing_files(spark, sample_dir))
    assert "FileScan parquet" in plan and not any(
        keyword in plan for keyword in ("binaryFile", "Arrow", "Python")
    )

"""Parse XLSX workbooks on the executors. Workbooks are not splittable, so processing is parallelized by file."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.sources import xlsx
from tillwright.sources.pieces import SourceFiles, piece_schema

ROWS_PER_CHUNK = 5000

# Serialize the XLSX parser with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(files: SourceFiles, schema: StructType) -> DataFrame:
    """Parse the first sheet of each workbook into chunks, mapping cells to ``schema`` by position.

    Row 1 is the header. Cells are read as strings; empty cells are null, and rows that are empty in all
    declared columns are skipped.
    """
    output_schema = piece_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)
    column_indices = range(len(schema))

    def iter_chunks(name: str, content: bytes) -> Iterator[dict]:
        headers, records = [], []
        try:
            for row_number, cells in xlsx.iter_sheet_rows(content):
                record = tuple(map(cells.get, column_indices))
                if row_number == 1:
                    headers = list(cells.values())
                elif any(record):
                    records.append(record)
                if len(records) == ROWS_PER_CHUNK:
                    yield {
                        "file_name": name,
                        "row_count": len(records),
                        "records": records,
                    }
                    records = []
        except xlsx.CORRUPT_WORKBOOK_ERRORS:
            headers, records = None, []
        # Emit the headers last so a workbook that fails partway through parsing is never marked readable.
        yield {
            "file_name": name,
            "headers": headers,
            "row_count": len(records),
            "records": records,
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per-batch overhead exceeds the cost of transferring a small workbook's rows, so buffer many into one batch.
        buffer, buffered_rows = [], 0
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"], strict=True):
                for chunk in iter_chunks(name.as_py(), content.as_py()):
                    buffer.append(chunk)
                    buffered_rows += chunk["row_count"] + 1
                    if buffered_rows >= ROWS_PER_CHUNK:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_rows = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.whole.select("file_name", "content").mapInArrow(
        parse_batches, output_schema
    )

"""Reader for multi-line JSON files, each containing an array of objects or a single object.

Rows are parsed by Spark's built-in reader. That reader accepts trailing content after a document and cannot
distinguish a missing key from a null, so a second pass validates each file without retaining its values.
Documents are not splittable, so processing is parallelized by file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tillwright.operators.columns import quoted
from tillwright.sources.pieces import SourceFiles, file_name, piece_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(files: SourceFiles, schema: StructType) -> DataFrame:
    """Parse JSON documents into chunks. Invalid documents are treated as unreadable."""
    records_df = records(files.reader, files.folder, schema)
    return summarize_documents(files.whole, schema).unionByName(
        records_df, allowMissingColumns=True
    )


def records(
    reader: DataFrameReader, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Return one chunk per object, mapping keys to ``schema`` by exact name. Values of the wrong type become null."""
    df = reader.options(multiLine=True, **STRICT_JSON_OPTIONS).json(paths, schema)
    return df.select(
        file_name(), array(struct(*map(quoted, schema.names))).alias("records")
    )


def summarize_documents(documents_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one metadata-only chunk per document, with its top-level keys and object count if it is valid."""
    output_schema = piece_schema(schema)[:-1]
    arrow_schema = to_arrow_schema(output_schema)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not a JSON number.")

    def summarize_document(content: pa.Buffer) -> dict:
        key_cache = {}

        def intern_keys(pairs: list[tuple]) -> tuple:
            """Replace an object with a tuple of its keys, shared by all objects with the same keys."""
            keys = next(zip(*pairs), ())
            return key_cache.setdefault(keys, keys)

        hooks = {
            "object_pairs_hook": intern_keys,
            "parse_int": bool,
            "parse_float": bool,
            "parse_constant": reject_constant,
        }
        try:
            document = json.loads(str(content, "utf-8-sig"), **hooks)
        except (ValueError, RecursionError):
            return {}
        objects = document if isinstance(document, list) else [document]
        if not all(isinstance(entry, tuple) for entry in objects):
            return {}
        headers = sorted(
            {key.encode(errors="replace") for keys in set(objects) for key in keys}
        )
        return {"headers": headers, "row_count": len(objects)}

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_name"].to_pylist(), batch["content"], strict=True)
            summaries = [
                {"file_name": name, **summarize_document(content.as_buffer())}
                for name, content in files
            ]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    summaries_df = documents_df.select("file_name", "content").mapInArrow(
        summarize_batches, output_schema
    )
    return summaries_df.withColumn("records", lit(None).cast(ArrayType(schema)))

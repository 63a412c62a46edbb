"""Reader for CSV files with a header and one record per line. Large files are split across tasks.

Setting up Spark's file readers takes far longer than parsing a small file, so small files are read whole, in one pass.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tillwright.operators.columns import quoted
from tillwright.sources.pieces import SourceFiles, file_name

# Matches a comma and the following field: an optional quoted part, then any text up to the next comma.
CELL_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*)'
NON_BLANK_PATTERN = r"[^\x00- ]"
MAX_WHOLE_BYTES = 4 << 20
# ``from_csv`` treats U+FFFF as a record terminator, so it is escaped with U+FFFE, as is U+FFFE itself.
ESCAPE_SEQUENCES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def read_csv(files: SourceFiles, schema: StructType) -> DataFrame:
    """Parse CSV files into chunks, mapping fields to the string columns of ``schema`` by position.

    Lines end in LF or CRLF, embedded quotes are doubled and backslashes are literal. Missing
    and empty fields are null; extra fields, blank lines and a byte-order mark are ignored.
    """
    size_threshold = min(
        MAX_WHOLE_BYTES, files.whole.sparkSession._jconf.filesMaxPartitionBytes()
    )
    is_large = col("size") > size_threshold
    chunks_df = _read_whole_files(files.whole.filter(~is_large), schema)
    if files.whole.filter(is_large).isEmpty():
        return chunks_df
    return chunks_df.unionByName(
        _read_split_files(files.reader, files.folder, schema, size_threshold)
    )


def _read_whole_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file into a single chunk."""

    def build_record(fields: Column) -> Column:
        return struct(
            *(
                _parse_field(_unescape(fields[name])).alias(name)
                for name in schema.names
            )
        )

    text = regexp_replace(col("content").cast("string"), r"\A\uFEFF", "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_BLANK_PATTERN))
    non_empty_df = files.filter(col("content") != lit(BOM_UTF8)).select(
        "file_name", lines.alias("lines")
    )
    data_lines = F.slice("lines", 2, size("lines"))
    schema_ddl = lit(", ".join(f"{quoted(name)} string" for name in schema.names))
    parsed_rows = transform(
        data_lines, lambda line: from_csv(_escape(line), schema_ddl, {"escape": '"'})
    )
    return non_empty_df.select(
        "file_name",
        _split_cells(_strip_trailing_cr(coalesce(get("lines", 0), lit("")))).alias(
            "headers"
        ),
        size(data_lines).cast("long").alias("row_count"),
        transform(parsed_rows, build_record).alias("records"),
    )


def _read_split_files(
    reader: DataFrameReader, input_dir: str, schema: StructType, size_threshold: int
) -> DataFrame:
    """Parse files larger than ``size_threshold`` bytes into one chunk per header and one per record."""
    reader = reader.option("lineSep", "\n")
    is_large = col("_metadata.file_size") > size_threshold
    lines_df = reader.text(input_dir).filter(is_large)
    headers_df = _first_lines(lines_df).select(
        "file_name", _split_cells(col("line")).alias("headers")
    )
    fields = [_parse_field(col(quoted(name))).alias(name) for name in schema.names]
    records_df = (
        reader.csv(input_dir, schema, header=True, escape='"')
        .filter(is_large)
        .select(
            file_name(),
            lit(1).cast("long").alias("row_count"),
            array(struct(*fields)).alias("records"),
        )
    )
    return headers_df.unionByName(records_df, allowMissingColumns=True)


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file, or an empty string if there is none.

    Like Spark's CSV reader, this only searches the file's first split.
    """
    first_split_df = lines.filter("_metadata.file_block_start = 0")
    numbered_df = first_split_df.select(
        file_name(), "value", monotonically_increasing_id().alias("position")
    )
    non_blank_position = when(col("value").rlike(NON_BLANK_PATTERN), col("position"))
    first_line = coalesce(min_by("value", non_blank_position), lit(""))
    return numbered_df.groupBy("file_name").agg(
        _strip_trailing_cr(first_line).alias("line")
    )


def _split_cells(line: Column) -> Column:
    """Split a line with an unknown number of fields into its non-empty values."""
    quoted_parts, tails = (
        regexp_extract_all(concat(lit(","), line), lit(CELL_PATTERN), idx)
        for idx in (1, 2)
    )
    cells = zip_with(
        quoted_parts,
        tails,
        lambda text, tail: concat(regexp_replace(text, '""', '"'), tail),
    )
    return array_remove(cells, "")


def _parse_field(field: Column) -> Column:
    text = _strip_trailing_cr(field)
    return when(text != "", text)


def _escape(text: Column) -> Column:
    for character, escape_sequence in ESCAPE_SEQUENCES.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape(text: Column) -> Column:
    for character, escape_sequence in reversed(ESCAPE_SEQUENCES.items()):
        text = replace(text, lit(escape_sequence), lit(character))
    return text


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")

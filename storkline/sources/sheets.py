"""Read workbooks and CSV text as *blocks*: chunks of consecutive data rows, each with its file's header row.

Both readers take one row per file, preserve its other columns, and replace `content` with:

    problem        the parse error message; null for a readable file
    headers        the raw header row; null for an unreadable file
    header_names   the column name derived from each header
    first_row_no   the 1-based number of the block's first data row
    rows           up to BLOCK_ROWS rows, each an array of string cell values

Every file produces at least one block, so unreadable and header-only files are not dropped. This layout lets
files with different schemas share a table, and a large file never has to fit in a single row.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from storkline.functions.names import column_name, column_names
from storkline.operators.skew import ensure_parallelism
from storkline.register import SHEET_NAME
from storkline.sources.xlsx import Workbook

BLOCK_ROWS = 500
_BLOCKS_PER_BATCH = 100
_BLOCK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "headers": pa.list_(pa.string()),
        "header_names": pa.list_(pa.string()),
        "first_row_no": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)

# CSV grammar. The quantifiers are possessive, so matching takes linear time and constant stack space.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_PREAMBLE_PATTERN = r"\A\ufeff?+[\r\n]*+"


def file_columns(blocks_df: DataFrame) -> list[str]:
    """Return the columns that identify a block's source file."""
    return [name for name in blocks_df.columns if name not in _BLOCK_SCHEMA.names]


def _workbook_blocks(content: bytes, sheet_name: str) -> Iterator[dict]:
    try:
        rows = Workbook(content).rows(sheet_name)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise zip, zlib, XML, lookup or value errors; it must not fail the other files.
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    if not rows:
        yield {"problem": "the sheet is empty"}
        return
    header_info = {
        "headers": rows[0],
        "header_names": [column_name(header, i) for i, header in enumerate(rows[0])],
    }
    for start in range(1, max(len(rows), 2), BLOCK_ROWS):
        yield header_info | {
            "first_row_no": start,
            "rows": rows[start : start + BLOCK_ROWS],
        }


def _block_batch(
    files: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
) -> pa.RecordBatch:
    left = files.drop_columns("content").take(file_indices)
    right = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
    return pa.RecordBatch.from_arrays(
        left.columns + right.columns, left.column_names + right.column_names
    )


def read_workbooks(
    files: DataFrame, sheet_name: str = SHEET_NAME, only: DataFrame | None = None
) -> DataFrame:
    """Parse the named sheet of each XLSX file into blocks, optionally filtering to files that match a row in `only`.

    Zip archives are not splittable, so parsing is parallelized across files.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks = [], []
            for file_index, content in enumerate(batch["content"]):
                for block in _workbook_blocks(content.as_py(), sheet_name):
                    if len(blocks) == _BLOCKS_PER_BATCH:
                        yield _block_batch(batch, file_indices, blocks)
                        file_indices, blocks = [], []
                    file_indices.append(file_index)
                    blocks.append(block)
            if blocks:
                yield _block_batch(batch, file_indices, blocks)

    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    selected_df = (
        files
        if only is None
        else files.join(only, only.columns, "left_semi").select(*files.columns)
    )
    return ensure_parallelism(selected_df, files).mapInArrow(parse_batches, schema)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _split_into_blocks(text: Column, width: Column) -> Column:
    """Split CSV text into blocks of well-formed records with `width` fields. Any unparsed remainder yields ''."""
    pattern = rf"(?:(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{%d}}+(?:[\r\n]++|\z)){{1,{BLOCK_ROWS}}}+"
    return F.regexp_extract_all(
        text,
        F.format_string(rf"(?s)(?:{_PREAMBLE_PATTERN})?+({pattern})|.+", width - 1),
        1,
    )


def read_csv_texts(files: DataFrame) -> DataFrame:
    """Parse each file's CSV text into blocks using its own header record.

    Spark's CSV reader requires one schema for all files and tolerates malformed quoting. Here, a file is flagged as
    unreadable if it has no records, a stray or unclosed quote, or a record whose field count differs from the header's.
    """
    file_cols = files.drop("content").columns
    text = F.col("content")
    headers = F.col("headers")
    block_texts = F.col("block_texts")
    is_well_formed = F.try_element_at(block_texts, F.lit(-1)) != ""
    blocks_df = (
        files.withColumn(
            "header_record",
            F.regexp_extract(text, f"{_PREAMBLE_PATTERN}({_RECORD_PATTERN})", 1),
        )
        .withColumn("headers", _parse_fields(F.col("header_record")))
        .withColumn("block_texts", _split_into_blocks(text, F.size(headers)))
        .select(
            *file_cols,
            headers,
            F.posexplode_outer(F.when(is_well_formed, block_texts)).alias(
                "block_no", "block"
            ),
        )
    )
    is_readable = F.col("block").isNotNull()
    records = F.regexp_extract_all("block", F.lit(_RECORD_PATTERN), 0)
    data_records = F.slice(
        records, F.when(F.col("block_no") == 0, 2).otherwise(1), BLOCK_ROWS
    )
    return ensure_parallelism(blocks_df, files).select(
        *file_cols,
        F.when(
            ~is_readable,
            "there is no record, or one is malformed or not as wide as the header",
        ).alias("problem"),
        F.when(is_readable, headers).alias("headers"),
        F.when(is_readable, column_names(headers)).alias("header_names"),
        F.greatest(F.col("block_no").cast("bigint") * BLOCK_ROWS, F.lit(1)).alias(
            "first_row_no"
        ),
        F.transform(data_records, _parse_fields).alias("rows"),
    )

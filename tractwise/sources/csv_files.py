"""Read CSV files with headers into typed DataFrames.

``read_csv`` is the fast path for trusted files. Incoming files go through ``split_records``, which
also numbers records and validates headers and field counts so that every rejected file or record
can be traced. Spark's CSV reader does not report this information. Python is used only to split
large files at record boundaries; fields are parsed in the JVM.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.cells import is_missing_text, parse_text
from tractwise.functions.schema import quoted
from tractwise.operators.census import parse_columns, with_inferred_types
from tractwise.sources.files import CHUNK_BYTES, split_into_chunks

# Lineage columns identifying a record's source file and position.
ORIGIN = ("file_name", "record_no")

_RECORDS_PER_CHUNK = 2048

# A field is an optional quoted part followed by unquoted text. Possessive quantifiers keep matching
# linear-time and non-recursive regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"\G(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AFTER_COMMA = rf",({_FIELD})"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)'
_SIMPLE_QUOTED_RECORD = r'\A"[^"]*+(?:","[^"]*+)*+"\z'
_UNTERMINATED_QUOTE = rf'(?s)\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    skip: Column | None = None,
) -> DataFrame:
    """Read CSV files with a common header, recognising missing values and inferring types.

    Rows matching ``skip``, such as a description row, are dropped before schema inference. Passing
    ``column_types`` avoids the inference pass. Large files are split across tasks unless an
    initial scan detects a multiline field.
    """
    line = F.col("value")
    unterminated_lines = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNTERMINATED_QUOTE)
    )
    multiline = not unterminated_lines.isEmpty()
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(path)
    if skip is not None:
        raw_df = raw_df.filter(~skip.eqNullSafe(True))
    return (
        with_inferred_types(raw_df)
        if column_types is None
        else parse_columns(raw_df, column_types)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    inner_text = F.substr(record, F.lit(2), F.length(record) - 2)
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_SIMPLE_QUOTED_RECORD), F.split(inner_text, '","'))
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _is_header(record: Column, header: Sequence[str]) -> Column:
    pattern = "\n".join(map(re.escape, header))
    fields = _fields(record)
    return (F.size(fields) == len(header)) & F.array_join(fields, "\n").rlike(
        rf"(?iu)\A{pattern}\z"
    )


def _split_csv(content: memoryview) -> Iterator[bytes]:
    """Yield CSV chunks with the header repeated in each.

    Every chunk except the last has exactly ``_RECORDS_PER_CHUNK`` records.
    """
    record_pattern = rf"(?:\r?\n)*+(?!\Z){_FIELD}(?:,{_FIELD})*+".encode()
    chunk_regex = re.compile(b"(?:%s){1,%d}+" % (record_pattern, _RECORDS_PER_CHUNK))
    header_match = re.match(rb"(?:\xef\xbb\xbf)?+" + record_pattern, content)
    chunk_match = header_match and chunk_regex.match(content, header_match.end())
    if not chunk_match:
        yield header_match[0] if header_match else b""
    while chunk_match:
        yield header_match[0] + chunk_match[0]
        chunk_match = chunk_regex.match(content, chunk_match.end())


def split_records(
    files: DataFrame, header: Sequence[str], piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse CSV files into one row per record.

    The output columns are ``file_name``, ``record_no`` (1-based), ``fields`` and ``problem``.
    ``problem`` is null unless the record has more fields than the header. A file that is empty, or
    whose header does not match ``header`` (ignoring case), produces a single row with ``problem``
    set and a null ``record_no``. Byte-order marks and empty lines are ignored, and both LF and CRLF
    line endings are supported.
    """
    text = F.col("content").cast("string")
    first_record = F.get("records", 0)
    file_error = F.when(first_record.isNull(), "empty file")
    file_error = file_error.when(~_is_header(first_record, header), "unexpected header")
    data_records = F.expr(
        """CASE WHEN file_problem IS NULL THEN slice(records, 2, size(records))
                WHEN piece = 0 THEN array(NULL) END"""
    )
    record_no = F.col("piece") * _RECORDS_PER_CHUNK + F.col("at") + 1
    field_count_error = F.when(F.size("fields") > len(header), "too many fields")
    return (
        split_into_chunks(files, _split_csv, piece_bytes)
        .withColumn("records", F.regexp_extract_all(text, F.lit(_RECORD)))
        .withColumn("file_problem", file_error)
        .select(
            "file_name",
            "piece",
            "file_problem",
            F.posexplode(data_records).alias("at", "record"),
        )
        .withColumn("fields", _fields(F.col("record")))
        .select(
            "file_name",
            F.when(F.col("file_problem").isNull(), record_no).alias("record_no"),
            "fields",
            F.coalesce("file_problem", field_count_error).alias("problem"),
        )
    )


def check_types(records: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Set ``problem`` on records where a non-missing value cannot be parsed as its column type."""
    type_errors = []
    for position, (name, data_type) in enumerate(column_types.items()):
        field = f"get(fields, {position})"
        if data_type != "string":
            is_invalid = f"NOT {is_missing_text(field)} AND {parse_text(field, data_type)} IS NULL"
            type_errors.append(
                F.when(F.expr(is_invalid), f"{name} is not a {data_type}")
            )
    return records.withColumn("problem", F.coalesce("problem", *type_errors))


def accepted_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return valid records with a string column per header name, padding short rows with nulls."""
    field_exprs = [
        f"get(fields, {position}) AS {quoted(name)}"
        for position, name in enumerate(header)
    ]
    return records.filter("problem IS NULL").selectExpr(*ORIGIN, *field_exprs)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return skipped files and rejected records with their raw fields and rejection reason."""
    return records.filter("problem IS NOT NULL")

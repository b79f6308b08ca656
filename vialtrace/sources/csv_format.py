"""Read and write the CSV dialect used to exchange feeds.

Each file starts with a header. Fields containing a comma or quote are quoted, with inner quotes doubled.
Null is an empty field, booleans are ``True`` and ``False``, timestamps are ISO 8601 with an offset, and
nested columns are JSON, in which NaN may appear unquoted. Whitespace is not trimmed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    from_csv,
    lit,
    log2,
    octet_length,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vialtrace.functions.arrays import bind_once
from vialtrace.sources.spellings import NESTED_TYPES, decode

# Columns with this prefix hold ground-truth labels for scoring and must never leak into an extract.
GROUND_TRUTH_PREFIX = "_ground_truth_"

TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}

# Spark's tokenizer fails the whole task on a line with more fields than this.
TOKENIZER_MAX_FIELDS = 20_480
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'

# Quoted fields may span lines, so files are not splittable and each must be small enough for one task.
MAX_FILE_BYTES = 128 * 1024 * 1024
# Rows up to this multiple of the average row size are never treated as oversized.
OVERSIZED_FACTOR = 4

# Upper bound on the serialized size of these types, including doubled quotes.
SCALAR_TYPES = (NumericType, BooleanType, DateType, TimestampType)
MAX_SCALAR_BYTES = 41


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _contains_strings(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_strings(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_strings(data_type.elementType)
    return isinstance(data_type, (StringType, MapType))


def _encode(value: Column, data_type: DataType) -> Column:
    """Convert a value so that Spark's CSV writer serializes it in this dialect."""
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if not isinstance(data_type, NESTED_TYPES):
        return value
    json_text = to_json(value, {**TIME_OPTIONS, "ignoreNullFields": "false"})
    # If the type contains strings, a quoted NaN is indistinguishable from the string "NaN" and must stay quoted.
    return (
        json_text
        if _contains_strings(data_type)
        else bind_once(json_text, _unquote_special_numbers)
    )


def _unquote_special_numbers(json_text: Column) -> Column:
    """Unquote NaN and infinities, which Spark writes as JSON strings. They are rare, so check before replacing."""
    has_non_finite = json_text.contains("NaN") | json_text.contains("Infinity")
    return when(
        has_non_finite, regexp_replace(json_text, '"(NaN|-?Infinity)"', "$1")
    ).otherwise(json_text)


def parse_lines(
    lines: DataFrame, schema: StructType, keep_skipped: bool = False
) -> DataFrame:
    """Replace the ``line_text`` column with the parsed fields of ``schema``. Supports streaming DataFrames.

    Each line is parsed independently, so an unclosed quote corrupts only one record and files stay
    splittable. Null lines, empty lines and headers are skipped at any position. A line with the wrong
    number of fields is returned in ``rejected_line``, with all its fields null.

    With ``keep_skipped``, skipped lines are also returned, with null fields and ``is_skipped`` set.
    """
    line = col("line_text")
    is_skipped = line.isNull() | line.isin("", ",".join(schema.names))
    may_overflow_tokenizer = (octet_length(line) >= TOKENIZER_MAX_FIELDS) & line.rlike(
        rf"\A(?:{FIELD_PATTERN},){{{len(schema)}}}"
    )
    tokens = from_csv(
        when(~is_skipped & ~may_overflow_tokenizer, line),
        _to_string_schema(schema).add("_misshapen", StringType()).toDDL(),
        {
            "escape": '"',
            "columnNameOfCorruptRecord": "_misshapen",
            "maxColumns": str(TOKENIZER_MAX_FIELDS),
        },
    )
    raw_fields = col("_fields")
    is_valid = raw_fields.isNotNull() & raw_fields["_misshapen"].isNull()
    return (
        lines.filter(lit(keep_skipped) | ~is_skipped)
        .withColumn("_fields", tokens)
        .select(
            *[
                decode(when(is_valid, raw_fields[field.name]), field.dataType).alias(
                    field.name
                )
                for field in schema
            ],
            *[name for name in lines.columns if name != "line_text"],
            when(~is_valid & ~is_skipped, line).alias("rejected_line"),
            *([is_skipped.alias("is_skipped")] if keep_skipped else []),
        )
    )


def _max_type_bytes(data_type: DataType) -> int | None:
    """Return the maximum serialized size of a value of this type in bytes, or None if it is unbounded."""
    if isinstance(data_type, StructType):
        field_sizes = [_max_type_bytes(field.dataType) for field in data_type]
        json_keys = "{" + ",".join(f'""{name}"":' for name in data_type.names) + "}"
        return (
            None if None in field_sizes else len(json_keys.encode()) + sum(field_sizes)
        )
    return MAX_SCALAR_BYTES if isinstance(data_type, SCALAR_TYPES) else None


def _max_field_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a field's size in bytes, including its quotes and delimiter.

    Arrays of bounded-size elements, such as temperature logs, are sized by length to avoid encoding them.
    """
    if type_bytes := _max_type_bytes(data_type):
        size = lit(type_bytes)
    elif isinstance(data_type, ArrayType) and (
        element_bytes := _max_type_bytes(data_type.elementType)
    ):
        size = array_size(value).cast("long") * (element_bytes + len(",")) + len("[]")
    else:
        size = octet_length(_encode(value, data_type).cast("string")).cast(
            "long"
        ) * len('""')
    return coalesce(size, lit(0)) + len('"",')


def _plan_file_sizes(
    rows: DataFrame, max_file_bytes: int
) -> tuple[DataFrame, int | None]:
    """Return the rows and the per-file row limit that keeps files within ``max_file_bytes`` (None if all fit).

    Spark can only cap files by row count. A limit based on the average row would let adjacent long logs overflow
    a file, and one based on the largest row would produce many small files. So the limit uses the largest regular
    row, and only oversized rows are repartitioned, evenly, so that each task gets at most about half a file of them.
    """
    row_size = sum(
        (_max_field_bytes(col(field.name), field.dataType) for field in rows.schema),
        lit(0),
    )
    histogram = (
        rows.select(row_size.alias("size"))
        .groupBy(ceil(log2("size")))
        .agg(
            count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        .collect()
    )
    total_bytes = sum(bucket.bytes for bucket in histogram)
    if total_bytes <= max_file_bytes:
        return rows, None
    avg_size = total_bytes / sum(bucket.rows for bucket in histogram)
    max_regular_size = max(
        bucket.largest
        for bucket in histogram
        if bucket.smallest <= OVERSIZED_FACTOR * avg_size
    )
    if oversized_bytes := sum(
        bucket.bytes for bucket in histogram if bucket.smallest > max_regular_size
    ):
        num_partitions = 2 * math.ceil(oversized_bytes / max_file_bytes)
        rows = rows.filter(row_size <= max_regular_size).union(
            rows.filter(row_size > max_regular_size).repartition(num_partitions)
        )
    return rows, max(1, max_file_bytes // max_regular_size)


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write ``rows`` as UTF-8 CSV files to a new directory, excluding ground-truth columns.

    Output is split into files of at most about ``max_file_bytes``, each with a header and complete records.
    Sizing the files evaluates ``rows`` more than once, so it must be deterministic.
    """
    export_df = rows.select(
        *[name for name in rows.columns if not name.startswith(GROUND_TRUTH_PREFIX)]
    )
    balanced_df, rows_per_file = _plan_file_sizes(export_df, max_file_bytes)
    size_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    (
        balanced_df.select(
            *[
                _encode(col(field.name), field.dataType).alias(field.name)
                for field in balanced_df.schema
            ]
        )
        .write.partitionBy(*partition_by)
        .options(header=True, escape='"', emptyValue="", **TIME_OPTIONS, **size_options)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files, such as the output of :func:`write_csv`. Quoted fields may span lines.

    ``schema`` includes any partition columns. A malformed record fails the read; for input that
    may be corrupt, use :func:`parse_lines`.
    """
    reader = spark.read.schema(_to_string_schema(schema)).options(
        header=True, escape='"', multiLine=True
    )
    raw_df = reader.option("mode", "FAILFAST").csv(folder)
    return raw_df.select(
        *[decode(col(field.name), field.dataType).alias(field.name) for field in schema]
    )

"""Text, CSV, JSON, Parquet and binary file I/O. Paths may be globs, and compressed files are decompressed on read."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.columns import Schema, all_of, as_struct_type
from millrace.functions.text import split_literal
from millrace.functions.times import MICROSECOND_TIMESTAMP_FORMATS
from millrace.operators.cleaning import cast_to_schema
from millrace.plans.lineage import cached, stored
from millrace.plans.shaping import with_column_computed_once
from millrace.session import PARQUET_TIMESTAMP_SETTINGS, fallback_settings, use_utc
from millrace.sources.storage import StorageConfig

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {
    "csv": CSV_DIALECT | MICROSECOND_TIMESTAMP_FORMATS | {"header": True},
    "json": MICROSECOND_TIMESTAMP_FORMATS,
}
MALFORMED, UNPARSED = "_malformed", "_unparsed"

# With a non-empty `nullValue`, `""` is read as an empty string and only unquoted empty fields are read as null.
CSV_PARSE_OPTIONS = CSV_DIALECT | {
    "columnNameOfCorruptRecord": MALFORMED,
    "nullValue": "\0",
}

# Matches a line whose last field has an unclosed quote.
UNCLOSED_QUOTE_PATTERN = (
    r'\A\uFEFF?(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
# Spark's CSV reader skips lines that contain only spaces and control characters.
NON_BLANK_PATTERN = r"[^\x00-\x20]"


def read_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read text into a `value` column, with one row per LF-terminated line, or per file if `whole_files` is true."""
    use_utc(spark)
    return spark.read.text(path, wholetext=whole_files, lineSep="\n")


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines into `schema`, failing on malformed records. Use `parse_json_strict` to separate them instead."""
    use_utc(spark)
    return spark.read.json(path, schema, mode="FAILFAST")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    header: bool = False,
    null_markers: Sequence[str] = (),
    multiline: bool | None = None,
    rejects: Callable[[DataFrame], object] | None = None,
    mark_unparsed: bool = False,
) -> DataFrame:
    """Read quoted CSV into `schema`, matching fields by position and casting them with `cast_to_schema`.

    Records with the wrong field count are dropped and passed to the `rejects` callback as raw text in a `record`
    column. Rows that repeat the column names are dropped wherever they appear, and `header` also skips the first
    record of each file regardless of its content. `multiline` allows line breaks in quoted fields but makes files
    non-splittable. If it is None, it is detected by an extra scan for unclosed quotes.

    `mark_unparsed` avoids that scan: a line that cannot be parsed on its own produces a row of nulls with the added
    `UNPARSED` column set to true. See `materialize_csv`.
    """
    if mark_unparsed and (header or multiline):
        raise ValueError(
            "mark_unparsed takes each line on its own, so it allows neither header nor multiline"
        )
    use_utc(spark)
    schema = as_struct_type(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, MALFORMED)]
    )
    # Only the file reader supports partition discovery from `column=value` directories.
    if mark_unparsed and (lines_df := spark.read.text(path)).columns == ["value"]:
        raw_df = _parse_lines(lines_df, string_schema)
    else:
        if multiline is None:
            multiline = (
                not spark.read.text(path)
                .filter(_has_unclosed_quote(F.col("value")))
                .isEmpty()
            )
        raw_df = spark.read.options(**CSV_PARSE_OPTIONS).csv(
            path, string_schema, header=header, multiLine=multiline
        )
        raw_df = raw_df.withColumn(UNPARSED, F.lit(False))
    # The header filter references every field, so column pruning cannot disable the parser's field count check.
    records_df = raw_df.filter(
        ~all_of(F.lower(raw_df[name]).eqNullSafe(name.lower()) for name in schema.names)
    )
    if rejects:
        rejects(
            records_df.filter(F.isnotnull(MALFORMED)).select(
                F.col(MALFORMED).alias("record")
            )
        )
    output_schema = (
        StructType([*schema, StructField(UNPARSED, BooleanType())])
        if mark_unparsed
        else schema
    )
    return cast_to_schema(
        records_df.filter(F.isnull(MALFORMED)).drop(MALFORMED),
        output_schema,
        null_markers,
    )


def materialize_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    transform: Callable[[DataFrame], DataFrame],
    multiline: bool | None = None,
) -> DataFrame:
    """Apply `transform` to the output of `read_csv` and materialize it. `transform` must preserve all rows and columns.

    If `multiline` is None, unclosed quotes are detected during parsing, so the files are normally read once. They are
    reprocessed only if an unparsed line is found.
    """
    if multiline is None:
        result_df = stored(transform(read_csv(spark, path, schema, mark_unparsed=True)))
        # Parquet statistics resolve this filter without scanning the rows.
        if result_df.filter(UNPARSED).isEmpty():
            return result_df.drop(UNPARSED)
    return stored(transform(read_csv(spark, path, schema, multiline=multiline)))


def infer_csv_schema(
    spark: SparkSession, path: str, null_markers: Sequence[str] = ()
) -> StructType:
    """Infer a schema using the header for column names and the narrowest type that fits each column's values."""
    raw_df = spark.read.options(**CSV_DIALECT).csv(path, header=True, multiLine=True)
    raw_df = raw_df.replace(list(null_markers), None) if null_markers else raw_df

    def infer_column_type(name: str):
        raw_col = raw_df[name]
        casts = {
            dtype: raw_col.try_cast(dtype)
            for dtype in ("bigint", "double", "boolean", "date", "timestamp")
        }
        casts["date"] = F.when(F.length(raw_col) <= len("yyyy-MM-dd"), casts["date"])
        candidate_types = [
            F.when(F.count(cast_col) == F.nullifzero(F.count(raw_col)), dtype)
            for dtype, cast_col in casts.items()
        ]
        return F.coalesce(*candidate_types, F.lit("string"))

    dtypes = raw_df.agg(*map(infer_column_type, raw_df.columns)).first()
    return StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in zip(raw_df.columns, dtypes))
    )


def read_delimited(
    spark: SparkSession, path: str, delimiter: str, column_names: Sequence[str]
) -> DataFrame:
    """Split lines into string columns and add `filename`. Quotes and line endings are removed; missing fields are null."""
    parts = split_literal(F.translate("value", '"\r\n', ""), delimiter)
    lines_df = read_lines(spark, path).select(
        parts.alias("parts"), F.col("_metadata.file_name").alias("filename")
    )
    return lines_df.select(
        *[F.get("parts", i).alias(name) for i, name in enumerate(column_names)],
        "filename",
    )


def read_listed_files(
    manifest_df: DataFrame, path_col: str, files_per_batch: int = 64
) -> DataFrame:
    """Add a binary `content` column with the contents of the file at `path_col`. A missing file fails the job.

    Tasks open the files directly, which avoids listing directories and passing file contents through a join.
    """
    storage_config = StorageConfig.of(manifest_df.sparkSession)

    def read_file(uri):
        filesystem, path = storage_config.locate(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall()

    def add_content_column(batches):
        for batch in batches:
            for offset in range(0, batch.num_rows, files_per_batch):
                chunk = batch.slice(offset, files_per_batch)
                contents = [
                    read_file(uri) for uri in chunk.column(path_col).to_pylist()
                ]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return manifest_df.mapInArrow(
        add_content_column,
        StructType([*manifest_df.schema, StructField("content", BinaryType())]),
    )


def export(
    df: DataFrame,
    folder: str,
    file_format: str,
    *,
    shards: int | None = None,
    by: Sequence[str] = (),
    **options,
) -> None:
    """Write `df` as "csv", "json", "text" or "parquet" files, overwriting `folder`.

    `shards` sets the number of write tasks, and `by` lists the columns to partition the output by.
    """
    writer = (
        (df.repartition(shards) if shards else df)
        .write.mode("overwrite")
        .format(file_format)
    )
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "static")
    with fallback_settings(df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
        writer.options(**FORMAT_OPTIONS.get(file_format, {}) | options).save(folder)


def fan_out(df: DataFrame, *sinks: Callable[[DataFrame], object]) -> None:
    """Cache `df` and pass it to each sink, so the source is read only once."""
    with cached(df):
        for sink in sinks:
            sink(df)


def _parse_lines(lines_df: DataFrame, string_schema: StructType) -> DataFrame:
    """Parse each non-blank line as CSV, flagging lines that cannot be parsed on their own as `UNPARSED`."""
    line = F.col("value")
    # Unlike the file reader, `from_csv` treats the noncharacter U+FFFF as a record terminator.
    is_unparsed = _has_unclosed_quote(line) | line.contains("\uffff")
    flagged_df = lines_df.filter(line.rlike(NON_BLANK_PATTERN)).withColumn(
        UNPARSED, is_unparsed
    )
    fields = F.when(
        ~F.col(UNPARSED), F.from_csv(line, string_schema.toDDL(), CSV_PARSE_OPTIONS)
    )
    return with_column_computed_once(flagged_df, "fields", fields).select(
        "fields.*", UNPARSED
    )


def _has_unclosed_quote(line: Column) -> Column:
    """Check for an unclosed quote, running the expensive regex only on lines that contain an unescaped quote."""
    return F.replace(line, F.lit('""')).contains('"') & line.rlike(
        UNCLOSED_QUOTE_PATTERN
    )

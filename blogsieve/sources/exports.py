"""Read the crawler's JSON export files as whole arrays or line by line.

*Files* are rows of ``(file_name, body)`` and *lines* are rows of ``(file_name, line)``. Both can
come from a table that stores the files or from the files themselves.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blogsieve.functions.columns import ColumnOrName, to_column, bind
from blogsieve.functions.strict_json import infer_field_types, parse_array, parse_line
from blogsieve.operators.skew import join_lookup
from blogsieve.session import materialize, materialize_as_table
from blogsieve.sources.folders import Folder


def _relative_file_name(
    spark: SparkSession, path: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each file's path relative to the deepest directory in ``path`` before any glob."""
    root = Folder(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
    prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root.depth - root.is_file()}}}/"
    # Spark percent-encodes paths but leaves '+' as is, so escape it before URL-decoding.
    encoded = F.replace(
        F.regexp_replace(uri_col, prefix_pattern, ""), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded).alias("file_name")


def _has_text(text: ColumnOrName) -> Column:
    return to_column(text).rlike(r"\S")


def _non_blank_lines(body: ColumnOrName) -> Column:
    return F.filter(F.split(body, r"\r?\n"), _has_text)


def _is_array_bracket(line: Column) -> Column:
    return line.rlike(r"\A[\s\[\]]*\z")


def _list_scan_files(scan_df: DataFrame) -> DataFrame:
    """List a scan's input files in a ``value`` column without passing them through Python."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, with its relative path as ``file_name``."""
    file_name = _relative_file_name(spark, path)
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # A scan returns no rows for zero-byte files, which a crashed crawler leaves behind.
    non_empty_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        file_name
    )
    empty_df = (
        _list_scan_files(text_df)
        .select(_relative_file_name(spark, path, "value"))
        .exceptAll(non_empty_df)
    )
    files_df = text_df.select(file_name, F.col("value").alias("body"))
    return files_df.unionByName(empty_df.withColumn("body", F.lit("")))


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, *more: Column
) -> DataFrame:
    """Read the non-blank lines of all files under ``path``. Large files are split across tasks."""
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    line = F.regexp_replace("value", r"\r\z", "").alias("line")
    return text_df.select(
        _relative_file_name(text_df.sparkSession, path), line, *more
    ).filter(_has_text("line"))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split file bodies on LF or CRLF into one row per non-blank line."""
    return files_df.select(
        "file_name", F.explode(_non_blank_lines("body")).alias("line")
    )


def parse_lines(lines_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse each line into ``fields``. Invalid lines get nulls and are kept in ``corrupt_record``."""
    # The explode blocks predicate pushdown, which would run the parser again for later filters.
    parsed_df = lines_df.select(
        "*", F.explode(F.array(parse_line("line", fields))).alias("record")
    )
    corrupt_record = F.when(F.col("record").isNull(), F.col("line"))
    return parsed_df.select(
        *lines_df.columns, "record.*", corrupt_record.alias("corrupt_record")
    )


def split_corrupt(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_lines`` into valid records and corrupt lines."""
    valid_df = parsed_df.filter("corrupt_record IS NULL").drop("line", "corrupt_record")
    return valid_df, parsed_df.filter("corrupt_record IS NOT NULL").select(
        "file_name", "corrupt_record"
    )


def rejection_reason(required: str) -> Column:
    """Return why a ``parse_lines`` row is rejected (corrupt or missing field), or null if valid."""
    return F.when(F.col("corrupt_record").isNotNull(), "corrupt_line").when(
        F.col(required).isNull(), f"missing_{required}"
    )


def parse_arrays(files_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse each file's JSON array into ``records``. Invalid files get a ``reason`` and ``body``."""
    parsed_df = files_df.select(
        "*", F.explode(F.array(parse_array("body", fields))).alias("records")
    )
    is_invalid = F.col("records").isNull()
    reason = F.when(~_has_text("body"), "blank").otherwise("not_one_array")
    return parsed_df.select(
        "file_name",
        "records",
        F.when(is_invalid, reason).alias("reason"),
        F.when(is_invalid, F.col("body")).alias("body"),
    )


def recover_records(files_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse each file as a single JSON array, falling back to line-by-line parsing.

    Each record has its ``file_name``, a zero-based ``pos`` and its fields. Corrupt lines from
    the fallback have only ``file_name`` and ``corrupt_record``.
    """

    def build_entry(record: Column, line: Column) -> Column:
        return F.struct(
            record.alias("record"), F.when(record.isNull(), line).alias("line")
        )

    def order_valid_first(entries: Column) -> Column:
        valid_entries = F.filter(entries, lambda entry: entry["line"].isNull())
        return F.concat(
            valid_entries, F.filter(entries, lambda entry: entry["line"].isNotNull())
        )

    def parse_entry(line: Column) -> Column:
        return bind(parse_line(line, fields), lambda record: build_entry(record, line))

    array_entries = F.transform(
        parse_array("body", fields), lambda record: build_entry(record, F.lit(""))
    )
    entries = F.coalesce(
        array_entries,
        bind(F.transform(_non_blank_lines("body"), parse_entry), order_valid_first),
    )
    return files_df.select(
        "file_name", F.posexplode(entries).alias("pos", "entry")
    ).select(
        "file_name",
        F.when(F.isnull("entry.line"), F.col("pos")).alias("pos"),
        "entry.record.*",
        F.col("entry.line").alias("corrupt_record"),
    )


def parse_record_lines(lines_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Apply ``parse_lines``, skipping lines that contain only array brackets."""
    return parse_lines(lines_df.filter(~_is_array_bracket(F.col("line"))), fields)


def read_records(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Read the same records as ``recover_records`` from files that may be too large for one task.

    Files are read line by line. A file is reassembled only if it looks like an array and does
    not have one record per line. Rows have ``file_name``, ``written_at``, ``place`` (the sort
    key within the file), the fields and ``corrupt_record``.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("serial")
    )
    written_at = F.col("_metadata.file_modification_time").alias("written_at")
    lines_df = read_lines(spark.read, path, written_at, position.alias("place"))
    lines_df = materialize_as_table(parse_lines(lines_df, fields))
    is_content = ~_is_array_bracket(F.col("line"))
    line_records_df = lines_df.filter(is_content).drop("line")

    is_corrupt = F.col("corrupt_record").isNotNull()
    opens_array = F.min_by(F.col("corrupt_record").rlike(r"\A\s*\["), "place")
    candidate_files_df = lines_df.groupBy("file_name").agg(
        (opens_array & F.bool_or(is_corrupt & is_content)).alias("doubtful")
    )
    candidate_files_df = materialize(candidate_files_df.filter("doubtful"))
    if candidate_files_df.isEmpty():
        return line_records_df
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    arrays_df = materialize_as_table(
        join_lookup(lines_df, candidate_files_df, ["file_name"], spread_by=["place"])
        .groupBy("file_name", "written_at")
        .agg(F.min("place").alias("first"), body.alias("body"))
        .select(
            "file_name",
            "written_at",
            "first",
            parse_array("body", fields).alias("records"),
        )
    ).filter("records IS NOT NULL")
    array_records_df = arrays_df.select(
        "*", F.posexplode("records").alias("pos", "record")
    ).select(
        "file_name",
        "written_at",
        F.col("first").withField("serial", F.col("pos").cast("long")).alias("place"),
        "record.*",
    )
    joined_df = join_lookup(
        line_records_df,
        arrays_df.select("file_name", "first"),
        ["file_name"],
        "left",
        spread_by=["place"],
    )
    unmatched_df = joined_df.filter("first IS NULL").drop("first")
    return unmatched_df.unionByName(array_records_df, allowMissingColumns=True)


def audit_files(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the file's state and counts of array records, valid and corrupt lines."""
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    stats_df = files_df.select(
        *passthrough_cols,
        _has_text("body").alias("has_text"),
        F.array_size(parse_array("body", {})).cast("long").alias("array_records"),
        F.transform(
            _non_blank_lines("body"), lambda line: parse_line(line, {}).isNotNull()
        ).alias("good"),
    )
    file_state = F.when(~F.col("has_text"), "blank").when(
        F.isnull("array_records"), "other"
    )
    return stats_df.select(
        *passthrough_cols,
        file_state.otherwise("array").alias("file_state"),
        "array_records",
        F.size(F.array_remove("good", False)).cast("long").alias("good_lines"),
        F.size(F.array_remove("good", True)).cast("long").alias("corrupt_lines"),
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count valid records per top-level field and JSON type, along with the total record count."""
    records_df = parse_lines(lines_df, {}).filter("corrupt_record IS NULL")
    # Append a null sentinel to every record so the same aggregation also yields the total.
    fields = F.array_append(infer_field_types("line"), F.lit(None))
    counts_df = materialize(
        records_df.select(F.explode(fields).alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("n_records"))
    )
    total = counts_df.filter("field IS NULL").select("n_records").scalar()
    return counts_df.filter("field IS NOT NULL").select(
        "field.*", "n_records", total.alias("total_records")
    )

"""Locate and read a job's input tables."""

import warnings
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from blogsieve.operators.ranking import add_row_number
from blogsieve.operators.skew import spread
from blogsieve.schemas import POST_FIELDS, TABLE_SCHEMAS
from blogsieve.session import new_shared_path
from blogsieve.sources import exports
from blogsieve.sources.folders import Folder

# A directory with one ``NAME.parquet`` per table, or a mapping from table name to location. A
# location is a Parquet path, or a ``json:``-prefixed path to files in the crawler's JSON format.
Inputs = str | Mapping[str, str]

# Stop words are embedded in the query plan, so the list size is capped.
MAX_STOP_WORDS = 100_000


def resolve_table_locations(folder: str, **others: str) -> dict[str, str]:
    """Map each table name to its path under ``folder``, with overrides from ``others``."""
    return {
        name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in TABLE_SCHEMAS
    } | others


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines, failing the job on any corrupt line.

    Omitting ``schema`` costs an extra pass over the files for schema inference.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST", lineSep="\n")


class CorruptLinesWarning(UserWarning):
    """A JSON input contained corrupt lines, which were saved to the table at ``quarantine``."""

    def __init__(self, path: str, n_lines: int, quarantine: str):
        super().__init__(
            f"{n_lines} corrupt lines of {path} were set aside in {quarantine}."
        )
        self.quarantine = quarantine


def _to_blog_posts(records_df: DataFrame) -> DataFrame:
    """Convert post records to the ``blog_posts`` schema.

    Missing ``post_id`` values are assigned in file and line order, after the highest existing id.
    """
    with_id_df, missing_id_df = (
        records_df.filter(f"post_id IS {check}") for check in ("NOT NULL", "NULL")
    )
    if not missing_id_df.isEmpty():
        next_id = with_id_df.agg(F.coalesce(F.max("post_id") + 1, F.lit(0))).first()[0]
        numbered_df = add_row_number(missing_id_df, ["file_name", "place"], "number")
        with_id_df = with_id_df.union(
            numbered_df.withColumn("post_id", F.col("number") + next_id).drop("number")
        )
    return with_id_df.select(
        "post_id",
        F.col("id").try_cast("long").alias("blog_id"),
        *[name for name in POST_FIELDS if name != "id"],
        F.col("written_at").alias("crawled_at"),
    )


def _json_fields(name: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(TABLE_SCHEMAS[name])
    }


class _TableLocation(NamedTuple):
    path: str
    is_json: bool


class Tables:
    """The input tables of one job, each read with its declared schema.

    ``corrupt_lines`` collects the corrupt lines of JSON inputs read in batch mode, and
    ``corrupt_streams`` holds those of streaming inputs, keyed by table name.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self.spark = spark
        self._locations = (
            inputs if isinstance(inputs, Mapping) else resolve_table_locations(inputs)
        )
        self._paths_read: set[str] = set()
        self._parsed: dict[str, DataFrame] = {}
        self.corrupt_lines: list[DataFrame] = []
        self.corrupt_streams: dict[str, DataFrame] = {}

    def _locate(self, name: str) -> _TableLocation:
        if name not in self._locations:
            raise ValueError(f"No location is given for the table {name}.")
        location = str(self._locations[name])
        path = location.removeprefix("json:")
        self._paths_read.add(path)
        return _TableLocation(path, is_json=path != location)

    def _read_json(self, name: str, path: str) -> DataFrame:
        """Read a JSON table, quarantining any corrupt lines and emitting a warning for them."""
        fields = (
            {"post_id": "bigint"} | POST_FIELDS
            if name == "blog_posts"
            else _json_fields(name)
        )
        valid_df, corrupt_df = exports.split_corrupt(
            exports.read_records(self.spark, path, fields)
        )
        if n_corrupt := corrupt_df.count():
            if valid_df.isEmpty():
                raise ValueError(
                    f"{path} has {n_corrupt} corrupt lines and no JSON record."
                )
            quarantine_path = new_shared_path(self.spark, f"quarantine-{name}")
            corrupt_df.write.parquet(quarantine_path)
            self.corrupt_lines.append(corrupt_df)
            warnings.warn(
                CorruptLinesWarning(path, n_corrupt, quarantine_path), stacklevel=3
            )
        return (
            _to_blog_posts(valid_df)
            if name == "blog_posts"
            else valid_df.select(*fields)
        )

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        path, is_json = self._locate(name)
        if not is_json:
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        if name.endswith("_exports"):
            return exports.read_files(self.spark, path)
        if name not in self._parsed:
            self._parsed[name] = self._read_json(name, path)
        return self._parsed[name]

    def spread(self, name: str) -> DataFrame:
        """Read the table partitioned across all cores, for jobs that parse or tokenize every row."""
        return spread(self.read(name))

    def lines(self, name: str) -> DataFrame:
        """Read the non-blank lines of a table of export files."""
        path, is_json = self._locate(name)
        if is_json:
            return exports.read_lines(self.spark.read, path)
        return exports.split_lines(self.spread(name))

    def stop_words(self) -> list[str]:
        """Collect the stop words as a sorted list."""
        rows = self.read("stop_words").dropna().take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"A stop list has at most {MAX_STOP_WORDS} words.")
        return sorted(row.word for row in rows)

    def _stream(
        self,
        path: str,
        files_per_batch: int,
        load_fn: Callable[[DataStreamReader, str], DataFrame],
    ) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if not Folder(self.spark, path).is_file():
            return load_fn(reader, path)
        # The file stream source only accepts directories and globs, so match a single file by glob.
        single_file_df = load_fn(reader, f"{path[:-1]}[{path[-1]}]")
        return single_file_df.repartition(self.spark.sparkContext.defaultParallelism)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of the existing and newly arriving files at its location.

        JSON files must have one record per line, optionally inside an array. Corrupt lines are
        routed to a separate stream in ``corrupt_streams``.
        """
        path, is_json = self._locate(name)
        if not is_json:
            return self._stream(
                path,
                files_per_batch,
                lambda reader, source: reader.schema(TABLE_SCHEMAS[name]).parquet(
                    source
                ),
            )
        fields = _json_fields(name)
        parsed_df = exports.parse_record_lines(
            self.stream_lines(name, files_per_batch), fields
        )
        valid_df, self.corrupt_streams[name] = exports.split_corrupt(parsed_df)
        return valid_df.select(*fields)

    def stream_lines(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the non-blank lines of a table of export files."""
        path, is_json = self._locate(name)
        if is_json:
            return self._stream(path, files_per_batch, exports.read_lines)
        return exports.split_lines(self.stream(name, files_per_batch))

    def version(self) -> list[tuple]:
        """Fingerprint the tables read so far. The value changes if a file is added or rewritten."""
        file_hash = F.xxhash64("path", "length", "modificationTime")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return [
            (path, *reader.load(path).agg(F.count("*"), F.bit_xor(file_hash)).first())
            for path in sorted(self._paths_read)
        ]

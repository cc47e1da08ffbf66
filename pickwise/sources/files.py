"""Readers and writers for job input and output files. All writers overwrite their previous output."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    regexp_replace,
    to_json,
    url_decode,
)
from pyspark.sql.types import StructType

from pickwise.sources import schemas
from pickwise.sources.folders import Folder

# Semicolon-delimited UTF-8 CSV with a header and quotes escaped by doubling, compatible with spreadsheets and pandas.
_CSV_DIALECT = {"sep": ";", "header": True, "encoding": "UTF-8", "escape": '"'}
# Multiline CSV files are not splittable, so cap each file at a size that a single task can handle.
_CSV_ROWS_PER_FILE = 1_000_000
# A Unicode noncharacter never appears in text. With it as the null marker, an empty field is null and "" stays empty.
_UNUSED_NULL_MARKER = "\uffff"
# Names of the part files, partition directories and staging directories that Spark writes.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_temporary|\.spark-staging-.*")
_PART_FILE_PATTERN = re.compile(r"part-\d{5,}-[0-9a-f-]{36}.*")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise FileExistsError unless `path` is new, empty or previous Spark output.

    Overwriting deletes the whole directory, so this guards against data loss from a mistyped path.
    """
    folder = Folder(df.sparkSession, path)
    if not folder.holds("_SUCCESS") and not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, folder.names())
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output, so it is not replaced"
        )
    return df.write.mode("overwrite")


def require_complete_output(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if a Spark write to it is in progress or was interrupted, since rows would be missing."""
    folder = Folder(spark, path)
    part_files = (
        []
        if folder.holds("_SUCCESS")
        else filter(_PART_FILE_PATTERN.fullmatch, folder.names())
    )
    # Listing a single file returns that file. Treat such a path as intentional and allow it without _SUCCESS.
    has_uncommitted_files = any(not path.endswith(name) for name in part_files)
    if has_uncommitted_files or folder.holds("_temporary"):
        raise FileNotFoundError(f"{path} is only partly written")
    return path


def read_folders(
    spark: SparkSession, schema: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet directories as one DataFrame. With no paths, `limit(0)` tells the optimizer that it is empty."""
    reader = spark.read.schema(schema)
    return (
        reader.options(**options).parquet(*paths)
        if paths
        else reader.parquet().limit(0)
    )


def read_partitions(
    spark: SparkSession, schema: str, path: str, partitions: Iterable[str]
) -> DataFrame:
    """Read the given `column=value` partitions, skipping missing ones. Files in other partitions are not listed."""
    existing_partitions = sorted(set(partitions) & set(Folder(spark, path).names()))
    return read_folders(
        spark,
        schema,
        [f"{path}/{partition}" for partition in existing_partitions],
        basePath=path,
    )


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str, path: str
) -> DataFrame:
    """Overwrite a Parquet table with a small set of driver-side rows, such as model coefficients."""
    columns = [pa.array(column) for column in zip(*rows)]
    # An Arrow table is passed directly to the JVM; a list of rows would start Python workers.
    data = pa.table(columns, names=StructType.fromDDL(schema).names) if rows else []
    return write_parquet(spark.createDataFrame(data, schema).repartition(1), path)


def read_meta(spark: SparkSession, path: str) -> DataFrame:
    """Read the meta table."""
    return spark.read.schema(schemas.META).parquet(require_complete_output(spark, path))


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read the recommendations table."""
    return spark.read.schema(schemas.RECOMMENDATIONS).parquet(
        require_complete_output(spark, path)
    )


def read_rejected_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected requests, for which no report was generated."""
    return spark.read.schema(schemas.REJECTED_REQUESTS).parquet(
        require_complete_output(spark, path)
    )


def read_json_lines(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read raw JSON Lines dump files into the `match_lines` schema. With `whole_files`, each file is one document.

    The file name becomes `collector` and its modification time `landed_at`. Line ids are unique only within
    a single read. Lines remain unparsed until `operators.dump.parse_lines` applies the declared schema.
    """
    return spark.read.text(path, wholetext=whole_files).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS collector",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),"
        " TIMESTAMP_NTZ '1970-01-01') AS landed_at",
        "value AS line",
    )


def read_catalog_documents(
    spark: SparkSession, path: str, version: str = ""
) -> DataFrame:
    """Read downloaded catalog files, one per `version=<version>` partition, into the `catalog_docs` schema.

    If `path` has no such partitions, it is read as the catalog file for the given `version`.
    """
    if version and not any(
        name.startswith("version=") for name in Folder(spark, path).names()
    ):
        raw_df = spark.read.text(path, wholetext=True).withColumn(
            "version", lit(version)
        )
    else:
        raw_df = spark.read.schema("value string, version string").text(
            path, wholetext=True
        )
    return raw_df.selectExpr("version", "value AS doc")


def read_catalog_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the downloaded version list, a JSON array ordered newest first, into the `catalog_versions` schema."""
    return (
        _read_json_value(spark, path, "array<string>")
        .selectExpr("posexplode(value) AS (place, version)")
        .selectExpr("bigint(place) AS list_pos", "version")
    )


def read_lane_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object mapping lanes to champion names, in priority order, into the `lane_rules` schema."""
    return (
        _read_json_value(spark, path, "map<string, array<string>>")
        .selectExpr("posexplode(value) AS (priority, lane, champions)")
        .selectExpr("priority", "lane", "explode(champions) AS champion")
    )


def _read_json_value(spark: SparkSession, path: str, schema: str) -> DataFrame:
    raw_df = spark.read.text(require_complete_output(spark, path), wholetext=True)
    return raw_df.select(
        from_json("value", schema, {"mode": "FAILFAST"}).alias("value")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with semicolon-delimited CSV. Strings round-trip exactly, including surrounding whitespace."""
    create_overwrite_writer(df, path).options(
        **_CSV_DIALECT,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read player histories from semicolon-delimited CSV."""
    return _read_csv(spark, path, schemas.HISTORY)


def read_player_files(spark: SparkSession, path: str) -> DataFrame:
    """Read histories from per-player semicolon-delimited CSV files, which contain no ids or timestamps.

    `player_id` is the file name without '.csv'. Columns are matched by position, not by header name.
    """
    # File names are percent-encoded. Escape '+' first, since `url_decode` would decode it as a space.
    file_name = url_decode(expr("replace(_metadata.file_name, '+', '%2B')"))
    player_id = regexp_replace(file_name, r"\.csv$", "").alias("player_id")
    return _read_csv(spark, path, schemas.PLAYER_FILE).select(player_id, "*")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the champion catalog from semicolon-delimited CSV."""
    return _read_csv(spark, path, schemas.CATALOG)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**_CSV_DIALECT).csv(
        require_complete_output(spark, path),
        schema,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
    )


def write_assets(assets_df: DataFrame, path: str) -> None:
    """Overwrite the asset file with one pretty-printed JSON object, keyed by id and ordered by `position`.

    The assets come from a single catalog document, so they are small enough to aggregate into one row.
    """
    sorted_entries_sql = "sort_array(collect_list(struct(position, id, struct(id, name, splash, icon) AS asset)))"
    assets_by_id = expr("map_from_arrays(entries.id, entries.asset)")
    json_df = assets_df.selectExpr(f"{sorted_entries_sql} AS entries").select(
        to_json(assets_by_id, {"pretty": "true", "ignoreNullFields": "false"})
    )
    create_overwrite_writer(json_df, path).text(path)


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """Read the asset file as one row per asset, with `position` giving the key order in the file."""
    return (
        _read_json_value(spark, path, schemas.ASSET_FILE)
        .selectExpr("posexplode(value) AS (position, id, asset)")
        .select("position", "id", "asset.name", "asset.splash", "asset.icon")
    )


def write_reports(reports_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the reports as nested JSON Lines, preserving null fields and empty arrays, and read them back."""
    create_overwrite_writer(reports_df, path).json(path, ignoreNullFields=False)
    return reports_df.sparkSession.read.json(path, reports_df.schema, mode="FAILFAST")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested JSON reports."""
    return spark.read.json(
        require_complete_output(spark, path), schemas.REPORT, mode="FAILFAST"
    )

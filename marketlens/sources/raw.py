"""Reading the raw inputs.

Parquet inputs are read with the declared schema, so a column stored with
another type fails the scan instead of being coerced. CSV inputs are read with
the declared schema, the header checked against it, and ``FAILFAST`` so a
malformed record stops the load rather than disappearing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import MULTILINE_TABLES, RAW_SCHEMAS, RAW_TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw CSV input with a header line, typed by the declared schema.

    ``FAILFAST`` raises on the first record that does not fit the declared
    types. A UTF-8 byte order mark and CRLF line ends are handled by the
    reader, and the header is compared with the declared column names.

    Reviews are parsed in multi-line mode so a quoted line break stays inside
    its record; that mode cannot split a file, so it is kept to that input.
    The CSV parser would turn a CRLF inside a quoted text into LF when the file
    itself ends lines with CRLF, so multi-line inputs are read with LF as the
    record separator: quoted text keeps its bytes, and the CR that a CRLF file
    leaves at the end of each record's last field is removed from that field
    before it is cast to its declared type.
    """
    schema = RAW_SCHEMAS[name]
    reader = (spark.read.option("header", True)
              .option("mode", "FAILFAST")
              .option("encoding", "UTF-8")
              .option("quote", '"')
              .option("escape", '"')
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
              # no field holds this mark, so a blank field is NULL and a quoted empty one stays empty
              .option("nullValue", "\u0001").option("emptyValue", ""))
    if name not in MULTILINE_TABLES:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    check_csv_header(spark, path, name)
    last = schema.fields[-1]
    as_text = T.StructType(schema.fields[:-1] + [T.StructField(last.name, T.StringType(), True)])
    df = (reader.schema(as_text).option("enforceSchema", True).option("multiLine", True)
          .option("lineSep", "\n").csv(path))
    cleaned = F.regexp_replace(F.col(last.name), "\r$", "")
    return df.withColumn(last.name, F.when(cleaned == "", F.lit(None)).otherwise(cleaned)
                         .cast(last.dataType))


def check_csv_header(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the first line of any file of a CSV input is not the declared column names."""
    quoted_or_not = ",".join(f'"?{f.name}"?' for f in RAW_SCHEMAS[name].fields)
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    wrong = (lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
             .where(~F.col("header").rlike(f"^\ufeff?{quoted_or_not}\r?$")).first())
    if wrong:
        raise ValueError(f"{name}: header of {wrong['file']} is {wrong['header']!r}, declared are {RAW_SCHEMAS[name].fieldNames()}")


def check_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail when a frame's columns are not exactly the declared ones, in order."""
    expected = [f.name for f in RAW_SCHEMAS[name].fields]
    if df.columns != expected:
        raise ValueError(f"{name}: columns {df.columns} differ from declared {expected}")
    return df


@dataclass
class RawTables:
    """Lazily opened raw tables of one marketplace snapshot.

    ``base_dir`` holds one ``<name>.parquet`` per input. Each table is opened
    once per instance; nothing is read before an action runs.
    """

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}


def row_count_frame(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per frame: ``table_name`` and its row count, in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("nb_rows"))
               .select(F.lit(name).alias("table_name"), "nb_rows")
             for name, df in counts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

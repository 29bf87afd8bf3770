"""Building the warehouse from raw rows of which some are broken."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import bigint, count_where
from marketlens.operators.quarantine import RAW_RULES, REASONS, with_reasons
from marketlens.plans.concurrency import run_all
from marketlens.plans.models import Models
from marketlens.plans.warehouse.jobs import attempt_build
from marketlens.session import new_run_folder
from marketlens.sources import warehouse as wh
from marketlens.sources.raw import RawTables
from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

SET_ASIDE = "set_aside"
COUNTS_SCHEMA = "table_name string, nb_rows bigint, nb_set_aside bigint, nb_kept bigint"


def sort_out(spark: SparkSession, raw: RawTables, folder: str) -> dict[str, DataFrame]:
    """Store every raw table below ``folder`` with the reasons against each row, broken rows apart from sound ones.

    Returns the stored tables with ``reasons`` and ``set_aside``. A filter on
    ``set_aside`` reads only the files of one kind.
    """
    stored: dict[str, DataFrame] = {}

    def store(name: str) -> DataFrame:
        path = wh.model_path(folder, name)

        def keep(rule: str, keys: DataFrame) -> DataFrame:
            kept = wh.model_path(folder, f"broken_keys/{name}/{rule}")
            wh.write_table(keys, kept)
            return spark.read.schema(keys.schema).parquet(kept)

        judged = with_reasons(raw.table(name), RAW_RULES[name], {n: sound_rows(df, n) for n, df in stored.items()}, keep)
        judged.withColumn(SET_ASIDE, F.size(REASONS) > 0).write.partitionBy(SET_ASIDE).parquet(path)
        schema = T.StructType(RAW_SCHEMAS[name].fields + [T.StructField(REASONS, T.ArrayType(T.StringType())),
                                                          T.StructField(SET_ASIDE, T.BooleanType())])
        return spark.read.schema(schema).parquet(path)

    left = list(RAW_TABLES)
    while left:  # tables whose parents are sorted out go side by side
        ready = [n for n in left if stored.keys() >= set(RAW_RULES[n].parents.values())]
        stored |= run_all({n: (lambda n=n: store(n)) for n in ready})
        left = [n for n in left if n not in stored]
    return stored


def sound_rows(table: DataFrame, name: str) -> DataFrame:
    """The rows of a table from ``sort_out`` that break no rule, as they were."""
    return table.where(~F.col(SET_ASIDE)).select(*RAW_SCHEMAS[name].fieldNames())


def build_with_quarantine(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Set broken raw rows aside, then build, check and publish the warehouse from the others.

    The rows set aside stay whole, with all their reasons, below
    ``<out_root>/raw/<run>``. Returns per raw table how many rows there are, were set
    aside and were kept; no row if a check still rejects the build.
    """
    root = out_root or new_run_folder(spark, "warehouse")
    tables = sort_out(spark, RawTables(spark, base_dir), f"{root.rstrip('/')}/raw/{wh.new_version()}")
    sound = SimpleNamespace(**{name: sound_rows(df, name) for name, df in tables.items()})
    _, built = attempt_build(spark, Models(sound), root)
    counts = spark.createDataFrame([], COUNTS_SCHEMA)
    for name, df in tables.items() if built else ():
        counts = counts.unionByName(df.agg(
            F.lit(name).alias("table_name"), bigint(F.count("*")).alias("nb_rows"), count_where(F.col(SET_ASIDE)).alias("nb_set_aside"),
            count_where(~F.col(SET_ASIDE)).alias("nb_kept")))
    return counts

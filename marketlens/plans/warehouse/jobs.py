"""Jobs that load the raw inputs and build, check and publish the warehouse.

Every job takes the session and the folder holding the raw inputs (one
``<name>.parquet`` per input). Jobs that store tables write below
``spark.checkpoint.dir`` unless given an output folder, so their output
survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import locations, rollups
from marketlens.operators.quality import has_errors, quality_report
from marketlens.operators.status_history import status_periods
from marketlens.plans.concurrency import run_all
from marketlens.plans.models import ALL_MODELS, Models
from marketlens.session import new_run_folder
from marketlens.sources import warehouse as wh
from marketlens.sources.raw import RawTables, check_columns, read_raw, read_raw_csv, row_count_frame, table_path
from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

DAILY_ROLLUP = "daily_order_rollup"
CHECK_REPORT = "quality_report"

MODEL_COUNTS_SCHEMA = T.StructType([T.StructField("model", T.StringType()),
                                    T.StructField("nb_rows", T.LongType())])


def _models(spark: SparkSession, base_dir: str) -> Models:
    return Models.from_dir(spark, base_dir)


# ---------------------------------------------------------------- staging models


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned orders with date flags."""
    return _models(spark, base_dir).stg_orders


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows, one per order."""
    return _models(spark, base_dir).stg_customers


def stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines."""
    return _models(spark, base_dir).stg_order_items


def stg_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with the zero-value voucher flag."""
    return _models(spark, base_dir).stg_payments


def stg_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review and order pairs."""
    return _models(spark, base_dir).stg_reviews


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with translated categories."""
    return _models(spark, base_dir).stg_products


def stg_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers."""
    return _models(spark, base_dir).stg_sellers


def stg_geolocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct location points."""
    return _models(spark, base_dir).stg_geolocation


# ---------------------------------------------------------------- marts, stored as tables


def _stored_mart(spark: SparkSession, base_dir: str, name: str, out_root: str | None) -> DataFrame:
    root = out_root or new_run_folder(spark, "marts")
    return wh.write_model(spark, name, _models(spark, base_dir).get(name), root)


def dim_customers(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the customer dimension, store it as a table and return the stored rows."""
    return _stored_mart(spark, base_dir, "dim_customers", out_root)


def dim_products(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the product dimension, store it as a table and return the stored rows."""
    return _stored_mart(spark, base_dir, "dim_products", out_root)


def dim_sellers(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the seller dimension, store it as a table and return the stored rows."""
    return _stored_mart(spark, base_dir, "dim_sellers", out_root)


def fct_orders(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the order fact, store it partitioned by purchase month and return the stored rows."""
    return _stored_mart(spark, base_dir, "fct_orders", out_root)


def fct_order_items(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the item fact, store it partitioned by purchase month and return the stored rows."""
    return _stored_mart(spark, base_dir, "fct_order_items", out_root)


def dim_locations(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Give every zip prefix one place with its orders and sellers, store it as a table and return the stored rows."""
    m = _models(spark, base_dir)
    places = locations.dim_locations(m.stg_geolocation, m.stg_customers, m.stg_sellers)
    return wh.write_model(spark, "dim_locations", places, out_root or new_run_folder(spark, "marts"))


# ---------------------------------------------------------------- loading


def load_raw_sources(spark: SparkSession, base_dir: str, out_root: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Load the nine raw inputs with their declared types and store them as raw tables.

    ``fmt`` is ``parquet`` (``<base_dir>/<name>.parquet``) or ``csv``
    (``<base_dir>/<name>.csv``, one header line). Column names are checked
    against the declared schema before anything is written; a value that does
    not fit its declared type fails the job. Returns one row per input with
    the number of records stored.
    """
    root = out_root or new_run_folder(spark, "raw")
    readers: dict[str, DataFrame] = {}
    for name in RAW_TABLES:
        if fmt == "parquet":
            found = spark.read.parquet(table_path(base_dir, name)).columns
            expected = [f.name for f in RAW_SCHEMAS[name].fields]
            if found != expected:
                raise ValueError(f"{name}: columns {found} differ from declared {expected}")
            df = read_raw(spark, base_dir, name)
        elif fmt == "csv":
            df = read_raw_csv(spark, table_path(base_dir, name, "csv"), name)
        else:
            raise ValueError(f"unsupported format {fmt}")
        readers[name] = check_columns(df, name)

    def store(name: str) -> DataFrame:
        path = wh.model_path(root, name)
        wh.write_table(readers[name], path)
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)

    stored = run_all({name: (lambda n=name: store(n)) for name in RAW_TABLES})
    return row_count_frame(stored)


# ---------------------------------------------------------------- the whole warehouse


def build_models(spark: SparkSession, models: Models, root: str) -> dict[str, DataFrame]:
    """Write all thirteen models under ``root`` side by side and return them read from storage.

    Each model is planned from the raw inputs, which are already durable, so
    no model waits for another; the stored copies then serve the checks and
    every later reader without recomputation.
    """
    return store_models(spark, models.all(), root)


def store_models(spark: SparkSession, models: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write independent models side by side; each comes back read from storage."""
    return run_all({name: (lambda n=name, df=df: wh.write_model(spark, n, df, root))
                    for name, df in models.items()})


def publish_checked(spark: SparkSession, models: dict[str, DataFrame], root: str, version: str,
                    parts: dict[str, list[wh.Part]] | None = None) -> bool:
    """Check the stored ``models`` of ``version`` and publish them unless an error-severity check fails.

    The report of the fifty checks is kept with the version either way (see
    ``open_check_reports``). A published version also gets the daily order rollup
    that serves the overview page, and readers of ``root`` switch to it whole.
    """
    folder = wh.version_root(root, version)
    wh.write_table(quality_report(models), wh.model_path(folder, CHECK_REPORT))
    if has_errors(spark.read.parquet(wh.model_path(folder, CHECK_REPORT))):
        return False
    rollup = rollups.daily_order_rollup(models["fct_orders"], models["stg_customers"])
    wh.write_table(rollup, wh.model_path(folder, DAILY_ROLLUP))
    wh.mark_published(spark, root, version, parts)
    return True


def attempt_build(spark: SparkSession, models: Models, root: str) -> tuple[str, dict[str, DataFrame] | None]:
    """Write all thirteen models into a new version of ``root``, check them and publish them.

    Returns the version and its stored models, or None in their place when a check rejected them.
    """
    version = wh.new_version()
    built = build_models(spark, models, wh.version_root(root, version))
    return version, built if publish_checked(spark, built, root, version) else None


def build_warehouse(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Build, check and publish the thirteen models.

    All models are written once, side by side, into a new version folder of
    ``out_root`` and the fifty checks run on the stored tables. If an
    error-severity check fails nothing is published and the result is empty.
    Otherwise each model is registered as a view under its name, and one row
    per model gives its row count.
    """
    root = out_root or new_run_folder(spark, "warehouse")
    _, built = attempt_build(spark, _models(spark, base_dir), root)
    if built is None:
        return spark.createDataFrame([], MODEL_COUNTS_SCHEMA)
    wh.publish_views(built)
    counts = row_count_frame(built)
    return counts.select(F.col("table_name").alias("model"), "nb_rows")


def open_check_reports(spark: SparkSession, root: str) -> DataFrame:
    """The check reports of all builds under ``root`` with their ``version`` and whether it was ``published``."""
    reports = spark.read.parquet(f"{root.rstrip('/')}/versions/*/{CHECK_REPORT}").withColumn(
        "version", F.regexp_extract("_metadata.file_path", f"([^/]+)/{CHECK_REPORT}/", 1))
    published = wh.published_versions(spark, root).select("version", F.lit(True).alias("published"))
    return reports.join(published, "version", "left").withColumn("published", F.coalesce("published", F.lit(False)))


def build_check_results(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Attempt one build and return its kept check results, also when they rejected it.

    One row per check. Every later build under ``out_root`` keeps its own
    results; ``open_check_reports`` reads those of all builds without building.
    """
    root = out_root or new_run_folder(spark, "warehouse")
    version, _ = attempt_build(spark, _models(spark, base_dir), root)
    return open_check_reports(spark, root).where(F.col("version") == version).select(
        "published", "model", "check", "columns", "severity", "failures", "status")


def order_status_history(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store every order's periods of unbroken status and return them.

    ``operators.status_history.statuses_at`` gives the statuses at an earlier
    time from the stored rows, so a report can be repeated as it was.
    """
    raw = RawTables(spark, base_dir)
    return wh.write_model(spark, "order_status_history", status_periods(raw.shop_orders, raw.order_updates),
                          out_root or new_run_folder(spark, "status_history"))


def open_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily order rollup stored with the newest published version under ``root``."""
    version = wh.version_root(root, wh.current_version(spark, root))
    return spark.read.parquet(wh.model_path(version, DAILY_ROLLUP))


def open_warehouse(spark: SparkSession, root: str | Models, register_views: bool = False) -> Models:
    """The newest published models under ``root``, as ``Models`` for the reports.

    ``root`` may also be models opened before: a run that opens them once and
    hands them to each of its queries reads one version throughout, whatever is
    published meanwhile.
    """
    models = root if isinstance(root, Models) else Models.from_tables(wh.open_published(spark, root, list(ALL_MODELS)))
    if register_views:
        wh.publish_views(models.all())
    return models


# An analyst query used when none is given: live revenue and mean delivery time per state.
EXAMPLE_AD_HOC_SQL = """
SELECT c.customer_state,
       COUNT(*) AS nb_orders,
       CAST(SUM(o.total_payment_value) AS DOUBLE) AS revenue,
       ROUND(AVG(o.delivery_days), 2) AS avg_delivery_days
FROM fct_orders o
JOIN stg_customers c ON c.customer_id = o.customer_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY c.customer_state
ORDER BY revenue DESC
"""


def run_ad_hoc_sql(spark: SparkSession, base_dir: str, text: str = EXAMPLE_AD_HOC_SQL,
                   args: dict | None = None, warehouse_root: str | Models | None = None) -> DataFrame:
    """Run ``text`` on the thirteen published models, each a view under its name.

    They are those of ``warehouse_root``; without it, the warehouse is first
    built and published from ``base_dir``. Views that were registered before stay as they were.
    """
    if warehouse_root is None:
        warehouse_root = new_run_folder(spark, "warehouse")
        attempt_build(spark, _models(spark, base_dir), warehouse_root)
    return wh.run_sql_on(spark, open_warehouse(spark, warehouse_root).all(), text, args)

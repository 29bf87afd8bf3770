"""Jobs over continuously fed inputs: the live monthly revenue stream and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_run_folder
from marketlens.sources.raw import RawTables
from marketlens.streaming.freshness import freshness_check as _freshness
from marketlens.streaming.monthly_revenue import run_monthly_revenue
from marketlens.streaming.revenue_with_updates import run_revenue_with_updates

# Reference time and thresholds used when the caller gives none: the day after
# the snapshot's last purchase, a day to warn and three days to fail.
DEFAULT_AS_OF = dt.datetime(2018, 10, 1)
DEFAULT_WARN_HOURS = 24.0
DEFAULT_ERROR_HOURS = 72.0


def stream_monthly_revenue(spark: SparkSession, base_dir: str, state_root: str | None = None,
                           max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream ``shop_orders`` and ``order_payments`` of ``base_dir`` into the monthly result.

    Every file present is processed (up to 1,000 files per micro-batch by default) and
    the stored monthly table is returned. A later call with the same
    ``state_root`` resumes after the files already processed.
    """
    root = state_root or new_run_folder(spark, "stream_monthly_revenue")
    return run_monthly_revenue(spark, stream_source(base_dir, "shop_orders"),
                               stream_source(base_dir, "order_payments"), root, max_files_per_trigger)


def stream_revenue_with_updates(spark: SparkSession, base_dir: str, state_root: str | None = None,
                                max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream orders, payments and status reports of ``base_dir`` into monthly live and lost revenue.

    A later call with the same ``state_root`` resumes after the files already processed.
    """
    root = state_root or new_run_folder(spark, "stream_revenue_with_updates")
    paths = {name: stream_source(base_dir, name) for name in ("shop_orders", "order_payments", "order_updates")}
    return run_revenue_with_updates(spark, paths, root, max_files_per_trigger)


def stream_source(base_dir: str, name: str) -> str:
    """A file-stream path for ``<base_dir>/<name>.parquet``, whether that is one file or a folder.

    The file source wants a folder or a pattern, so the name is wrapped in a
    one-alternative glob; new files matching it are picked up by later batches.
    """
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def freshness_check(spark: SparkSession, base_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                    warn_after: float = DEFAULT_WARN_HOURS,
                    error_after: float = DEFAULT_ERROR_HOURS) -> DataFrame:
    """Age of the newest order purchase and review creation compared with ``as_of``."""
    r = RawTables(spark, base_dir)
    return _freshness({"shop_orders": (r.shop_orders, "order_purchase_timestamp"),
                       "order_reviews": (r.order_reviews, "review_creation_date")},
                      dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of,
                      float(warn_after), float(error_after))

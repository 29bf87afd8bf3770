"""Command line: run one job and store or show its result.

    spark-submit --py-files marketlens.zip -m marketlens <job> --base-dir <raw folder> \
        [--output <folder>] [--show N] [--arg name=value ...]

``<job>`` is the name of any job function in the modules of ``marketlens.plans``
(for example ``build_warehouse``, ``monthly_revenue``,
``dashboard_overview_page``). ``--arg`` passes keyword arguments such as
``start=2017-06-01`` or ``states=SP,RJ``. With ``--output`` the result is
written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from marketlens.session import build_session

JOB_MODULES = ("warehouse.jobs", "warehouse.refresh", "warehouse.quarantine", "reports.jobs", "dashboard.jobs", "profiling.jobs", "quality.jobs", "streaming.jobs")
LIST_ARGS = {"states"}
INT_ARGS = {"n", "k", "min_orders", "width", "max_files_per_trigger"}


def find_job(name: str) -> Callable:
    for path in JOB_MODULES:
        module = importlib.import_module(f"marketlens.plans.{path}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def parse_args(pairs: list[str]) -> dict[str, object]:
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key in LIST_ARGS:
            out[key] = [v for v in value.split(",") if v]
        elif key in INT_ARGS:
            out[key] = int(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="marketlens", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("--base-dir", required=True, help="folder with one <name>.parquet per raw input")
    p.add_argument("--output", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--arg", action="append", default=[], help="job keyword argument name=value")
    a = p.parse_args(argv)
    spark = build_session(app_name=f"marketlens-{a.job}")
    df = find_job(a.job)(spark, a.base_dir, **parse_args(a.arg))
    if a.output:
        df.write.mode("overwrite").parquet(a.output)
    else:
        df.show(a.show, truncate=False)

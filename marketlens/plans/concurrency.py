"""Running independent Spark jobs side by side.

Writing eight staging models one after another leaves most of a cluster idle
while each small job finishes its last tasks. Spark accepts jobs from several
driver threads at once and schedules their tasks together, so independent
writes are submitted from a small thread pool.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: Mapping[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run every task in its own thread and return the results by name, in input order.

    The first failure is raised after all tasks have ended.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: f.result() for name, f in futures.items()}

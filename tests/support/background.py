"""Run the Spark jobs of parametrized tests concurrently, since on small data they mostly wait."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` with the parameters of each selected test in the module and yield futures keyed by test name."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            item.name: pool.submit(run, **item.callspec.params)
            for item in selected_items
        }
    finally:
        pool.shutdown(cancel_futures=True)

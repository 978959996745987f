"""Run parametrized test cases concurrently. On small tables Spark spends most of its time on query planning."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_NUM_THREADS = 5


@contextmanager
def started(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    Yields futures keyed by test node ID. Each test waits on its future, which re-raises any exception from the check.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames and test.module is request.module
    ]
    executor = ThreadPoolExecutor(_NUM_THREADS)
    try:
        yield {
            test.nodeid: executor.submit(check, **test.callspec.params)
            for test in tests
        }
    finally:
        executor.shutdown(cancel_futures=True)

"""Run the slow part of parametrised tests concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest

MAX_CONCURRENT_JOBS = 5


@contextmanager
def run_ahead[R](
    request: pytest.FixtureRequest, work: Callable[..., R]
) -> Iterator[dict[tuple[Any, ...], Future[R]]]:
    """Submit ``work`` with the parameters of each selected test that uses the calling fixture.

    Small jobs use few cores, so running them concurrently is much faster. Each test still
    waits for its own result and fails independently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {tuple(case.values()): pool.submit(work, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)

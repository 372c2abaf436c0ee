"""Background compaction of the small files that workers write, outside their micro-batches."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

from claimlake.sources.tables import Table

_log = logging.getLogger(__name__)


class Compactor:
    """Compacts one table at a time in the background and waits for completion on context exit.

    A failed compaction loses no data, so it is logged without stopping any worker. The next
    compaction retries the same files.
    """

    def __init__(self) -> None:
        self._pool = ThreadPoolExecutor(1, "compactor")
        self._latest: dict[str, Future[None]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)

    def request(self, table: Table) -> None:
        """Schedule a compaction, unless one is already queued or running for the table."""
        if (future := self._latest.get(table.path)) is None or future.done():
            self._latest[table.path] = self._pool.submit(_compact, table)


def _compact(table: Table) -> None:
    try:
        table.compact()
    except Exception:
        _log.exception("%s could not be compacted.", table.path)

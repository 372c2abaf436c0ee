"""Settings for a single job or worker run."""

from dataclasses import dataclass
from datetime import UTC, datetime

from claimlake.sources.kafka import Broker

RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)
CUTOVER = datetime(2024, 1, 16, tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Storage, clock and streaming configuration for a run.

    Attributes:
        lake_dir: Directory for tables and streaming checkpoints. Reusing an earlier run's
            directory resumes that run. Defaults to a new scratch directory.
        run_time: The timestamp used as "now". A fixed value makes a load reproducible;
            ``None`` uses the wall clock, as a live worker should.
        cutover: The boundary between the historical and incremental phases of a two-phase load.
        files_per_batch: Maximum input files per micro-batch. Set it only if files arrive in
            record order. ``None`` derives the batch size from the cluster size.
        compact_every: Number of batches between background compactions of a worker's small files.
        broker: The broker that workers read message logs from; ``None`` uses the data directory.
    """

    lake_dir: str | None = None
    run_time: datetime | None = RUN_TIME
    cutover: datetime = CUTOVER
    files_per_batch: int | None = None
    compact_every: int = 25
    broker: Broker | None = None

    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC)


DEFAULTS = Settings()

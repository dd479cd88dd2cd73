"""Job run metadata and a helper for running independent writes concurrently."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for a directory, table or schema."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Run:
    """One execution of a job. Its ID and start time provide lineage for the rows it writes."""

    id: str = field(default_factory=lambda: generate_unique_name("run"))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns `run_id` and `recorded_at`."""
        return df.withColumns(
            {"run_id": F.lit(self.id), "recorded_at": F.lit(self.started_at)}
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished.

    The threads inherit the caller's scratch scope and job group, so stopping a stream also cancels
    its writes.
    """
    with ThreadPoolExecutor() as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]

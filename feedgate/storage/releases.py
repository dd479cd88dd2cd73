"""Versioned releases for outputs that a job fully overwrites.

An in-place overwrite deletes files that readers are using and leaves no data if the job fails.
Instead, each run writes a new numbered folder, which becomes the current release once complete.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from feedgate.storage import paths

_COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def new_release(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the next release's path and publish the release if the context exits without error."""
    folder = _release_path(
        output_dir, max(_list_release_numbers(spark, output_dir), default=0) + 1
    )
    yield folder
    paths.create_text(spark, paths.join_path(folder, _COMPLETION_MARKER), "")


def get_latest_release_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest complete release."""
    for number in sorted(_list_release_numbers(spark, output_dir), reverse=True):
        if paths.exists(
            spark,
            paths.join_path(_release_path(output_dir, number), _COMPLETION_MARKER),
        ):
            return _release_path(output_dir, number)
    raise FileNotFoundError(f"no complete release in {output_dir}")


def _list_release_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    names = paths.list_child_names(spark, output_dir)
    return [
        int(match[1])
        for name in names
        if (match := re.fullmatch(r"release-(\d+)", name))
    ]


def _release_path(output_dir: str, number: int) -> str:
    return paths.join_path(output_dir, f"release-{number:06d}")

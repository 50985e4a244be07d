"""Atomic writes on plain files using commit markers.

Data is written to a new directory and committed by creating an empty marker file of the same name.
Failed writes are therefore invisible to readers, and nothing is ever overwritten, renamed or
deleted. Each location must have a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyloom.sources.files import create_marker, list_dir


class Commit(NamedTuple):
    """A committed write; ``number`` is its 1-based sequence number."""

    number: int
    label: str
    path: str


def list_commits(spark: SparkSession, location: str) -> list[Commit]:
    """List the commits at ``location``, oldest first."""
    commits = []
    for name in list_dir(spark, f"{location}/_commits"):
        if match := re.fullmatch(r"(\d+)-(.+)-[0-9a-f]+", name):
            commits.append(Commit(int(match[1]), match[2], f"{location}/{name}"))
    return sorted(commits)


@contextmanager
def new_commit(
    spark: SparkSession,
    location: str,
    label: str,
    earlier: Sequence[Commit] | None = None,
) -> Iterator[Commit]:
    """Yield a pending commit with a path to write to, and commit it if the block succeeds.

    Pass the existing commits as ``earlier`` to avoid listing them again.
    """
    if not re.fullmatch(r"[\w.=-]+", label):
        raise ValueError(f"A commit label has to be usable in a file name: {label!r}")
    earlier = list_commits(spark, location) if earlier is None else earlier
    number = earlier[-1].number + 1 if earlier else 1
    name = f"{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
    yield Commit(number, label, f"{location}/{name}")
    create_marker(spark, f"{location}/_commits/{name}")

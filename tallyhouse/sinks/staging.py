"""Staged writes that replace existing tables only after all new versions are fully written.

New tables are written to a hidden staging directory next to the existing ones. A single rename marks that directory
as ready, and each table is then swapped into place. A failure before the rename leaves the destination unchanged.
A commit interrupted after it is completed by the next publish to the same directory; until then, readers locate the
pending tables with ``resolve_table_paths``. Only one process may publish to a directory at a time.

Previously published data is never deleted. It is archived under ``_replaced`` for its owner to restore or expire.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallyhouse.sinks.folders import (
    check_replaceable,
    contains,
    resolve_hadoop_path,
    glob_names,
)

_SWAP_LOCK = threading.Lock()

# This process's last abandoned staging directory per destination. A task that outlives its failed job may recreate it.
_ABANDONED_STAGING_DIRS: dict[str, str] = {}


def _move(spark: SparkSession, source: str, target: str) -> None:
    (source_path, fs), (target_path, _) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"{source} could not be moved to {target}.")


def _list_staged_tables(spark: SparkSession, draft: str) -> Iterator[str]:
    """Yield the relative paths of fully staged tables and individually staged partitions."""
    for name in glob_names(spark, draft, "[^_.]*"):
        if "=" in name or contains(spark, f"{draft}/{name}", "_SUCCESS"):
            yield name
        else:
            yield from (
                f"{name}/{partition}"
                for partition in glob_names(spark, f"{draft}/{name}", "*=*")
            )


def resolve_table_paths(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the path of a table's latest full version and any directories containing partition overrides.

    The result is ``(path, [])`` unless a commit was interrupted while swapping tables into place.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    sibling_dirs = (
        [f"{parent}/{ready}/{name}" for ready in glob_names(spark, parent, "_ready-*")]
        if parent
        else []
    )
    if complete_dirs := [
        candidate
        for candidate in sibling_dirs
        if contains(spark, candidate, "_SUCCESS")
    ]:
        return complete_dirs[-1], []
    nested_dirs = [f"{path}/{ready}" for ready in glob_names(spark, path, "_ready-*")]
    return path, [
        candidate
        for candidate in (*nested_dirs, *sibling_dirs)
        if contains(spark, candidate, "*=*")
    ]


def _commit_staged_tables(spark: SparkSession, folder: str) -> None:
    for ready_dir in glob_names(spark, folder, "_ready-*"):
        for name in _list_staged_tables(spark, f"{folder}/{ready_dir}"):
            if contains(spark, f"{folder}/{name}", ""):
                _move(
                    spark,
                    f"{folder}/{name}",
                    f"{folder}/_replaced/{ready_dir.removeprefix('_ready-')}/{name}",
                )
            _move(spark, f"{folder}/{ready_dir}/{name}", f"{folder}/{name}")


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new staging directory whose tables replace the matching ones in ``folder`` if the block succeeds."""
    commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder}/_draft-{commit_id}"
    ready_dir = f"{folder}/_ready-{commit_id}"

    def delete_dir(directory: str) -> None:
        path, fs = resolve_hadoop_path(spark, directory)
        fs.delete(path, True)

    with _SWAP_LOCK:
        _commit_staged_tables(spark, folder)
    try:
        yield staging_dir
        tables = list(_list_staged_tables(spark, staging_dir))
        for name in tables:
            check_replaceable(spark, f"{folder}/{name}")
        if tables:
            with _SWAP_LOCK:
                _move(spark, staging_dir, ready_dir)
                _commit_staged_tables(spark, folder)
                delete_dir(ready_dir)
        if abandoned_dir := _ABANDONED_STAGING_DIRS.pop(folder, None):
            delete_dir(abandoned_dir)
    except BaseException:
        _ABANDONED_STAGING_DIRS[folder] = staging_dir
        raise
    finally:
        delete_dir(staging_dir)

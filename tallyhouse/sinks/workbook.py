"""Workbook sink: a directory of named tabs that are replaced only after their new data is fully written."""

from __future__ import annotations

import copy
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.runtime import as_schema, run_concurrently
from tallyhouse.sinks.folders import contains, folder_name, overwrite_writer
from tallyhouse.sinks.formats import (
    DEFAULT_LAYOUT,
    PARQUET,
    TabFormat,
    TabLayout,
    read_with_partition_overrides,
)
from tallyhouse.sinks.periods import PeriodStore
from tallyhouse.sinks.staging import staged, resolve_table_paths

log = logging.getLogger(__name__)


class IncompleteTabError(RuntimeError):
    """Raised when a tab is missing or only partially written."""


class Workbook:
    """A collection of tabs stored at ``<folder>/<tab>``, all in the same format."""

    def __init__(
        self, spark: SparkSession, folder: str, tab_format: TabFormat = PARQUET
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tab_format = tab_format
        self._schemas: dict[str, StructType] = {}
        self._is_draft = False

    def path(self, tab: str) -> str:
        """Return the storage path of a tab."""
        return f"{self.folder}/{folder_name(tab)}"

    @contextmanager
    def edition(self) -> Iterator[Workbook]:
        """Yield an empty draft workbook whose tabs and periods are committed together when the block exits.

        Readers see the previously published data until the commit. If the block fails, nothing is committed.
        """
        if self._is_draft:
            yield self
            return
        with staged(self.spark, self.folder) as staging_dir:
            draft = copy.copy(self)
            draft.folder, draft._schemas, draft._is_draft = staging_dir, {}, True
            yield draft
        self._schemas.update(draft._schemas)
        log.info("Published %s in %s", ", ".join(sorted(draft._schemas)), self.folder)

    def write(
        self,
        tab: str,
        rows: DataFrame,
        layout: TabLayout = DEFAULT_LAYOUT,
        by: str | None = None,
    ) -> None:
        """Overwrite an entire tab. If ``by`` is set, store it as a periodic tab partitioned by that column."""
        fmt = self.tab_format.laid_out(layout)
        with self.edition() as draft:
            writer = overwrite_writer(
                fmt.partitioned(rows, by) if by else fmt.labelled(rows), draft.path(tab)
            )
            fmt.save(writer.partitionBy(by) if by else writer)
            draft._schemas[tab] = rows.schema

    def publish(
        self,
        tabs: Mapping[str, DataFrame],
        layouts: Mapping[str, TabLayout] | None = None,
    ) -> None:
        """Overwrite the tabs in one all-or-nothing commit. Writes run concurrently so small tabs use idle cores."""
        with self.edition() as draft:
            writes = [
                partial(
                    draft.write,
                    tab,
                    tabs[tab],
                    (layouts or {}).get(tab, DEFAULT_LAYOUT),
                )
                for tab in tabs
            ]
            run_concurrently(self.spark, writes)

    def read(self, tab: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a fully written tab. ``schema`` is required for a CSV tab written by another run.

        If a commit was interrupted while swapping tabs into place, all tabs are read as if it had completed.
        """
        path, overrides = resolve_table_paths(self.spark, self.path(tab))
        if not contains(self.spark, path, "_SUCCESS"):
            raise IncompleteTabError(
                f"The tab {tab!r} in {self.folder} is missing or half written."
            )
        schema = (
            schema
            or self._schemas.get(tab)
            or self.tab_format.stored_schema(self.spark, [path, *overrides][-1])
        )
        return read_with_partition_overrides(
            self.spark, self.tab_format, path, overrides, as_schema(schema)
        )

    def periodic_tab(
        self,
        tab: str,
        partition_col: str = "period",
        layout: TabLayout = DEFAULT_LAYOUT,
    ) -> PeriodStore:
        """Return a ``PeriodStore`` for overwriting the tab's period partitions individually."""
        return PeriodStore(
            self.spark, self.path(tab), partition_col, self.tab_format.laid_out(layout)
        )

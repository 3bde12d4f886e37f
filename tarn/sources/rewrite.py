"""Rewrite a subset of a table's files without data loss.

New files are staged outside the table and moved in only once fully written. Only the files that
were read are moved out, so files that land in the meantime are unaffected. Reads fail during this
switch. If the job is interrupted mid-switch, `recover_table` completes it.

Replaced files are not deleted. They are kept under `_replaced/` for the lake owner to clean up.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from tarn.filesystem import Location, map_concurrently
from tarn.model import TableSpec
from tarn.sources.lake import Lake
from tarn.sources.table import SWITCH_BEGUN, SWITCH_ENDED, Table
from tarn.workspace import Workspace

log = logging.getLogger(__name__)

_NEW_FILES = "new"
_OLD_NAMES = "_old_files.json"


class StagedRewrite:
    """A rewrite whose new files are fully staged and ready to commit."""

    def __init__(self, lake: Lake, spec: TableSpec, run_folder: Location):
        self._lake = lake
        self._spec = spec
        self._run = run_folder

    def switch(self) -> None:
        """Move the staged files in and the old files out. A retry moves any remaining files."""
        table_folder = self._lake.table(self._spec).location
        staging_folder = self._run / _NEW_FILES
        backup_folder = _replaced(self._lake, self._spec) / self._run.name
        new_paths = staging_folder.glob("*/" * len(self._spec.partition_by) + "part-*")
        old_paths = json.loads((self._run / _OLD_NAMES).read_text())
        if not (self._run / SWITCH_BEGUN).exists():
            self._run.mark(SWITCH_BEGUN)
        map_concurrently(
            lambda path: (staging_folder / path).move_to(table_folder / path), new_paths
        )
        map_concurrently(
            lambda path: _move_to_backup(table_folder / path, backup_folder / path),
            old_paths,
        )
        self._run.mark(SWITCH_ENDED)
        self._lake.release(backup_folder.uri)


def _move_to_backup(file: Location, destination: Location) -> None:
    # Object stores move by copying, so an interrupted move can leave the file in both locations.
    while file.exists() and not file.move_to(destination):
        destination = destination.parent / f"{destination.name}.again"


@contextmanager
def prepared(
    lake: Lake,
    spec: TableSpec,
    existing_df: DataFrame,
    new_df: DataFrame,
    arranged: bool = False,
) -> Iterator[StagedRewrite]:
    """Stage `new_df` as the replacement for the input files of `existing_df`.

    Set `arranged` if `new_df` is already partitioned for writing, to skip the rebalance.
    """
    table = lake.table(spec).with_columns_of(new_df)
    workspace = Workspace(lake.spark, "run", table.rewrites)
    run_folder = workspace.location
    try:
        prefix_len = len(table.location.path) + 1
        old_paths = [
            unquote(urlsplit(uri).path)[prefix_len:] for uri in existing_df.inputFiles()
        ]
        (run_folder / _OLD_NAMES).write_text(json.dumps(old_paths))
        replace(table, uri=(run_folder / _NEW_FILES).uri).overwrite(new_df, arranged)
        yield StagedRewrite(lake, spec, run_folder)
    finally:
        if run_folder.name not in table.unfinished_switches():
            workspace.discard()


def rewrite_files(
    lake: Lake,
    spec: TableSpec,
    existing_df: DataFrame,
    new_df: DataFrame,
    arranged: bool = False,
) -> None:
    """Replace the input files of `existing_df` with files written from `new_df`."""
    with prepared(lake, spec, existing_df, new_df, arranged) as staged_rewrite:
        staged_rewrite.switch()


def recover_table(lake: Lake, spec: TableSpec) -> Table:
    """Complete any interrupted file switch and return the table. Writers call this first."""
    table = lake.table(spec)
    for run_id in table.unfinished_switches():
        StagedRewrite(
            lake, spec, Location(lake.spark, table.rewrites) / run_id
        ).switch()
        log.warning("completed a rewrite of %s that had been stopped", spec.name)
    return table


def list_leftover_folders(lake: Lake, spec: TableSpec) -> list[str]:
    """Return the URIs of non-empty staging and backup folders left by a table's rewrites."""
    staging_root = Location(lake.spark, lake.table(spec).rewrites)
    backup_root = _replaced(lake, spec)
    folders = [staging_root / name for name in staging_root.glob(f"*/{_NEW_FILES}")]
    folders += [backup_root / name for name in backup_root.glob("*")]
    return [folder.uri for folder in folders if folder.holds_bytes()]


def _replaced(lake: Lake, spec: TableSpec) -> Location:
    return Location(lake.spark, f"{lake.root}/_replaced/{spec.name}")

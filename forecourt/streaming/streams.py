"""Helpers for reading tables as streams and running streaming queries."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forecourt.runtime import spread
from forecourt.schemas import to_ddl
from forecourt.sources.folders import SUCCESS_MARKER_SETTING, escape_glob, list_paths
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table

# Limits how much data is reprocessed after an interruption when a stream has a large backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def follow(lake: Lake, name: str) -> DataFrame:
    """Stream each row of a table once, from its base files (including late arrivals) and its appended loads.

    Uncommitted loads are deferred to a later run, and rows rewritten by compaction are not streamed again.
    """
    table = lake.table(name)
    return spread(_read_table_stream(table), table.read())


def replay(lake: Lake, name: str, min_batches: int) -> DataFrame:
    """Stream like `follow`, splitting each input batch into at least `min_batches` if it has enough rows.

    A file source reads whole files, so new data is first split into smaller files under `replay/`.
    """
    table = lake.table(name)
    replay_dir = lake.path(f"replay/{name}")

    def list_committed_batches(batch_pattern: str = "*") -> list[str]:
        return [
            marker.split("/")[-2]
            for marker in list_paths(
                lake.spark, replay_dir, f"{batch_pattern}-*/_SUCCESS"
            )
        ]

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not list_committed_batches(f"{batch_id:08}"):
            options = {
                "maxRecordsPerFile": _rows_per_file(batch_df.count(), min_batches),
                SUCCESS_MARKER_SETTING: True,
            }
            batch_df.write.options(**options).parquet(
                f"{replay_dir}/{batch_id:08}-{uuid.uuid4().hex}"
            )

    _run_stream(
        lake, f"replay_{name}", _read_table_stream(table), split_batch, "append"
    )
    batch_dirs = list_committed_batches()
    latest_files = list_paths(
        lake.spark, replay_dir, f"{_build_glob_pattern(batch_dirs[-1:])}/part-*"
    )
    reader = lake.spark.readStream.option(
        "maxFilesPerTrigger", max(1, len(latest_files) // min_batches)
    )
    return reader.schema(to_ddl(table.columns)).parquet(
        f"{escape_glob(replay_dir)}/{_build_glob_pattern(batch_dirs)}"
    )


def drain(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Run `process_batch` on every available micro-batch, checkpointing in the lake under `name`.

    An interrupted batch is reprocessed on restart, so `process_batch` must be idempotent.
    """
    _run_stream(
        lake,
        name,
        stream_df,
        lambda batch_df, _batch_id: process_batch(batch_df),
        output_mode,
    )


def _run_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str,
) -> None:
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_table_stream(table: Table) -> DataFrame:
    """Union the base and append streams. The checkpoint expects both sources, even if one has no files."""
    reader = table.spark.readStream.schema(to_ddl(table.columns)).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    parent_dir, _, base_name = (table.base or f"{table.folder}/given").rpartition("/")
    load_numbers = [str(load.number) for load in table.original_loads()]
    append_stream = reader.parquet(
        f"{escape_glob(table.folder)}/version=*/load={_build_glob_pattern(load_numbers)}"
    )
    return reader.parquet(
        f"{escape_glob(parent_dir)}/{_build_glob_pattern([base_name])}"
    ).union(append_stream)


def _build_glob_pattern(names: Sequence[str]) -> str:
    """Build a glob matching any of `names`. Unlike a plain path, it may match a single file or nothing."""
    return f"{{{','.join(names) or 'none'}}}"


def _rows_per_file(num_rows: int, num_files: int) -> int:
    """Return the rows per file for an even split, minus one if the last file would otherwise be empty."""
    chunk_size = math.ceil(num_rows / num_files)
    return max(
        1, chunk_size if chunk_size * (num_files - 1) < num_rows else chunk_size - 1
    )

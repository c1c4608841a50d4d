"""Job options: output location, checkpointing and run mode."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import SparkSession

from tidetable.session import new_work_folder


class RunUntil(Enum):
    """The stop condition of a streaming job."""

    END_OF_INPUT = "end-of-input"
    """Process all available input, then close every window. A windowed job accepts no further input."""

    CAUGHT_UP = "caught-up"
    """Process all available input and stop, keeping open windows for the next run."""

    STOPPED = "stopped"
    """Keep processing new input."""


@dataclass(frozen=True)
class RunOptions:
    """A job's output location and streaming options.

    Attributes:
        output: the output folder. Defaults to a new folder under ``spark.checkpoint.dir``.
        checkpoint: the folder for progress and state. Defaults to a subfolder of ``output``.
        interval: the trigger interval at which a live job processes new input and checkpoints.
        stop_after: how long a live job runs. By default, it runs until interrupted.
        max_files_per_batch: limits the micro-batch size when processing a backlog. If the job
            depends on arrival order, the files must be in that order.
        live: whether the watermark advances once the backlog is processed, so that windows close
            and rows that arrive for them afterwards are late. Otherwise no row is late, and windows
            close only at the end of the input. Defaults to true only for ``RunUntil.STOPPED``.
        keep_late: write the rows that a join or window drops from live input to the ``late`` table.
            The result is then also a table. Must not change between runs that share a checkpoint.
    """

    output: str | None = None
    checkpoint: str | None = None
    until: RunUntil = RunUntil.END_OF_INPUT
    interval: str = "1 minute"
    stop_after: str | None = None
    max_files_per_batch: int | None = None
    live: bool | None = None
    keep_late: bool = False

    @property
    def is_live(self) -> bool:
        """The value of ``live`` if set, otherwise whether the job runs until stopped."""
        return self.until is RunUntil.STOPPED if self.live is None else self.live

    def output_folder(self, spark: SparkSession) -> str:
        """Return the configured output folder, or a new work folder if none is set."""
        return self.output or new_work_folder(spark)

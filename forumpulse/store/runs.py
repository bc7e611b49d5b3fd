"""Tracks the inputs of each job run to distinguish a restart from a run id reused with new input."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.store.files import StoragePath


class RunLog:
    """Run metadata for one job, stored as a few small files per run."""

    def __init__(self, folder: StoragePath) -> None:
        self._folder = folder

    def note(self, run_id: str, key: str, value: object) -> object:
        """Record ``value`` under ``key`` on the run's first attempt, and return that original value on every attempt."""
        return self._file(run_id, key).first_value(value)

    def claim(self, run_id: str, input_ids: list[str]) -> None:
        """Bind the run id to its input names or checksums. Raise if the id was already used with different input."""
        if self.note(run_id, "input", input_ids) != input_ids:
            raise ValueError(
                f"the run id {run_id!r} was used with other input; choose a new one"
            )

    def take(self, run_id: str, available_inputs: Collection[str]) -> list[str]:
        """Assign to this run the named inputs, such as files, that no finished run has processed, and return them.

        An interrupted run keeps its original assignment. A finished run raises if new inputs are pending.
        """
        pending_inputs = sorted(set(available_inputs) - self.taken())
        if pending_inputs and self.is_finished(run_id):
            raise ValueError(
                f"the run id {run_id!r} was used with other input; choose a new one"
            )
        return self.note(run_id, "taken", pending_inputs)

    def taken(self) -> set[str]:
        """Return the inputs processed by all finished runs."""
        finished_runs = [
            name.removesuffix(".finished") for name in self._folder.names("*.finished")
        ]
        return {
            input_name
            for run in finished_runs
            for input_name in (self._folder / f"{run}.taken").first_value([])
        }

    def finish(self, run_id: str) -> None:
        self.note(run_id, "finished", True)

    def is_finished(self, run_id: str) -> bool:
        return self._file(run_id, "finished").exists()

    def _file(self, run_id: str, key: str) -> StoragePath:
        return self._folder / f"run={quote(run_id, safe='')}.{key}"


def compute_checksums(*dfs: DataFrame) -> list[str]:
    """Return an order-independent checksum for each DataFrame: its row count and the sum of its row hashes."""
    checksum_dfs = [
        df.agg(
            F.lit(index),
            F.concat_ws(
                ":", F.count("*"), F.sum(F.xxhash64(*_cells(df)).cast("decimal(38, 0)"))
            ),
        )
        for index, df in enumerate(dfs)
    ]
    return [
        checksum
        for _, checksum in sorted(reduce(DataFrame.union, checksum_dfs).collect())
    ]


def _cells(df: DataFrame) -> list[Column]:
    """Return the hash inputs: each column plus a null indicator, because ``xxhash64`` skips nulls."""
    return [column for name in df.columns for column in (df[name], df[name].isNull())]

"""A table's commit log: one small JSON manifest per version, listing its partitions."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from forumpulse.store.files import StoragePath

# An idempotency key: the job name and the id of its current unit of work, such as a run id or batch id.
Step = tuple[str, str | int]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. Version 0 is the table before its first write and has no manifest.

    Attributes:
        schema: The schema that the rows were written with.
        slice_days: Days per time slice, fixed when the table is created.
        parts: Maps each partition path (``slice=<n>/forum=<name>``) to the id of the write that contains it.
        changes: The id of the change log entry holding the input of the upsert that committed this version.
        steps: Maps each job to its last applied step id and the resulting version number.
    """

    number: int
    schema: str
    slice_days: int
    parts: dict[str, str] = field(default_factory=dict)
    changes: str | None = None
    steps: dict[str, tuple[str | int, int]] = field(default_factory=dict)

    def last_step(self, job: str) -> str | int | None:
        return self.steps[job][0] if job in self.steps else None

    def has_applied(self, step: Step) -> bool:
        job, step_id = step
        return self.last_step(job) == step_id

    def successor(
        self,
        partitions: dict[str, str],
        changes_id: str | None = None,
        step: Step | None = None,
    ) -> TableVersion:
        steps = dict(self.steps)
        if step:
            job, step_id = step
            steps[job] = (step_id, self.number + 1)
        return TableVersion(
            self.number + 1, self.schema, self.slice_days, partitions, changes_id, steps
        )


@dataclass(frozen=True)
class VersionLog:
    """The version history of one table, numbered consecutively from 1."""

    folder: StoragePath

    def latest_number(self) -> int:
        return self.folder.count("*.json")

    def read(self, number: int) -> TableVersion:
        manifest = json.loads(self._file(number).read_text())
        manifest["steps"] = {
            job: tuple(step) for job, step in manifest["steps"].items()
        }
        return TableVersion(**manifest)

    def publish(self, version: TableVersion) -> TableVersion:
        """Commit ``version`` as the latest. This fails if another writer has already committed that number."""
        self._file(version.number).publish_text(json.dumps(asdict(version)))
        return version

    def _file(self, number: int) -> StoragePath:
        return self.folder / f"{number:010d}.json"

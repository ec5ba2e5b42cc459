"""Where one lake keeps its tables, marks, run log, rejects and staging folders."""

from __future__ import annotations

import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def listed(self, name: str) -> str:
        """The name in Spark's catalog of a table whose partitions are listed there."""
        return f"{self.root.rsplit('/', 1)[-1]}_{name}".replace("-", "_")

    @property
    def marks(self) -> str:
        return f"{self.root}/_state/marks"

    @property
    def runs(self) -> str:
        return f"{self.root}/_state/runs"

    def rejects(self, name: str) -> str:
        return f"{self.root}/_rejects/{name}"

    def writers(self, name: str) -> str:
        """Log of which run last wrote each hour of a table."""
        return f"{self.root}/_state/writers-{name}"

    def staging(self, name: str) -> str:
        """A new staging folder; written once, then read by the steps of one load."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

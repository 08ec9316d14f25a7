"""Where the jobs keep their folders under one work root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from recflow.session import new_work_dir


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment: history seed and archive, views, checkpoints."""
    root: str

    @property
    def seed(self) -> str:
        return f"{self.root}/history/seed"

    @property
    def archive(self) -> str:
        return f"{self.root}/history/archive"

    @property
    def history_by_date(self) -> str:
        return f"{self.root}/history/by_event_date"

    @property
    def catalog(self) -> str:
        return f"{self.root}/views/catalog"

    @property
    def batch_view(self) -> str:
        return f"{self.root}/views/batch"

    @property
    def speed_upserts(self) -> str:
        return f"{self.root}/views/speed_upserts"

    @property
    def speed_snapshots(self) -> str:
        return f"{self.root}/views/speed"

    @property
    def profiles(self) -> str:
        return f"{self.root}/views/profiles"

    @property
    def models(self) -> str:
        return f"{self.root}/model"

    @property
    def vectors(self) -> str:
        return f"{self.root}/views/vectors"

    @property
    def training_runs(self) -> str:
        return f"{self.root}/model/runs"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


def fresh_layout(spark: SparkSession, name: str, root: str | None = None) -> Layout:
    """A layout at ``root``, or at a new folder under the shared checkpoint root."""
    return Layout(root.rstrip("/") if root else new_work_dir(spark, name))

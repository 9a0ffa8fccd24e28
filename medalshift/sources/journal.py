"""A commit log of numbered JSON files, where the latest record describes the current state of the stored data."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from medalshift.sources import files


class Journal:
    """An append-only log with atomic writes. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        sequence_number = self._last_number()
        return (
            json.loads(
                files.read_text(self._spark, f"{self._folder}/{sequence_number}.json")
            )
            if sequence_number
            else None
        )

    def add(self, record: dict) -> None:
        """Append ``record`` to the journal."""
        files.write_text(
            self._spark,
            f"{self._folder}/{self._last_number() + 1}.json",
            json.dumps(record),
        )

    def _last_number(self) -> int:
        names = files.list_names(self._spark, self._folder)
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

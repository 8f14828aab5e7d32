"""An append-only log of numbered JSON entries, used to record completed work."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from larder.sources import files

Entry = dict[str, Any]


@dataclass(frozen=True)
class Journal:
    """A log of immutable entries, written atomically and numbered from 0."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        # Entry numbers are contiguous, so an exponential search avoids a slow folder listing.
        upper = 1
        while files.exists(self.spark, self._path(upper - 1)):
            upper *= 2
        return bisect_left(range(upper - 1), True, lo=upper // 2, key=self._is_missing)

    def entry(self, index: int) -> Entry:
        """Read the entry at `index`."""
        return json.loads(files.read_text(self.spark, self._path(index)))

    def entries(self) -> list[Entry]:
        """Return all entries, oldest first."""
        return [self.entry(index) for index in range(len(self))]

    def latest(self) -> Entry | None:
        """Return the latest entry, or `None` if the journal is empty."""
        count = len(self)
        return self.entry(count - 1) if count else None

    def append(self, entry: Entry) -> None:
        """Append an entry to the journal."""
        files.write_text(self.spark, self._path(len(self)), json.dumps(entry))

    def _is_missing(self, index: int) -> bool:
        return not files.exists(self.spark, self._path(index))

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:08d}.json"

"""A small record of what the loads stored, so that the next load needn't read it back.

For each kind of event it holds the latest stored time, from which the next cutoff follows, and
the days whose rollup may differ from the facts. The record is marked before a table is written
and renewed afterwards. A load that stops in between leaves the mark, and then the next load
reads the tables themselves and renews the record.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from adstar.session import table_path


@dataclass(frozen=True)
class Stored:
    """``latest`` stored event time, and the ``due`` days that a rollup has to count again."""

    latest: datetime | None = None
    due: frozenset[date] = frozenset()


class Ledger:
    """The records of one warehouse, a JSON file for each kind of event."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, table_path(folder, "_loads")

    def _file(self, kind: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}.json")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _write(self, kind: str, record: dict) -> None:
        path, files = self._file(kind)
        out = files.create(path, True)
        try:
            out.write(bytearray(json.dumps(record), "utf-8"))
        finally:
            out.close()

    def read(self, kind: str) -> Stored | None:
        """The record, or None if there is none or a load stopped while it wrote."""
        path, files = self._file(kind)
        if not files.exists(path):
            return None
        source = files.open(path)
        try:
            record = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        except ValueError:  # cut off while it was written
            return None
        finally:
            source.close()
        if record.get("writing"):
            return None
        latest = record["latest"]
        return Stored(latest and datetime.fromisoformat(latest), frozenset(map(date.fromisoformat, record["due"])))

    def begin(self, kind: str) -> None:
        self._write(kind, {"writing": True})

    def end(self, kind: str, stored: Stored) -> None:
        self._write(kind, {"latest": stored.latest and stored.latest.isoformat(), "due": sorted(d.isoformat() for d in stored.due)})

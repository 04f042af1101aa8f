"""An external table over landed app-event files that is kept up to date run by run.

The first run creates the table.  Each later one adds the files that landed since,
as new partitions, and leaves all earlier ones alone.  What a run did is published
by one small marker: the catalog only gets partitions of runs that have it, so a
run that stops half way can simply be repeated, and a finished one adds nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timestamps import wall_clock
from cadence.operators.incremental import VersionLog
from cadence.sources.landing import APP_EVENT_COLUMNS, PARTITION_COLUMNS, first_landings, parse_lines
from cadence.sources.sinks import write_table

COLUMNS = [*APP_EVENT_COLUMNS, "source_file", "line_number", *PARTITION_COLUMNS]


class AppEventTable:
    """Table ``name`` of the catalog, with its files in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.name = spark, name
        self.path = os.path.join(path, "app_events")
        self.files = VersionLog(spark, os.path.join(path, "files"))

    def loaded(self) -> DataFrame | None:
        """(run, source_file, year, month, day, n_lines) of every file taken in so far; ``n_lines`` counts good lines."""
        parts = [self.files.read(n) for n in range(1, self.files.latest() + 1)]
        for more in parts[1:]:
            parts[0] = parts[0].unionByName(more)
        return parts[0] if parts else None

    def refresh(self, lines: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
        """Takes in the files that first landed from ``start`` up to but excluding ``end``.

        ``lines`` has a source_file, line_number, line and landed_at; only the
        period's rows are read.  A file that was taken in before adds nothing.
        """
        period = f"{start.isoformat()}/{end.isoformat()}"
        if period not in self.files.committed_batches():
            new, before = lines.where((F.col("landed_at") >= wall_clock(start)) & (F.col("landed_at") < wall_clock(end))), self.loaded()
            if before is not None:
                new = new.join(before.select("source_file"), "source_file", "left_anti")
            run = f"{start:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            new = first_landings(new)
            parsed = parse_lines(new.select("source_file", "line_number", "line"))
            write_table(parsed.good, os.path.join(self.path, f"run={run}"), partition_by=PARTITION_COLUMNS, sort_within=("source_file", "line_number"))
            write_table(parsed.quarantine, os.path.join(os.path.dirname(self.path), "quarantine", f"run={run}"))
            good = self.spark.read.schema(parsed.good.schema).parquet(os.path.join(self.path, f"run={run}"))
            counts = good.groupBy("source_file", *PARTITION_COLUMNS).agg(F.count("*").alias("n_lines"))
            self.files.commit(self.files.latest() + 1, new.select("source_file").distinct().join(counts, "source_file", "left").select(
                F.lit(run).alias("run"), "source_file", *PARTITION_COLUMNS, F.coalesce("n_lines", F.lit(0)).alias("n_lines")), [period])
        self.expose()

    def expose(self) -> None:
        """Creates the catalog's table if it is missing, and adds the partitions that it lacks."""
        loaded = self.loaded()
        columns = "app_id string, domain_sessionidx int, etl_tstamp timestamp_ntz, contexts string, source_file string, line_number long"
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"CREATE TABLE {self.name} ({columns}, run string, year int, month int, day int) USING parquet "
                           "PARTITIONED BY (run, year, month, day) LOCATION :path", {"path": self.path})
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        value = lambda v: "null" if v is None else f"'{v}'"
        missing = [r for r in loaded.where("n_lines > 0").select("run", *PARTITION_COLUMNS).distinct().collect()
                   if "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in r.asDict().items()) not in known]
        if missing:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(
                "PARTITION (" + ", ".join(f"{k}={value(v)}" for k, v in r.asDict().items()) + ")" for r in missing))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)

"""The pipeline's tables under one root folder (any Hadoop-supported URI).

Layout::

    <root>/sponsors/version=0000000001/     full dimension versions; the newest
                                            one with a _SUCCESS marker is current
    <root>/job_counts/day=YYYY-MM-DD/       append-only observations by UTC day,
                                            above an optional attached history
    <root>/silver/jobs_growth/version=N/    rebuilt growth table versions
    <root>/<dataset>/bronze/<prefix>_<MMddyyyy_HHmmss>.parquet   run archives

Plain Parquet has no ``DELETE`` or ``MERGE``, and overwriting a path that is
being read destroys it.  The dimension is therefore never changed in place:
each change is written as a complete new version and becomes current only
when its write has committed, so readers see the old or the new version,
never a mix.  Observations are only ever appended, partitioned by day so that
look-back models and duplicate checks read only the days they need.  Nothing
is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sponsorpulse.functions.dates import timestamp_format_for_archive, utc_day, utc_midnight
from sponsorpulse.sources import files
from sponsorpulse.sources.tables import (
    JOB_COUNT_COLUMNS,
    JOB_COUNTS_SCHEMA,
    KEY,
    SPONSORS_SCHEMA,
    conform_schema,
    table_path,
)

#: The catalog view of the current sponsor dimension.
BRONZE_SPONSORS = ("bronze", "sponsors")

_VERSION = re.compile(r"^version=(\d+)$")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
JOB_COUNTS_STORED_SCHEMA = T.StructType([*JOB_COUNTS_SCHEMA.fields, T.StructField("day", T.DateType())])


def _no_rows(schema: T.StructType) -> str:
    """A query with the columns of ``schema`` and no rows."""
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    return f"SELECT {columns} WHERE false"


class LakeStore:
    """Versioned sponsor dimension, partitioned observations, archives and model tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_sponsors: str | None = None,
        base_job_counts: str | None = None,
    ):
        """A store under ``root``.

        ``base_sponsors`` and ``base_job_counts`` attach existing landed tables
        by reference, without copying: the landed dimension serves as version
        0 and the landed observations as history below the store's own
        appends.  Neither is ever written.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_sponsors = base_sponsors
        self.base_job_counts = base_job_counts

    def exists(self, path: str) -> bool:
        return files.exists(self.spark, path)

    def _children(self, path: str) -> list[str]:
        return files.child_names(self.spark, path)

    # Versioned tables.

    def _versions(self, table: str) -> list[int]:
        return sorted(int(m.group(1)) for n in self._children(f"{self.root}/{table}") if (m := _VERSION.match(n)))

    def current_version_path(self, table: str) -> str | None:
        """Newest committed version of ``table``, or None."""
        for v in reversed(self._versions(table)):
            path = f"{self.root}/{table}/version={v:010d}"
            if self.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def publish_version(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``table``; it is current once committed."""
        versions = self._versions(table)
        path = f"{self.root}/{table}/version={(versions[-1] + 1 if versions else 1):010d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def sponsors_path(self) -> str | None:
        """Location of the current dimension: the newest version, else the attached base."""
        return self.current_version_path("sponsors") or self.base_sponsors

    def sponsors(self) -> DataFrame:
        """The current sponsor dimension (empty before the first version)."""
        path = self.sponsors_path()
        if path is None:
            return self.spark.createDataFrame([], SPONSORS_SCHEMA)
        return conform_schema(self.spark.read.parquet(path), SPONSORS_SCHEMA)

    def publish_sponsors(self, df: DataFrame) -> DataFrame:
        """Publish a new dimension version and return it as read back.

        A catalog view of this store's dimension then shows the new version.
        """
        path = self.publish_version("sponsors", conform_schema(df, SPONSORS_SCHEMA))
        if self._has_published(*BRONZE_SPONSORS):
            self.publish_view(*BRONZE_SPONSORS, self.sponsors_sql())
        return self.spark.read.schema(SPONSORS_SCHEMA).parquet(path)

    # Observations.

    @property
    def job_counts_path(self) -> str:
        return f"{self.root}/job_counts"

    def _start_job_counts(self) -> None:
        """Give a store without observations one empty day, so that views over its files know the columns."""
        if not self.day_partitions():
            empty = self.spark.createDataFrame([], JOB_COUNTS_SCHEMA)
            empty.write.mode("append").parquet(f"{self.job_counts_path}/day=1970-01-01")

    def _own_job_counts(self) -> DataFrame:
        self._start_job_counts()
        return self.spark.read.schema(JOB_COUNTS_STORED_SCHEMA).parquet(self.job_counts_path)

    def job_counts(self) -> DataFrame:
        """All observations (attached history and own appends) with their UTC ``day``."""
        own = self._own_job_counts()
        base = self.base_job_counts_frame()
        return own if base is None else base.unionByName(own)

    def day_partitions(self) -> list[dt.date]:
        """UTC days of the store's own observation partitions, oldest first (one listing)."""
        names = self._children(self.job_counts_path)
        return sorted(dt.date.fromisoformat(n[len("day=") :]) for n in names if n.startswith("day="))

    def own_days(self, days: list[dt.date]) -> DataFrame:
        """The store's own observations of the given days, reading only those folders."""
        if not days:
            return self.spark.createDataFrame([], JOB_COUNTS_STORED_SCHEMA)
        paths = [f"{self.job_counts_path}/day={d.isoformat()}" for d in days]
        return (
            self.spark.read.schema(JOB_COUNTS_STORED_SCHEMA)
            .option("basePath", self.job_counts_path)
            .parquet(*paths)
        )

    def base_job_counts_frame(self) -> DataFrame | None:
        """The attached observation history with its UTC ``day``, if any."""
        if self.base_job_counts is None:
            return None
        base = conform_schema(self.spark.read.parquet(self.base_job_counts), JOB_COUNTS_SCHEMA)
        return base.withColumn("day", utc_day(base, "timestamp"))

    def job_counts_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Observations of UTC days ``first`` .. ``last``.

        Only the matching day folders are listed and read; the attached
        history gets the bounds as timestamp filters, which reach its scan.
        """
        own = self.own_days([d for d in self.day_partitions() if first <= d <= last])
        base = self.base_job_counts_frame()
        if base is None:
            return own
        lo = utc_midnight(base, "timestamp", first)
        hi = utc_midnight(base, "timestamp", last + dt.timedelta(days=1))
        return base.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).unionByName(own)

    def stored_pairs(self, first: dt.date, last: dt.date) -> DataFrame:
        """Distinct (key, timestamp) already stored between two UTC days."""
        return self.job_counts_between(first, last).select(KEY, "timestamp").distinct()

    def append_observations(self, observations: DataFrame) -> DataFrame | None:
        """Append observations whose (key, timestamp) is not stored yet; return those appended.

        Each run (one stamp) is archived as ``jobs/bronze/jobs_<stamp>.parquet``
        with exactly the rows it adds (a run that adds none gets no archive), then
        all archives are appended in one write.  The archives are written before
        the append, so a retry after a failure recomputes the missing rows against
        what actually got stored and never repeats a pair.
        """
        obs = conform_schema(observations, JOB_COUNTS_SCHEMA)
        first, last = obs.agg(F.min("timestamp"), F.max("timestamp")).first()
        if first is None:
            return None
        stored = self.stored_pairs(self._utc(first).date(), self._utc(last).date())
        missing = obs.join(stored, [KEY, "timestamp"], "left_anti").select(*JOB_COUNT_COLUMNS)
        archived = self.archive_runs(missing, "jobs", "jobs")
        self._write_days(archived.withColumn("day", utc_day(archived, "timestamp")))
        return archived

    @staticmethod
    def _utc(ts: dt.datetime) -> dt.datetime:
        """A collected timestamp as an aware UTC instant (PySpark returns naive local times)."""
        return ts.astimezone(dt.timezone.utc)

    def _write_days(self, rows: DataFrame) -> None:
        """Append rows into day partitions.

        The rebalance hint shuffles rows by day so each day gets few files;
        adaptive execution splits an oversized day and merges small ones.
        """
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.job_counts_path)

    def load_observations(self, job_counts: DataFrame) -> None:
        """Bulk-load observations as they are (repeats kept), partitioned by day."""
        rows = conform_schema(job_counts, JOB_COUNTS_SCHEMA)
        self._write_days(rows.withColumn("day", utc_day(rows, "timestamp")))

    # Archives.

    def archive(self, df: DataFrame, dataset: str, prefix: str, run_ts: dt.datetime) -> DataFrame:
        """Keep a run's rows at ``<dataset>/bronze/<prefix>_<MMddyyyy_HHmmss>.parquet``.

        A retried run never replaces an earlier archive; it writes beside it
        with a ``_retryN`` suffix.  Returns the archived rows as read back, which
        also cuts the lineage of what follows.
        """
        path = self._free_archive_path(dataset, prefix, run_ts)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _free_archive_path(self, dataset: str, prefix: str, run_ts: dt.datetime) -> str:
        base = f"{self.root}/{dataset}/bronze/{prefix}_{timestamp_format_for_archive(run_ts)}"
        path, attempt = f"{base}.parquet", 1
        while self.exists(path):
            attempt += 1
            path = f"{base}_retry{attempt}.parquet"
        return path

    def archive_runs(self, df: DataFrame, dataset: str, prefix: str) -> DataFrame:
        """Archive the rows of each ``timestamp`` as one run (see ``archive``); return all as read back.

        One job writes all runs, each into a folder of its own that is then moved to its archive's name.
        """
        written = self._staging_path()
        runs = df.withColumn("run", F.unix_micros("timestamp")).hint("rebalance", "run")
        runs.write.mode("errorifexists").partitionBy("run").parquet(written)
        archives = []
        for folder in self._children(written):
            if folder.startswith("run="):
                stamp = _EPOCH + dt.timedelta(microseconds=int(folder[len("run=") :]))
                archives.append(self._free_archive_path(dataset, prefix, stamp))
                files.move_committed(self.spark, f"{written}/{folder}", archives[-1])
        if not archives:
            return self.spark.createDataFrame([], df.schema)
        return self.spark.read.schema(df.schema).parquet(*archives)

    def _staging_path(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write intermediate rows under ``<root>/_staging`` and read them back.

        Cuts the lineage at a reliable copy on shared storage, so a lost
        executor never forces an earlier, nondeterministic step to rerun.
        """
        path = self._staging_path()
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Catalog: bronze views, silver tables and gold views.

    def _database(self, name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{self.root}/catalog/{name}'")

    def sponsors_sql(self) -> str:
        """A query of the current dimension by its path."""
        path = self.sponsors_path()
        return _no_rows(SPONSORS_SCHEMA) if path is None else f"SELECT * FROM parquet.`{path}`"

    def job_counts_sql(self) -> str:
        """A query of all observations by their paths, with their UTC ``day``.

        Reading it lists the files then present, so appended day partitions are seen.
        """
        cols = ", ".join(f"`{c}`" for c in JOB_COUNT_COLUMNS)
        self._start_job_counts()
        parts = [f"SELECT {cols}, day FROM parquet.`{self.job_counts_path}`"]
        if self.base_job_counts is not None:
            day = "date_from_unix_date(CAST(floor(unix_micros(`timestamp`) / 86400000000) AS INT))"
            parts.append(f"SELECT {cols}, {day} AS day FROM parquet.`{self.base_job_counts}`")
        return " UNION ALL ".join(parts)

    def materialize(self, database: str, table: str, df: DataFrame) -> DataFrame:
        """Fully refresh a model table: a new version, then its catalog view points at it.

        The view is replaced in one step, so readers see the old or the new version.
        """
        path = self.publish_version(f"{database}/{table}", df)
        self.publish_view(database, table, f"SELECT * FROM parquet.`{path}`")
        return self.spark.read.schema(df.schema).parquet(path)

    def _has_published(self, database: str, view: str) -> bool:
        """Whether the view exists and was published by this store."""
        if not self.spark.catalog.tableExists(f"{database}.{view}"):
            return False
        owner = self.spark.sql(f"SHOW TBLPROPERTIES {database}.{view} ('store')").first()["value"]
        return owner == self.root

    def publish_view(self, database: str, view: str, sql: str) -> None:
        """Publish a model evaluated on read."""
        self._database(database)
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} TBLPROPERTIES ('store' = '{self.root}') AS {sql}")


STORE_ROOT_CONF = "sponsorpulse.store.root"


def session_store(spark: SparkSession, label: str, data_dir: str | None = None) -> LakeStore:
    """A fresh store for one job run, with a folder of landed tables attached when given.

    It lives under ``sponsorpulse.store.root``, else the session's checkpoint
    folder.  Only a single-process session may do without both; it uses the SQL
    warehouse folder.  The landed tables are never written.
    """
    root = spark.conf.get(STORE_ROOT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {STORE_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    store_root = f"{root.rstrip('/')}/sponsorpulse/{label}-{uuid.uuid4().hex[:12]}"
    if data_dir is None:
        return LakeStore(spark, store_root)
    return LakeStore(
        spark,
        store_root,
        base_sponsors=table_path(data_dir, "sponsors"),
        base_job_counts=table_path(data_dir, "job_counts"),
    )

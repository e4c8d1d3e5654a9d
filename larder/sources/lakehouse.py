"""Layer tables (bronze, silver, gold, quarantine) with a commit log, on plain Parquet.

* Every write goes to its own new folder ``<root>/<table>/v<version>-<id>``. When its rows are
  there, one row naming the folder is added to the commit log, and only committed folders
  are read. Nothing is overwritten or deleted: a write that crashed is never named.
* The row becomes part of the log by moving its folder to one named after the version, which
  only one writer can do. An appended load then takes the next version. A snapshot replaces
  what its writer read, so it fails if another one came first.
* An appended table (bronze) is its last full write and all later loads; a snapshot table
  (silver, gold) is its newest version.

Tables that another process wrote can be attached read-only by their path and commit log.
The log has one row per write and is read on the driver, as table formats do.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import spec
from larder.operators.incremental import epoch_micros
from larder.sources.staging import path_exists

LOG_DIR = "_commit_log"
COMMITS_DIR = "_commits"
AUDIT_DIR = "_load_audit"

#: What the log also says about this store's own writes: their folder, their rows and greatest row
#: time, the versions of the source table that went into them, and the stream's batch they hold.
OWN_LOG_SCHEMA = T.StructType(
    spec.COMMIT_LOG_SCHEMA.fields
    + [
        T.StructField("location", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("max_time", T.LongType()),
        T.StructField("consumed", T.ArrayType(T.LongType())),
        T.StructField("batch", T.StringType()),
    ]
)


class ConflictError(RuntimeError):
    """Another writer committed the version that a snapshot was to become."""


def _attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def _micros_literal(m: int | None):
    return F.timestamp_micros(F.lit(m).cast("long"))


def conform_log(log: DataFrame) -> DataFrame:
    """A commit log in the standard column order and types."""
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.COMMIT_LOG_SCHEMA.fields])


def log_rows(log: DataFrame, table: str) -> list[dict]:
    """The commit rows of one table, ordered by version, as dicts with epoch-micro stamps.

    Timestamps travel as epoch microseconds so no time-zone conversion touches them.
    """
    rows = (
        log.filter(F.col("table_name") == table)
        .select(
            "version",
            "operation",
            "write_mode",
            F.unix_micros("committed_at").alias("committed_us"),
            F.unix_micros("load_stamp").alias("stamp_us"),
        )
        .dropDuplicates(["version"])
        .collect()
    )
    return sorted((r.asDict() for r in rows), key=lambda r: r["version"])


def live_commits(commits: list[dict]) -> list[dict]:
    """Commits that make up an append-style table: the last full write and all later ones."""
    start = 0
    for i, c in enumerate(commits):
        if (c["write_mode"] or "").lower() == "overwrite":
            start = i
    return commits[start:]


def committed_rows(rows: DataFrame, log: DataFrame, table: str = spec.BRONZE, stamp_col: str = spec.INGEST_TIME) -> DataFrame:
    """Rows of an append-style table whose load stamp belongs to a committed write.

    The stamps become literals of an IN filter, which Parquet scans push down.
    """
    stamps = sorted({c["stamp_us"] for c in live_commits(log_rows(log, table)) if c["stamp_us"] is not None})
    if not stamps:
        return rows.limit(0)
    return rows.filter(F.col(stamp_col).isin([_micros_literal(m) for m in stamps]))


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder under the session's shared checkpoint directory for one job's tables.

    The cluster names that directory in ``spark.checkpoint.dir``. Only a local session
    without one gets a private temporary folder, registered as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
        import tempfile

        base = tempfile.mkdtemp(prefix="larder-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/larder-{uuid.uuid4().hex[:12]}"


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder named by the session."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # Only a local session gets a private folder (see scratch_root).
        base = scratch_root(spark).rsplit("/", 1)[0]
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


class LayerStore:
    """Versioned layer tables under ``root`` with a commit log.

    ``attached`` maps table names to existing data paths and ``attached_log`` names their
    commit log; both are only read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attached: Mapping[str, str] | None = None,
        attached_log: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached = dict(attached or {})
        self.attached_log = attached_log
        self._commits: dict[str, list[dict]] | None = None
        self._names: list[str] = []
        self._pending: dict[tuple[str, int], tuple[str, int]] = {}

    # ---- commit log -------------------------------------------------------------
    def _listed(self, name: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    def _move(self, source: str, target: str) -> bool:
        """Give a folder a name that no other one has. Under a taken name it ends up inside that folder, where no reader looks."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path(f"{self.root}/{LOG_DIR}"))
        moved = files.rename(path(f"{self.root}/{source}"), path(f"{self.root}/{target}"))
        return moved and not files.exists(path(f"{self.root}/{target}/{source.rsplit('/', 1)[-1]}"))

    def log(self) -> DataFrame:
        """Every committed write, attached history first; own writes have a ``location``."""
        own = self.spark.createDataFrame([], OWN_LOG_SCHEMA)
        if self._listed(LOG_DIR):
            own = self.spark.read.schema(OWN_LOG_SCHEMA).parquet(f"{self.root}/{LOG_DIR}/*/*.parquet")
        if self.attached_log is None:
            return own
        return conform_log(self.spark.read.parquet(self.attached_log)).dropDuplicates(["table_name", "version"]).unionByName(own, allowMissingColumns=True)

    def commits(self, table: str) -> list[dict]:
        """The table's commits in version order (epoch-micro times); read again when the log has grown."""
        names = self._listed(LOG_DIR)
        if self._commits is None or names != self._names:
            times = (F.unix_micros("committed_at").alias("committed_us"), F.unix_micros("load_stamp").alias("stamp_us"))
            rows = [r.asDict() for r in self.log().select("*", *times).drop("committed_at", "load_stamp").collect()]
            self._commits = {}
            for r in sorted(rows, key=lambda r: (r["version"], r["location"] or "")):
                self._commits.setdefault(r.pop("table_name"), []).append(r)
            self._names = names
        return list(self._commits.get(table, []))

    def next_version(self, table: str) -> int:
        return max((c["version"] for c in self.commits(table)), default=-1) + 1

    def data_path(self, table: str, version: int) -> str:
        """Where a version's data lives: the committed attempt, else the pending one."""
        for c in self.commits(table):
            if c["version"] == version and c["location"]:
                return c["location"]
        if (table, version) in self._pending:
            return self._pending[table, version][0]
        raise KeyError(f"{table} has no version {version} written by this store")

    # ---- writes -----------------------------------------------------------------
    def write(
        self,
        table: str,
        df: DataFrame,
        write_mode: str | None,
        operation: str = "WRITE",
        load_stamp: dt.datetime | None = None,
        commit: bool = True,
        consumed: Collection[int] | None = None,
        after: int | None = None,
        batch: str | None = None,
    ) -> int:
        """Write ``df`` as the next version of ``table``, commit it and return the version.

        ``consumed`` records the versions of the table's source that went into it, and
        ``batch`` the stream's batch. ``after`` is the version that a snapshot was made from
        (the newest one by default). ``commit=False`` writes the data only, as a crash before
        the commit would leave it.
        """
        version = self.next_version(table) if after is None else after + 1
        location = f"{self.root}/{table}/v{version:06d}-{_attempt_id()}"
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
        self._pending[table, version] = location, counted.get["rows"]
        return self.commit(table, version, operation, write_mode, load_stamp, consumed=consumed, batch=batch) if commit else version

    def commit(
        self,
        table: str,
        version: int,
        operation: str,
        write_mode: str | None,
        load_stamp: dt.datetime | None,
        max_time: int | None = None,
        consumed: Collection[int] | None = None,
        batch: str | None = None,
    ) -> int:
        """Make the pending attempt of ``version`` committed data and return its final version.

        An appended load takes the next free version; for a snapshot a taken one means that
        another writer was faster, and it fails. ``max_time`` is the greatest row time of a load.
        """
        location, rows = self._pending.pop((table, version))
        while True:
            row = self.spark.range(1).select(
                F.lit(table).alias("table_name"),
                F.lit(version).cast("long").alias("version"),
                _micros_literal(epoch_micros(dt.datetime.now(dt.timezone.utc))).alias("committed_at"),
                F.lit(operation).alias("operation"),
                F.lit(write_mode).cast("string").alias("write_mode"),
                _micros_literal(None if load_stamp is None else epoch_micros(load_stamp)).alias("load_stamp"),
                F.lit(location).alias("location"),
                F.lit(rows).cast("long").alias("rows"),
                F.lit(max_time).cast("long").alias("max_time"),
                (F.lit(None) if consumed is None else F.array(*map(F.lit, sorted(consumed)))).cast("array<long>").alias("consumed"),
                F.lit(batch).cast("string").alias("batch"),
            )
            made = f"{COMMITS_DIR}/{_attempt_id()}"
            row.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{made}")
            if self._move(made, f"{LOG_DIR}/{table}-v{version:06d}"):
                return version
            if write_mode != "Append":
                raise ConflictError(f"version {version} of {table} was committed by another writer; run the job again")
            version += 1

    def record_audit(self, table: str, version: int, counts: Mapping[str, int]) -> None:
        """Keep a write's row accounting (for example rows skipped by a load) beside the log."""
        row = self.spark.range(1).select(
            F.lit(table).alias("table_name"),
            F.lit(version).cast("long").alias("version"),
            *[F.lit(int(v)).cast("long").alias(k) for k, v in counts.items()],
        )
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{AUDIT_DIR}/{table}-v{version:06d}-{_attempt_id()}")

    def audit(self) -> DataFrame | None:
        """Every recorded write accounting, or None when nothing was recorded."""
        path = f"{self.root}/{AUDIT_DIR}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path)

    def history(self, table: str, stamp_col: str = spec.INGEST_TIME) -> DataFrame:
        """The table's committed writes with the rows of each; attached loads are counted by their stamp."""
        log = self.log().filter(F.col("table_name") == table)
        rows = F.col("rows")
        if table in self.attached and any(c["stamp_us"] is not None and not c["location"] for c in self.commits(table)):
            held = self.spark.read.parquet(self.attached[table]).groupBy(F.col(stamp_col).alias("_stamp")).agg(F.count(F.lit(1)).alias("_held"))
            log = log.join(held, F.col("load_stamp") == F.col("_stamp"), "left")
            rows = F.when(F.col("location").isNotNull(), rows).when(F.col("load_stamp").isNotNull(), F.coalesce("_held", F.lit(0)))
        return log.select("table_name", "version", "committed_at", "operation", "write_mode", "load_stamp", rows.cast("long").alias("rows_added"))

    # ---- reads ------------------------------------------------------------------
    def read_appended(
        self, table: str, schema=None, stamp_col: str = spec.INGEST_TIME, versions: Collection[int] | None = None
    ) -> DataFrame:
        """Committed rows of an append-style table (last full write plus later appends).

        ``versions`` reads only those of its loads. Loads of this store are known by their
        folders; only attached history, where all loads share one folder, is told apart by
        its stamps. Without ``schema`` the columns come from the files, and a column that
        some loads lack is NULL there.
        """
        commits = [c for c in live_commits(self.commits(table)) if versions is None or c["version"] in versions]
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read.option("mergeSchema", "true")
        parts = []
        stamps = sorted({c["stamp_us"] for c in commits if not c["location"] and c["stamp_us"] is not None})
        if table in self.attached and stamps:
            rows = reader.parquet(self.attached[table])
            parts.append(rows.filter(F.col(stamp_col).isin([_micros_literal(m) for m in stamps])))
        own = [c["location"] for c in commits if c["location"]]
        if own:
            parts.append(reader.parquet(*own))
        if not parts:
            return self.spark.createDataFrame([], schema or spec.BRONZE_SCHEMA)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)

    def read_snapshot(self, table: str, schema=None, version: int | None = None) -> DataFrame | None:
        """A committed version of a snapshot table (the newest by default), or None when it has none."""
        commits = [c for c in self.commits(table) if version is None or c["version"] == version]
        if not commits:
            if version is None:
                return None
            raise KeyError(f"{table} has no committed version {version}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(commits[-1]["location"] or self.attached[table])

    def unreferenced(self, table: str) -> list[str]:
        """Data folders of ``table`` that no commit names, left by writes that crashed; an operator can remove them."""
        live = {c["location"].rsplit("/", 1)[-1] for c in self.commits(table) if c["location"]}
        return [f"{self.root}/{table}/{name}" for name in self._listed(table) if name not in live]

    def read_version(self, table: str, version: int | None, schema=spec.BRONZE_SCHEMA) -> DataFrame:
        """The rows one version wrote (empty when ``version`` is None).

        With ``schema=None`` the columns come from the files.
        """
        if version is None:
            return self.spark.createDataFrame([], schema or spec.BRONZE_SCHEMA)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.data_path(table, version))

"""Session settings and per-run workspaces.

Jobs that write (bronze loads, silver tables, checkpoints, stored KPI tables)
do so inside a *workspace*: a folder under the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``. Silver tables and stored KPIs live in
the lasting workspace of their source folder, which the next run opens again;
other jobs take a fresh one. On a cluster that setting must
point at shared storage (HDFS, object store); only a local-mode session
without it gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for; callers building their own session may
# apply them with ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_local_roots: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "strata",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions`` the cluster's own number applies.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a
    temporary folder of its own, created once per application; any other
    session without it is refused, since executors could not share a
    machine-local folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage so that "
            "checkpoints and written tables survive the loss of an executor")
    app_id = spark.sparkContext.applicationId
    if app_id not in _local_roots:
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
        _local_roots[app_id] = root
    return _local_roots[app_id]


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", text.lower()).strip("_")


@dataclass
class Workspace:
    """A folder (and catalog databases) for one run of a job, or for all runs over a source.

    ``path(...)`` names folders inside it; ``database(layer)`` creates a
    session-catalog database for a layer (bronze, silver, gold) whose managed
    tables live inside the workspace.
    """

    spark: SparkSession
    root: str
    run_id: str
    _databases: dict = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Workspace":
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        run_id = f"{_slug(job)}_{stamp}_{uuid.uuid4().hex[:8]}"
        root = f"{checkpoint_root(spark)}/strata_runs/{run_id}"
        return cls(spark, root, run_id)

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> "Workspace":
        """The lasting workspace of a source folder: the same tables and checkpoints in every run."""
        name = f"source_{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
        return cls(spark, f"{checkpoint_root(spark)}/strata_sources/{name}", name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def database(self, layer: str) -> str:
        if layer not in self._databases:
            name = f"{_slug(layer)}_{self.run_id}"
            location = self.path("catalog", _slug(layer))
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
            self._databases[layer] = name
        return self._databases[layer]

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# partition counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # checkpoint files of a run are removed once the run no longer references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfwise",
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests.

    On a cluster the platform provides the session; only the settings in
    RECOMMENDED_CONF matter to the jobs.
    """
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    conf = {**RECOMMENDED_CONF, **(extra or {})}
    if "spark.checkpoint.dir" in conf and "spark.sql.warehouse.dir" not in conf:
        conf["spark.sql.warehouse.dir"] = conf["spark.checkpoint.dir"].rstrip("/") + "/warehouse"
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's spark.checkpoint.dir. Only a local session without one
    gets a fresh folder of its own, since a machine-local folder is not
    reachable from the executors of a real cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the shelfwise package importable by Python workers (once per context).

    Pandas UDFs and stateful stream functions defined in the package are
    pickled by reference, so executors need the package itself, as
    `spark-submit --py-files` would provide it. The driver zips it in a
    temporary folder of its own, from which SparkContext.addPyFile sends it out.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="shelfwise-"), "shelfwise.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _shipped.add(sc.applicationId)

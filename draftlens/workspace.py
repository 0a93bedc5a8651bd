"""Where jobs write: the shared folder named by ``spark.checkpoint.dir``.

Jobs that write tables, exports, stream checkpoints or cut lineage with
``checkpoint()`` put everything under that folder, which on a cluster is
shared storage every executor can reach. Each run writes into a new
subfolder, so runs never overwrite each other and a job only ever removes
what it created itself.

Only when the setting is missing *and* Spark runs in local mode does the
package pick a private temporary folder, as a test session would; on a
cluster a missing setting is an error, since a machine-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"
_SUBFOLDER = "draftlens"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, set up for ``checkpoint()`` as well."""
    path = spark.conf.get(SETTING, None)
    try:
        sc = spark.sparkContext
    except PySparkException:
        sc = None  # no local SparkContext (such as Spark Connect): the setting must be present
    if not path and sc is not None:
        path = sc.getConf().get(SETTING, None)
    if not path:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(f"set {SETTING} to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="draftlens-")
        spark.conf.set(SETTING, path)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{path.rstrip('/')}/{_SUBFOLDER}/checkpoints")
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job."""
    return f"{shared_dir(spark)}/{_SUBFOLDER}/{purpose}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The data at ``path``, or None when nothing was written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under a new run folder and return the table read back.

    This cuts lineage like ``checkpoint()``, but computes ``df`` once: a
    reliable checkpoint of an unpersisted DataFrame runs its plan a second
    time to write the checkpoint files. The folder lives in the shared work
    folder, so it survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

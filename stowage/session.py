"""Session helpers: reading tables and locating the shared output folder.

Jobs that write (reports, manifests, ledgers, streaming state) put their
output under the folder the cluster names in ``spark.checkpoint.dir`` unless
the caller passes an explicit folder. That folder is shared by all executors,
so every task can read what another wrote, and it survives executor loss.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    On a cluster the setting must be present; only a local-mode session
    without one gets a private folder, so that tests and notebooks work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the whole cluster"
        )
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value for executors.

    Functions that run on executors (``mapInArrow`` bodies, pandas UDFs)
    then reach Python workers whether or not the package is installed
    there, so no ``--py-files`` step is needed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

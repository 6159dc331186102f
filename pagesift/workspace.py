"""Store intermediate data in the cluster's shared folder so that it survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pagesift.session import is_local_mode
from pagesift.sources.filesystem import Location
from pagesift.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="pagesift-")
    if not (
        checkpoint_dir
        and Location(spark, folder).holds(Location(spark, checkpoint_dir))
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but uses a compressed columnar format, which suits wide rows and partial reads."""
    return write_table(rows, new_scratch_folder(rows.sparkSession, prefix))

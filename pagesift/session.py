"""Spark session defaults and library tuning settings."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold at which an operator switches execution plan. Thresholds never affect exact results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


BROADCAST_BYTES = PlanThreshold("spark.pagesift.broadcastBytes", 64 * 2**20)
AUTOMATON_BYTES = PlanThreshold("spark.pagesift.automatonBytes", 256 * 2**20)
HOT_KEY_ROWS = PlanThreshold("spark.pagesift.hotKeyRows", 200_000)
SMALL_FILE_BYTES = PlanThreshold("spark.pagesift.smallFileBytes", 8 * 2**20)
INDEXED_FILES = PlanThreshold("spark.pagesift.indexedFiles", 2**10)
NAMES_PER_SCAN = PlanThreshold("spark.pagesift.namesPerScan", 2**18)
BLOCK_BYTES = PlanThreshold("spark.pagesift.blockBytes", 4 * 2**20)
BUCKET_BYTES = PlanThreshold("spark.pagesift.bucketBytes", 64 * 2**20)
SEGMENT_BYTES = PlanThreshold("spark.pagesift.segmentBytes", 32 * 2**20)
SLICE_ROWS = PlanThreshold("spark.pagesift.sliceRows", 2**16)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("pagesift").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session that copies the config of ``spark`` and applies ``settings`` without affecting other sessions."""
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        is_spark_conf = name.startswith("spark.") and not name.startswith(
            "spark.pagesift."
        )
        if inherited_conf.get(name) != value and (
            not is_spark_conf or isolated_session.conf.isModifiable(name)
        ):
            isolated_session.conf.set(name, str(value))
    return isolated_session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``session``, so that it is evaluated with that session's settings."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def unset(spark: SparkSession, settings: Mapping[str, object]) -> dict[str, object]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }

"""Record ordering across the file splits of a text scan."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def record_position() -> Column:
    """Return ``pos``, a sort key that orders a file's records across splits. Select it directly from the scan."""
    return expr(
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS seq) AS pos"
    )

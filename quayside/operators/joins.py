"""Broadcasting per-file tables only behind a size check.

Tables with one row per delivered file (verdicts, accepted files with their
header and rule) grow with the number of files, not with rows. Joining them
to row-level data by broadcast avoids shuffling every row by file id, which
also matters when one file holds a large share of all rows. The table is
first stored in the shared checkpoint folder (cutting its lineage, so the
measuring and the join read it once), measured, and broadcast only when under the
bound; beyond it the join stays a shuffle join, which AQE may still split
when a file is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a stored table that every executor can hold.
BROADCAST_BYTES = 64 * 1024 * 1024
# Rows that need no measuring: even at several kilobytes each they fit.
FEW_ROWS = 10_000


def table_bytes(df: DataFrame) -> int:
    """Size of all values of a table as text, with 16 bytes a row besides."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return df.agg(F.sum(size + 16)).first()[0] or 0


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES, known_max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` bytes.

    ``known_max_rows`` is a proven upper bound on the rows (for example the
    number of files in the zone for a table with one row per file); a few
    rows need no measuring. Otherwise the table is stored and measured.
    """
    if limit and known_max_rows is not None and known_max_rows <= FEW_ROWS:
        return F.broadcast(df)
    stored = df.checkpoint()
    return F.broadcast(stored) if table_bytes(stored) <= limit else stored

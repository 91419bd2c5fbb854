"""Stage a slice of conformed lines as JSON files for a separate load task.

The slice is written to a folder named by its day and read back with the
declared schema, so dates, decimals and nulls come back unchanged (no type
inference on the way back). Staging the same day again replaces the folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartwright.model import CONFORMED_SCHEMA


# JSON keeps milliseconds unless told otherwise.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass
class Staged:
    path: str
    rows: int
    status: str
    frame: DataFrame


def stage_slice(df: DataFrame, staging_root: str, day: _dt.date) -> Staged:
    """Write ``df`` under ``<staging_root>/day=<YYYY-MM-DD>`` and read it back.

    Returns the path, the row count and status ('success' or 'no_data') to
    hand to the load task, and the read-back frame.
    """
    path = f"{staging_root.rstrip('/')}/day={day.isoformat()}"
    df.select(*[f.name for f in CONFORMED_SCHEMA.fields]).write.mode("overwrite").option("timestampNTZFormat", _MICROS).json(path)
    back = df.sparkSession.read.schema(CONFORMED_SCHEMA).option("timestampNTZFormat", _MICROS).json(path)
    rows = back.count()
    return Staged(path, rows, "success" if rows else "no_data", back)

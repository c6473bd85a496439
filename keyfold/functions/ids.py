"""Surrogate ids in UUID form.

Tips and exploded check-in slots get an id that belongs to no key.  It is derived from
the record's position (and slot), not drawn at random, so a retried task or a replayed
micro-batch writes the same id again and re-running a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column) -> Column:
    """8-4-4-4-12 lower-case hex form of the MD5 of the parts joined by U+001F."""
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )

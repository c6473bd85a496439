"""Column functions over text: trimming, entity names from paths, tags of feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfold.specs import ENTITIES

# Characters U+0000 to U+0020: what the loader treats as blank around tags and records.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_ONLY_BLANKS = r"^[\x00-\x20]*\z"


def strip_controls(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def is_blank(c: Column) -> Column:
    """True when the text holds only characters up to U+0020 (or nothing)."""
    return c.rlike(_ONLY_BLANKS)


def entity_from_path(path: Column) -> Column:
    """Base name of a member path less one trailing '.json', case kept.

    'export/tip.json' -> 'tip'; 'tip.json.bak' stays; a directory 'export/' gives ''.
    """
    base = F.substring_index(path, "/", -1)
    return F.regexp_replace(base, r"\.json\z", "")


def is_known_entity(entity: Column) -> Column:
    """Exact, case-sensitive membership in the six entity names (NULL is unknown)."""
    return F.coalesce(entity.isin(*ENTITIES), F.lit(False))


def untag(line: Column) -> Column:
    """Split an 'entity:{json}' feed line at its first colon.

    Returns struct(tag, payload).  Both parts are trimmed of U+0000-U+0020; one
    trailing literal backslash-n is then removed from the payload, which is trimmed
    again.  A line without a colon gives NULL tag and payload.
    """
    has_colon = F.instr(line, ":") > 0
    tag = strip_controls(F.substring_index(line, ":", 1))
    payload = strip_controls(F.regexp_extract(line, r"^[^:]*:([\s\S]*)\z", 1))
    payload = strip_controls(F.regexp_replace(payload, r"\\n\z", ""))
    return F.struct(
        F.when(has_colon, tag).alias("tag"),
        F.when(has_colon, payload).alias("payload"),
    )

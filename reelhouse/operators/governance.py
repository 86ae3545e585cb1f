"""Column masking by governance tags, partner row filters and lineage helpers.

These transform data for a reader; they are not access control, since anyone
who can read the underlying files bypasses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PSEUDONYMOUS_TAG = "pseudonymous_id"



def column_tags_for(tags: DataFrame, table: str) -> dict[str, list[str]]:
    """Tags per column of one table, repeats removed.

    One row per (column, tag) of a single table reaches the driver: bounded by
    the table's columns times the tag vocabulary, not by data volume.
    """
    rows = tags.where(F.col("table_name") == table).select("column_name", "tag").distinct().collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append(r["tag"])
    return {k: sorted(v) for k, v in out.items()}


def pseudonym(value, salt: str) -> F.Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the value; NULL stays NULL."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value.cast("string")), 256))


def mask_tagged(df: DataFrame, tags: dict[str, list[str]], allowed: set[str], salt: str) -> DataFrame:
    """Hide columns carrying a tag outside ``allowed``; carry tags in column metadata.

    A hidden pseudonymous-id column becomes a salted digest (equal values stay
    equal, so counts and joins survive); other hidden columns become NULL.
    """
    cols = []
    for field in df.schema.fields:
        name = field.name
        col_tags = tags.get(name, [])
        hidden = any(t not in allowed for t in col_tags)
        if not hidden:
            expr = F.col(name)
        elif PSEUDONYMOUS_TAG in col_tags:
            expr = pseudonym(name, salt).cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        meta = {**(field.metadata or {}), "tags": col_tags} if col_tags else dict(field.metadata or {})
        cols.append(expr.alias(name, metadata=meta))
    return df.select(*cols)


def granted_titles(grants: DataFrame, principal: str) -> DataFrame:
    return grants.where(F.col("principal") == principal).select("content_id").distinct()


def filter_by_entitlement(df: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Rows whose title was granted to ``principal``; each row once however often it was granted.

    Adaptive execution broadcasts the granted titles once their measured size is small.
    """
    return df.join(granted_titles(grants, principal), "content_id", "left_semi").select(*df.columns)

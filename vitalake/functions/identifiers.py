"""Identifier functions: version uids, archetype ids, stable ids and keyed pseudonyms."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_id(*parts: Column) -> Column:
    """A stable non-negative bigint from 60 bits of SHA-256 over the natural key.

    Unlike ``uuid()`` or ``monotonically_increasing_id()`` it is the same in every
    run and on every executor. Two of a billion keys collide with a probability of about one third.
    """
    text = F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def uuid_from(*parts: Column) -> Column:
    """A UUID-formatted text derived from SHA-256 of the key: stable across runs."""
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def version_parts(uid: Column) -> dict[str, Column]:
    """Object id, system id and version number of a ``object::system::version`` uid."""
    parts = F.split(uid, "::", -1)
    n = F.size(parts)
    third = F.get(parts, 2)
    version_ok = third.rlike(r"^[0-9]+$")
    version = F.when(version_ok, third.try_cast("int"))
    return {
        "object_id": F.when(n >= 1, F.get(parts, 0)),
        "system_id": F.when(n >= 2, F.get(parts, 1)),
        "version": F.when(n == 3, version),
        "valid": F.coalesce((n == 3) & version_ok & version.isNotNull(), F.lit(False)),
    }


def split_version_uids(df: DataFrame, col: str = "uid") -> DataFrame:
    """One row per distinct non-null uid with its parts and a validity flag."""
    parts = version_parts(F.col(col))
    return (
        df.select(F.col(col).alias("uid"))
        .where(F.col("uid").isNotNull())
        .distinct()
        .select(
            "uid",
            parts["object_id"].alias("object_id"),
            parts["system_id"].alias("system_id"),
            parts["version"].alias("version"),
            parts["valid"].alias("valid"),
        )
    )


_ARCHETYPE_ID = r"^([^-.]+)-([^-.]+)-([^.]+)\.(.+)\.v([0-9]+)$"


def archetype_parts(c: Column) -> dict[str, Column]:
    """Reference-model originator, name and entity, concept and version of an archetype id."""
    ok = c.rlike(_ARCHETYPE_ID)

    def grp(i: int) -> Column:
        return F.when(ok, F.regexp_extract(c, _ARCHETYPE_ID, i))

    return {
        "rm_originator": grp(1),
        "rm_name": grp(2),
        "rm_entity": grp(3),
        "concept": grp(4),
        "version": grp(5).try_cast("int"),
    }


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA-256 of a UTF-8 message, as native expressions.

    HMAC(K, m) = H((K ^ opad) || H((K ^ ipad) || m)). The padded keys are
    computed once on the driver and enter the plan as binary literals.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)

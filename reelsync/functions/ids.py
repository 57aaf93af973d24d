"""A compact binary id encoding that reduces shuffle size, since random strings compress poorly.

Any string round-trips losslessly. The encoding preserves equality but not sort order. A UUID in
canonical format takes 16 bytes instead of 36.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from reelsync.functions.sql import quoted

_UUID_PATTERN = quoted(
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
# The 1-based start position and length, in bytes, of each UUID group.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def pack(text: str) -> str:
    """Encode an id as binary. Other ids of 16+ bytes are padded so only UUIDs take exactly 16."""
    return f"""
        CASE WHEN {text} IS NULL OR octet_length({text}) < 16 THEN binary({text})
             WHEN {text} RLIKE {_UUID_PATTERN} THEN unhex(replace({text}, '-', ''))
             ELSE concat(binary({text}), X'00') END"""


def unpack(data: str) -> str:
    """Decode an id encoded by :func:`pack`."""
    groups = ", ".join(
        f"hex(substring({data}, {start}, {length}))"
        for start, length in _UUID_BYTE_GROUPS
    )
    uuid = f"concat_ws('-', {groups})"
    # Avoid ``lower``: its first call in a JVM spends many seconds building Unicode tables.
    for letter in "ABCDEF":
        uuid = f"replace({uuid}, '{letter}', '{letter.lower()}')"
    return f"""
        CASE WHEN {data} IS NULL OR length({data}) < 16 THEN string({data})
             WHEN length({data}) = 16 THEN {uuid}
             ELSE string(substring({data}, 1, length({data}) - 1)) END"""


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """Pack the given id ``columns``, ignoring any that are not in ``df``."""
    return _convert_columns(df, columns, pack)


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Unpack id ``columns`` encoded by :func:`packed`."""
    return _convert_columns(df, columns, unpack)


def _convert_columns(
    df: DataFrame, columns: Collection[str], convert: Callable[[str], str]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"{convert(f'`{c}`')} AS `{c}`" if c in columns else f"`{c}`"
            for c in df.columns
        )
    )

"""Order-dependent operators that avoid shuffling an entire large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelsync.operators.skew import HotKeys
from reelsync.workspace import Materialize, materialize


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version: str
) -> DataFrame:
    """Return the row with the highest ``version`` per key, using map-side partial aggregation."""
    value_columns = ", ".join(
        f"`{column}`" for column in df.columns if column not in key_columns
    )
    latest = df.groupBy(*key_columns).agg(
        expr(f"max_by(struct({value_columns}), {version}) AS _winner")
    )
    return latest.selectExpr(
        *(
            f"`{column}`" if column in key_columns else f"_winner.`{column}`"
            for column in df.columns
        )
    )


def merge_latest_records(
    existing: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    *version_columns: str,
) -> DataFrame:
    """Return the latest row per key across both inputs, with ``is_new`` set for incoming rows.

    Null versions sort oldest. Incoming rows win ties, so a replayed row is flagged as new again.
    ``existing`` only needs the key and version columns.
    """
    combined = existing.selectExpr("*", "false AS is_new").unionByName(
        incoming.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )
    return get_latest_records(
        combined, key_columns, f"struct({', '.join(version_columns)}, is_new)"
    )


def top_k(df: DataFrame, group_by: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark optimizes the filter into a group limit that each task applies before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).where(f"rank <= {k}")


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min`` or ``max`` over a group's preceding rows, or following rows if ``later``.

    The current row is excluded. For an empty frame, ``sum`` is 0 and ``min`` and ``max`` are null.
    """

    function: str
    value: str
    later: bool = False

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        direction = "DESC" if self.later else "ASC"
        ordering = ", ".join(f"{column} {direction}" for column in order_by)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} {frame}"
        return f"{self.function}({value}) OVER ({window})"

    def combine(self, left: str, right: str) -> str:
        return {
            "sum": f"coalesce({left}, 0) + coalesce({right}, 0)",
            "min": f"least({left}, {right})",
            "max": f"greatest({left}, {right})",
        }[self.function]


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into blocks of similar size, for scalable running aggregates.

    A standard window sorts each group in a single task. Here a large group spans multiple blocks:
    windows run within each block and are combined with the totals of the group's other blocks.
    """

    blocks: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
        keep: Materialize = materialize,
    ) -> OrderedRows:
        """Order ``df`` by ``order_by``, ascending with nulls first. Groups must not contain ties.

        Range partitioning is skipped if ``hot_keys`` is given and shows that no group is large.
        """
        if hot_keys is not None and not hot_keys.slices:
            return cls(df, group_by, order_by)
        partitioned = df.repartitionByRange(*map(expr, [*group_by, *order_by]))
        if not group_by:
            partitioned = partitioned.selectExpr("*", "true AS _all")
            group_by = ["_all"]
        # Range bounds are sampled, so materialize the blocks to keep them stable across reuse.
        return cls(
            keep(partitioned.selectExpr("*", "spark_partition_id() AS _block")),
            group_by,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_all", "_block")

    def where(self, condition: str) -> OrderedRows:
        return replace(self, blocks=self.blocks.where(condition))

    def numbered(self, column_name: str) -> DataFrame:
        """Return the rows with a 0-based row number within each group."""
        return self.with_running(**{column_name: RunningAggregate("sum", "1")}).rows

    def with_running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one column for each running aggregate."""
        df, partition_by = self.blocks, list(self.group)
        is_range_partitioned = "_block" in df.columns
        if is_range_partitioned:
            partition_by.append("_block")
            # Safe to broadcast: only groups that cross a block boundary have a carry, at most two per block.
            df = df.join(broadcast(self._carries(aggregates)), partition_by, "left")
        aggregate_exprs = []
        for name, aggregate in aggregates.items():
            within_block_expr = aggregate.over(
                aggregate.value, partition_by, self.order
            )
            carry_expr = f"_carried_{name}" if is_range_partitioned else "NULL"
            aggregate_exprs.append(
                f"{aggregate.combine(carry_expr, within_block_expr)} AS {name}"
            )
        return replace(
            self, blocks=df.selectExpr(*self.blocks.columns, *aggregate_exprs)
        )

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        block_totals = self.blocks.groupBy(*self.group, "_block").agg(
            *(
                expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        carry_exprs = [
            f"{aggregate.over(name, self.group, ['_block'])} AS _carried_{name}"
            for name, aggregate in aggregates.items()
        ]
        block_count_expr = (
            f"count(*) OVER (PARTITION BY {', '.join(self.group)}) AS _spanned"
        )
        return block_totals.selectExpr(
            *self.group, "_block", block_count_expr, *carry_exprs
        ).where("_spanned > 1")

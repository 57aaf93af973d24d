"""Jobs that maintain the stored link index and use it to look up affected films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsync.catalog import RELATIONS
from reelsync.operators.changes import changed_since
from reelsync.sinks.cursors import read_cursors
from reelsync.sinks.link_index import LinkIndex
from reelsync.sources.streams import read_log_stream
from reelsync.sources.tables import read_catalog
from reelsync.streaming.runner import require_fresh_checkpoint, run_stream
from reelsync.workspace import materialize, resolve_work_folder


def stream_link_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the index from each person and genre to its films as link edits stream in."""
    return _update_link_index(spark, data_dir, work_dir).pairs()


def lookup_affected_films(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the films currently linked to changed persons and genres, using the link index.

    Unlike a scan of the extract, this reflects later link edits. Given the work folder of
    ``stream_link_index``, it reads only new edits and the partitions of the changed keys.
    """
    index = _update_link_index(spark, data_dir, work_dir)
    cursors = read_cursors(spark, data_dir)
    member_cursors = {relation.table: cursors[relation.table] for relation in RELATIONS}
    changed_df = materialize(
        changed_since(read_catalog(spark, data_dir), member_cursors)
    )
    affected_df = index.fan_out(changed_df).distinct()
    return affected_df.groupBy("film_work_id").agg(
        *(
            expr(f"count_if(source = '{table}') AS changed_{table}s")
            for table in member_cursors
        ),
        expr("max(updated_at) AS last_updated_at"),
    )


def _update_link_index(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> LinkIndex:
    work_dir = resolve_work_folder(spark, work_dir)
    folder = f"{work_dir}/link_index"
    index = LinkIndex(spark, folder)
    checkpoint = f"{folder}/checkpoint"
    if not index.is_loaded():
        require_fresh_checkpoint(spark, checkpoint)
        index.load(read_catalog(spark, data_dir))
    edits_df = read_log_stream(spark, data_dir, "silent_edits", work_dir)
    run_stream(edits_df, checkpoint, lambda batch_df, batch: index.apply(batch_df))
    return index

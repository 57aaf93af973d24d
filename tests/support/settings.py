"""Spark session settings shared across tests."""

# Force small tables through the large-data code paths: nothing is broadcast, hot keys are split,
# and groups span multiple blocks. The non-UTC time zone exposes any dependence on local time.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

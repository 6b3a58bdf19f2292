"""Spark session configuration for tests."""

TEST_SESSION_CONFIG = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone. This one has a half-hour offset and observes DST.
    "spark.sql.session.timeZone": "America/St_Johns",
}

# Disable automatic broadcast joins and shuffle partition coalescing.
WIDE_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

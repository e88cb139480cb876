"""Delete banned users' data from the stored events, the raw game logs and the team totals."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count_if,
    current_timestamp,
    lit,
    substring_index,
    xxhash64,
)

from pacetally.functions.text import trim_padding
from pacetally.functions.times import utc_date
from pacetally.session import SKEW_JOIN_SETTINGS, configured
from pacetally.sources.revisions import LogFolder
from pacetally.sources.scratch import Workspace, cut_lineage
from pacetally.sources.warehouse import (
    DATE_COLUMN,
    append_batch,
    ensure_overwrite_table,
    overwrite_table,
    read_table,
)

log = logging.getLogger(__name__)


def erase_users(
    spark: SparkSession, ban_list: str | DataFrame, events: str, logs: str, totals: str
) -> DataFrame:
    """Delete banned users from an event table and a game log directory, and recompute the team totals table.

    The ban list is a table or DataFrame with a user_name column. Log lines are matched on their trimmed first field,
    even if the rest is malformed. All other rows and lines are kept, and line order is preserved.
    Both tables must be unpartitioned, unbucketed Parquet; otherwise nothing is changed or recorded.

    Each store is updated atomically and only when needed, so the job is idempotent and safe to rerun if interrupted.
    Deletion counts are recorded in <events>_erasures. Superseded files remain in storage until they are expired, so
    read the logs as a LogFolder. Returns (store, name, removed_rows, kept_rows) for each team and each log.
    """
    banned_users_df = (
        read_table(spark, ban_list) if isinstance(ban_list, str) else ban_list
    )
    if read_table(spark, totals).dtypes != [
        ("team", "string"),
        ("total_score", "bigint"),
    ]:
        raise ValueError(
            f"table {totals} must have the columns team string, total_score bigint"
        )
    for table in (events, totals):
        ensure_overwrite_table(spark, table, spark.table(table).schema)
    log_folder = LogFolder(spark, logs)
    audit_table = f"{events}_erasures"

    def read_events() -> DataFrame:
        spark.catalog.refreshTable(events)
        return spark.table(events)

    def write_events(retained_df: DataFrame, affected_groups_df: DataFrame) -> None:
        overwrite_table(retained_df, events)

    def write_logs(retained_df: DataFrame, affected_groups_df: DataFrame) -> None:
        log_folder.replace(
            retained_df, affected_groups_df.agg(collect_list("name")).first()[0]
        )
        if superseded := log_folder.superseded_files():
            log.warning(
                "%d replaced files in %s hold banned users until they are expired",
                len(superseded),
                logs,
            )

    with Workspace(spark, "erasure") as workspace, configured(
        spark, SKEW_JOIN_SETTINGS
    ):
        ban_filter = _BanList(
            workspace.save(
                banned_users_df.select(col("user_name").alias("banned_name"))
                .dropna()
                .distinct()
            ),
            audit_table,
        )
        team_counts_df = ban_filter.apply(
            "events", read_events, col("user_name"), "team", write_events
        )
        log_counts_df = ban_filter.apply(
            "logs",
            log_folder.read,
            trim_padding(substring_index("line", ",", 1)),
            "log",
            write_logs,
        )
        _recompute_team_totals(read_events(), totals, workspace)
    return team_counts_df.union(log_counts_df)


class _BanList:
    """Deletes banned users from a store and writes the deletion counts to the audit table ``record``.

    ``names`` is materialized so that Spark uses its actual size to decide whether to broadcast it.
    """

    def __init__(self, names: DataFrame, record: str):
        self._names = names
        self._record = record

    def apply(
        self,
        store: str,
        read: Callable[[], DataFrame],
        user_col: Column,
        group_col: str,
        write: Callable[[DataFrame, DataFrame], None],
    ) -> DataFrame:
        """Delete banned users' rows from a store and return the removed and kept counts per ``group_col``.

        ``write`` receives the retained rows and the affected groups, and is called only if there are rows to delete.
        """
        join_condition = user_col == col("banned_name")
        is_banned = col("banned_name").isNotNull()
        grouped = (
            read()
            .join(self._names, join_condition, "left")
            .groupBy(col(group_col).alias("name"))
        )
        counts_df = grouped.agg(
            count_if(is_banned).alias("removed_rows"),
            count_if(~is_banned).alias("kept_rows"),
        )
        counts_df = cut_lineage(counts_df.select(lit(store).alias("store"), "*"))
        affected_groups_df = counts_df.where(col("removed_rows") > 0)
        digest = affected_groups_df.agg(
            F.hex(bit_xor(xxhash64(*counts_df.columns)))
        ).first()[0]
        if digest is not None:
            # The counts can't be recomputed after the delete, so write them first, under an idempotency key for reruns.
            audit_df = affected_groups_df.withColumn(
                DATE_COLUMN, utc_date(current_timestamp())
            )
            append_batch(audit_df, self._record, f"{store}-{digest}")
            write(
                read().join(self._names, join_condition, "left_anti"),
                affected_groups_df,
            )
            if not read().join(self._names, join_condition, "left_semi").isEmpty():
                raise RuntimeError(
                    f"banned users remain in the {store}; stop the writers and run the job again"
                )
        return counts_df


def _recompute_team_totals(events: DataFrame, table: str, workspace: Workspace) -> None:
    """Set each stored team's total to the sum of its event scores, or 0. Unlike subtracting, this is idempotent."""
    stored_df = read_table(events.sparkSession, table).withColumnRenamed(
        "total_score", "stored_score"
    )
    recomputed_df = events.groupBy(col("team").alias("scorer")).agg(
        F.sum("score").alias("total_score")
    )
    totals_df = workspace.save(
        stored_df.join(
            recomputed_df, col("team").eqNullSafe(col("scorer")), "left"
        ).fillna(0, ["total_score"])
    )
    if not totals_df.where(
        ~col("total_score").eqNullSafe(col("stored_score"))
    ).isEmpty():
        overwrite_table(totals_df.select("team", "total_score"), table)

"""Device alerts computed from the order and session streams."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tillwatch.functions.numbers import total
from tillwatch.functions.text import strip
from tillwatch.functions.times import time_bucket
from tillwatch.operators.joins import hash_bucket, lookup, semi_join_with_pushdown
from tillwatch.operators.unions import union_all
from tillwatch.operators.versions import top_n_per_group
from tillwatch.risk.cleaning import get_latest_users, normalize_orders
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.history import HistoryStore
from tillwatch.streaming.job import StreamJob, open_state_table

_RUN_BOUND_COLUMNS = ["burst_start", "burst_end"]
_RUN_KEY = ["device_id", *_RUN_BOUND_COLUMNS]
# A run is identified by its device and its start time when first seen, which stay fixed as its bounds change.
_RUN_ID_COLUMNS = ["origin_day", "device_id", "origin"]
_MEMBER_KEY = [*_RUN_ID_COLUMNS, "bucket", "member"]
# Maps each run counter to the column whose distinct values it counts.
_COUNTER_COLUMNS = {"sessions": "session_id", "users": "user_id"}


class CouponDeviceAlerts(StreamJob):
    """Consumes orders, and maintains an alert for each account device with at least ``min_users`` coupon users.

    Each device's state holds its user count and earliest ``min_users`` users, so a busy device is never recounted.
    The user-to-device lookup table is written once per job instance, sorted by user, and reused across batches.
    """

    def __init__(self, output: Output, users: DataFrame, min_users: int = 3) -> None:
        super().__init__(output)
        self._users, self._min_users = users, min_users
        first_use_schema = "user_id bigint, device_id string, first_use_ts timestamp_ntz, was_known boolean"
        self._first_uses = open_state_table(
            output, "first_uses", ["user_id"], first_use_schema
        )
        earliest_type = "array<struct<first_use_ts timestamp_ntz, user_id bigint>>"
        counts_schema = (
            f"device_id string, coupon_users bigint, earliest {earliest_type}"
        )
        self._tallies = open_state_table(
            output, "device_tallies", ["device_id"], counts_schema
        )
        alert_schema = "device_id string, coupon_users bigint, first_use_ts timestamp_ntz, alert_ts timestamp_ntz"
        self._alerts = open_state_table(
            output, "coupon_device_alerts", ["device_id"], alert_schema
        )

    @cached_property
    def _account_devices(self) -> DataFrame:
        devices_df = (
            get_latest_users(self._users)
            .where("device_id != ''")
            .select("user_id", "device_id")
        )
        return self.output.publish(
            "account_devices", devices_df.sortWithinPartitions("user_id")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        first_uses_df = self._first_uses.commit(
            batch_id, self._new_or_earlier_uses(batch_df, batch_id)
        )
        state_df = self._tallies.read(
            before=batch_id, matching=first_uses_df.select("device_id")
        )
        counts_df = (
            union_all(
                [
                    state_df,
                    first_uses_df.withColumn(
                        "coupon_users", expr("int(NOT was_known)")
                    ),
                ]
            )
            .groupBy("device_id")
            .agg(F.sum("coupon_users").alias("coupon_users"))
        )
        candidates_df = (
            union_all([state_df.select("device_id", inline("earliest")), first_uses_df])
            .groupBy("device_id", "user_id")
            .agg(F.min("first_use_ts").alias("first_use_ts"))
        )
        earliest_df = (
            top_n_per_group(
                candidates_df,
                ["device_id"],
                ["first_use_ts", "user_id"],
                self._min_users,
                "use_no",
            )
            .groupBy("device_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(first_use_ts, user_id))) AS earliest"
                )
            )
        )
        updated_df = self._tallies.commit(
            batch_id, counts_df.join(earliest_df, "device_id")
        )
        times = {
            "first_use_ts": array_min("earliest.first_use_ts"),
            "alert_ts": array_max("earliest.first_use_ts"),
        }
        self._alerts.commit(
            batch_id,
            updated_df.where(f"coupon_users >= {self._min_users}").withColumns(times),
        )

    def _new_or_earlier_uses(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        coupon_orders_df = normalize_orders(batch_df).where(
            "coupon_used_flag = 1 AND order_ts IS NOT NULL"
        )
        first_uses_df = coupon_orders_df.groupBy("user_id").agg(
            F.min("order_ts").alias("first_use_ts")
        )
        accounts_df = semi_join_with_pushdown(
            self._account_devices, coupon_orders_df.select("user_id")
        )
        state_df = self._first_uses.read(
            before=batch_id, matching=coupon_orders_df.select("user_id")
        )
        return (
            first_uses_df.join(accounts_df, "user_id")
            .join(
                state_df.selectExpr("user_id", "first_use_ts AS known_ts"),
                "user_id",
                "left",
            )
            .withColumn("was_known", col("known_ts").isNotNull())
            .where("NOT was_known OR first_use_ts < known_ts")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class DeviceBursts(StreamJob):
    """Consumes sessions, and maintains each device's continuous activity runs with at least ``min_sessions`` sessions.

    State holds the bounds, counters and members (session and user ids) of every run, however short. A batch increments
    the counters only for members new to a run, so a continuously active device is never recounted. Members are sorted
    by hash bucket, and a batch reads only the buckets it touches. When late rows bridge runs, the smaller runs are
    merged into the largest, so each member is moved only a few times.
    """

    def __init__(
        self,
        output: Output,
        gap: timedelta = timedelta(minutes=30),
        min_sessions: int = 5,
    ) -> None:
        super().__init__(output)
        self._gap, self._min_sessions = gap, min_sessions
        member_schema = "origin_day date, device_id string, origin timestamp_ntz, bucket smallint, member bigint"
        self._members = {
            name: open_state_table(output, f"run_{name}", _MEMBER_KEY, member_schema)
            for name in _COUNTER_COLUMNS
        }
        burst_schema = "device_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, sessions bigint, users bigint"
        self._runs = HistoryStore(
            output, "runs", f"{burst_schema}, origin timestamp_ntz", _RUN_BOUND_COLUMNS
        )
        self._bursts = open_state_table(output, "device_bursts", _RUN_KEY, burst_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = batch_df.select(
            strip("device_id").alias("device_id"),
            "session_ts",
            *_COUNTER_COLUMNS.values(),
        )
        sessions_df = sessions_df.where("device_id != '' AND session_ts IS NOT NULL")
        activity_df = materialize(
            sessions_df.withColumn("cell", time_bucket("session_ts", self._gap)),
            "activity",
        )
        reopened_df = materialize(
            self._runs.near(
                batch_id, activity_df, ["session_ts"], self._gap, self._gap
            ),
            "reopened",
        )
        segments_df = materialize(self._pieces(activity_df, reopened_df), "pieces")

        member_tasks = (
            partial(self._admit, name, activity_df, segments_df, batch_id)
            for name in _COUNTER_COLUMNS
        )
        base_counts_df = segments_df.withColumns(
            {
                name: expr(f"if(old_origin = origin, {name}, 0)")
                for name in _COUNTER_COLUMNS
            }
        )
        aggs = [F.max(name).alias(name) for name in _RUN_BOUND_COLUMNS] + [
            total(name).alias(name) for name in _COUNTER_COLUMNS
        ]
        partial_counts_df = union_all(
            [base_counts_df, *run_concurrently(batch_df.sparkSession, *member_tasks)]
        )
        runs_df = materialize(
            partial_counts_df.groupBy("device_id", "origin").agg(*aggs), "runs"
        )
        self._runs.add(
            batch_id,
            runs_df,
            removing=reopened_df.join(runs_df, reopened_df.columns, "anti"),
        )
        superseded_df = reopened_df.join(runs_df, _RUN_KEY, "anti")
        self._bursts.commit(
            batch_id,
            runs_df.where(f"sessions >= {self._min_sessions}"),
            deletes=superseded_df,
        )

    def _pieces(self, activity_df: DataFrame, reopened_df: DataFrame) -> DataFrame:
        """Return the batch's time buckets and the reopened runs, each with the bounds and origin of its merged run."""
        bounds = F.min("session_ts").alias("first"), F.max("session_ts").alias("last")
        time_buckets_df = activity_df.groupBy("device_id", "cell").agg(*bounds)
        state_df = reopened_df.withColumnsRenamed(
            {"burst_start": "first", "burst_end": "last", "origin": "old_origin"}
        )
        device_window = Window.partitionBy("device_id").orderBy("first", "last")
        gap_cutoff = F.max("last").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self._gap)
        run_window = Window.partitionBy("device_id", "burst_start")
        largest_run_origin = F.max(struct("sessions", "old_origin")).over(run_window)[
            "old_origin"
        ]
        return (
            union_all([time_buckets_df, state_df])
            .withColumn(
                "opening",
                when(~(col("first") <= gap_cutoff).eqNullSafe(True), col("first")),
            )
            .withColumn("burst_start", F.max("opening").over(device_window))
            .withColumns(
                {
                    "burst_end": F.max("last").over(run_window),
                    "origin": coalesce(largest_run_origin, "burst_start"),
                }
            )
        )

    def _admit(
        self,
        counter: str,
        activity_df: DataFrame,
        segments_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Insert the members that are new to their run, and return them with the ``counter`` column set to 1."""
        table = self._members[counter]
        day_column = {"origin_day": to_date("origin")}
        incoming_df = lookup(
            activity_df,
            segments_df.select("device_id", "cell", "origin"),
            ["device_id", "cell"],
            "inner",
        )
        merged_df = segments_df.where("old_origin != origin").selectExpr(
            "device_id", "old_origin origin", "origin heir"
        )
        deletes_df = table.read(
            before=batch_id,
            matching=merged_df.withColumns(day_column).select(_RUN_ID_COLUMNS),
        )
        moved_df = lookup(
            deletes_df, merged_df, ["device_id", "origin"], "inner"
        ).select("device_id", "heir", "member")
        members_df = (
            incoming_df.selectExpr(
                "device_id", "origin", f"{_COUNTER_COLUMNS[counter]} AS member"
            )
            .dropna()
            .union(moved_df)
        )
        members_df = members_df.distinct().withColumns(
            day_column | {"bucket": hash_bucket("member")}
        )
        new_members_df = members_df.join(
            table.read(before=batch_id, matching=members_df), members_df.columns, "anti"
        )
        return table.commit(batch_id, new_members_df, deletes=deletes_df).withColumn(
            counter, lit(1)
        )

    def result(self) -> DataFrame:
        return self._bursts.read()

"""Persisted client delay features, updated incrementally from new bureau reports without reprocessing old ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StructField,
    StructType,
)

from riskloom.functions.scalars import ratio
from riskloom.operators.aggregate import aggregate_columns
from riskloom.plans.bureau import DELAY_ROLLUP, delay_totals
from riskloom.runtime.scratch import materialize, scratch_scope
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import BUREAU_LOAN_ID_COL, CLIENT_ID_COL

NUM_BUCKETS = 16

_COUNT_COLUMNS = ("n_rows", "late_rows", "total_delay")
# Each loan row also stores its counts from before the last upsert, so client deltas can be derived from it.
_LOAN_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (BUREAU_LOAN_ID_COL, CLIENT_ID_COL, "max_delay", *_COUNT_COLUMNS)
    ]
    + [StructField(f"earlier_{name}", LongType()) for name in _COUNT_COLUMNS]
    + [StructField("newly_listed", BooleanType())]
)
# Decimal sums are exact, so a loan's previous ratio can be subtracted without accumulating rounding error.
_DECIMAL_TYPE = DecimalType(34, 18)
_CLIENT_MERGE_AGGREGATIONS = {
    "n_loans": "sum",
    "n_reports": "sum",
    "max_delay": "max",
    "delay_sum": "sum",
    "unpaid_sum": "sum",
}
_CLIENT_SCHEMA = StructType(
    [
        StructField(name, _DECIMAL_TYPE if name.endswith("_sum") else LongType())
        for name in (CLIENT_ID_COL, *_CLIENT_MERGE_AGGREGATIONS)
    ]
)


def _ratio_delta(numerator_col: str) -> Column:
    current, previous = (
        F.coalesce(ratio(prefix + numerator_col, prefix + "n_rows"), F.lit(0))
        for prefix in ("", "earlier_")
    )
    return current.cast(_DECIMAL_TYPE) - previous.cast(_DECIMAL_TYPE)


class DelayStore:
    """Incremental store with two tables under ``store_dir``: integer totals per loan and aggregates per client.

    Applying a batch of reports reads only the buckets of the affected loans and clients and upserts only their rows;
    the features still match a full rebuild. Size ``buckets`` so that each holds a few million loans.

    Opening the store completes any interrupted batch and registers new loans from ``bureau``, including any reports
    that arrived before them. It raises an error if a loan was removed from ``bureau`` or assigned to another client.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        bureau: DataFrame,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._loans = KeyedTable(
            spark,
            f"{store_dir}/loan_totals",
            [BUREAU_LOAN_ID_COL],
            _LOAN_SCHEMA,
            buckets,
        )
        self._clients = KeyedTable(
            spark, f"{store_dir}/clients", [CLIENT_ID_COL], _CLIENT_SCHEMA, buckets
        )
        with scratch_scope(spark):
            self._update_clients()
            self._take_in(
                bureau.select(
                    *(
                        F.col(name).cast("long")
                        for name in (BUREAU_LOAN_ID_COL, CLIENT_ID_COL)
                    )
                )
            )

    def clients(self) -> DataFrame:
        """Return each client's current ``n_loans``, ``n_reports`` and delay features.

        Values derived from reports are 0 until a batch is applied.
        """
        mean_exprs = (
            "double(delay_sum) / n_loans AS avg_delay",
            "double(unpaid_sum) / n_loans AS unpaid_ratio",
        )
        return self._clients.read().selectExpr(
            CLIENT_ID_COL, "n_loans", "n_reports", "max_delay", *mean_exprs
        )

    def clients_touched_by(self, reports: DataFrame) -> DataFrame:
        """Return the distinct IDs of clients whose loans appear in ``reports``."""
        return (
            self._loans.read(keys=reports.select(BUREAU_LOAN_ID_COL).distinct())
            .select(CLIENT_ID_COL)
            .dropna()
            .distinct()
        )

    def apply(self, reports: DataFrame, batch_id: str) -> bool:
        """Apply a batch of reports idempotently. Return False without reading it if ``batch_id`` was already applied."""
        with scratch_scope(reports.sparkSession):
            self._update_clients()
            if self._loans.has(batch_id):
                return False
            batch_totals = materialize(
                delay_totals(reports.dropna(subset=BUREAU_LOAN_ID_COL))
            )
            joined = batch_totals.alias("new").join(
                self._loans.read(keys=batch_totals).alias("old"),
                BUREAU_LOAN_ID_COL,
                "left",
            )
            updated_loans = joined.selectExpr(
                BUREAU_LOAN_ID_COL,
                CLIENT_ID_COL,
                "false AS newly_listed",
                "greatest(new.max_delay, old.max_delay) AS max_delay",
                *(
                    f"new.{name} + coalesce(old.{name}, 0) AS {name}"
                    for name in _COUNT_COLUMNS
                ),
                *(
                    f"coalesce(old.{name}, 0) AS earlier_{name}"
                    for name in _COUNT_COLUMNS
                ),
            )
            self._loans.upsert(updated_loans.to(_LOAN_SCHEMA), batch_id)
            self._update_clients()
        return True

    def _take_in(self, loan_snapshot: DataFrame) -> None:
        """Register new loans, using a checksum to skip snapshots that were already processed."""
        row_count, checksum = loan_snapshot.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*loan_snapshot.columns))
        ).first()
        change_id = f"loans-{row_count}-{checksum}"
        if self._loans.has(change_id):
            return
        joined = loan_snapshot.toDF(BUREAU_LOAN_ID_COL, "owner").join(
            self._loans.read(), BUREAU_LOAN_ID_COL, "full"
        )
        mismatched_loans = materialize(joined.filter(f"NOT owner <=> {CLIENT_ID_COL}"))
        if conflict := mismatched_loans.filter(
            F.col(CLIENT_ID_COL).isNotNull()
        ).first():
            raise ValueError(
                f"Loan {conflict[BUREAU_LOAN_ID_COL]} has left bureau or changed its client; build a new store"
            )
        new_loans = mismatched_loans.selectExpr(
            BUREAU_LOAN_ID_COL,
            f"owner AS {CLIENT_ID_COL}",
            "true AS newly_listed",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("max_delay", *_COUNT_COLUMNS)
            ),
            *(f"0 AS earlier_{name}" for name in _COUNT_COLUMNS),
        )
        self._loans.upsert(new_loans.to(_LOAN_SCHEMA), change_id)
        self._update_clients()

    def _update_clients(self) -> None:
        """Propagate the latest loan upsert to the client table, unless it has already been applied."""
        change_id = self._loans.manifest().change
        if change_id is None or self._clients.has(change_id):
            return
        registered_loans = self._loans.last_upserted().dropna(subset=CLIENT_ID_COL)
        deltas = registered_loans.select(
            CLIENT_ID_COL,
            F.col("newly_listed").cast("long").alias("n_loans"),
            (F.col("n_rows") - F.col("earlier_n_rows")).alias("n_reports"),
            "max_delay",
            _ratio_delta("total_delay").alias("delay_sum"),
            _ratio_delta("late_rows").alias("unpaid_sum"),
        )
        partial_aggregates = deltas.unionByName(
            self._clients.read(keys=deltas.select(CLIENT_ID_COL).distinct())
        )
        self._clients.upsert(
            aggregate_columns(
                partial_aggregates, CLIENT_ID_COL, _CLIENT_MERGE_AGGREGATIONS
            ).to(_CLIENT_SCHEMA),
            change_id,
        )


def build_refresh_report(
    store: DelayStore, previous_snapshot: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each client's current features, their mean delay before the batch, and whether the batch affected them."""
    previous = previous_snapshot.select(
        CLIENT_ID_COL, F.col("avg_delay").alias("avg_delay_before")
    )
    affected_clients = store.clients_touched_by(reports).withColumn(
        "refreshed", F.lit(True)
    )
    current = store.clients().select(CLIENT_ID_COL, *DELAY_ROLLUP)
    return (
        current.join(previous, CLIENT_ID_COL, "left")
        .join(affected_clients, CLIENT_ID_COL, "left")
        .fillna(False, ["refreshed"])
    )

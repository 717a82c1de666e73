"""Reading the audit's input tables.

Every table is Parquet, one folder or file per table under a data folder.
Reads declare nothing beyond the file schema; Spark prunes columns and pushes
the ledger and extract filters into the scan, so a check that needs three cells
of one ledger reads only those.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

LEDGER_TABLE = "ledger_rows"

# Text cells of a ledger row, in sheet order after the row's key and extract.
LEDGER_CELLS = (
    "claim_no", "filing_id", "policy_no", "line_code", "line", "holder", "holder_doc", "insured_doc",
    "notice_date", "assigned_date", "assigned_month", "loss_date", "coverage", "reserve", "concept",
    "issuance_type", "movement_date", "amount", "coinsurer", "lead_share", "lead_amount", "partner_share",
    "partner_amount", "phone", "remarks", "bank_key", "bank_value", "sent_date", "voucher_no", "payment_ref",
    "erp_no", "aml_flag", "aml_done", "aml_waived", "doc_type", "expiry", "credit_id", "reactivated",
    "other_docs", "event_flag", "status",
)
LEDGER_SCHEMA = StructType(
    [StructField("source", StringType(), False), StructField("row_id", LongType(), False),
     StructField("ledger", StringType(), False), StructField("sheet", StringType(), False),
     StructField("extract_date", DateType(), False)]
    + [StructField(c, StringType(), True) for c in LEDGER_CELLS]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def business_row(rows: DataFrame) -> Column:
    """Digest of a ledger row's cells: equal for rows equal in every column but the file and place they came from.

    JSON leaves out nulls and keeps empty text, so the two stay different.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[c for c in rows.columns if c not in ("source", "row_id")])), 256))


@dataclass
class Tables:
    """The tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return self.read(LEDGER_TABLE)

    def ledger(self, ledger: str, extract: str | dt.date | None = None) -> DataFrame:
        """Rows of one ledger, optionally of one extract (its month-end date)."""
        cond: Column = F.col("ledger") == ledger
        if extract is not None:
            cond = cond & (F.col("extract_date") == F.lit(_as_date(extract)))
        return self.ledger_rows.where(cond)

    @cached_property
    def exemptions(self) -> DataFrame:
        return self.read("exemptions")

    @cached_property
    def reference_lists(self) -> DataFrame:
        return self.read("reference_lists")

    @cached_property
    def policy_master(self) -> DataFrame:
        return self.read("policy_master")

    @cached_property
    def bank_master(self) -> DataFrame:
        return self.read("bank_master")

    @cached_property
    def audit_report_raw(self) -> DataFrame:
        return self.read("audit_report_raw")

    @cached_property
    def voucher_register(self) -> DataFrame:
        return self.read("voucher_register")

    @cached_property
    def voucher_state(self) -> DataFrame:
        return self.read("voucher_state")

    @cached_property
    def filing_history(self) -> DataFrame:
        return self.read("filing_history")

    @cached_property
    def partner_feed(self) -> DataFrame:
        return self.read("partner_feed")

    @cached_property
    def client_roster(self) -> DataFrame:
        return self.read("client_roster")

    def reference_list(self, list_name: str) -> DataFrame:
        """One allow-list as a one-column ``value`` frame; nulls dropped, values distinct.

        The reference lists are a small table of fixed size, so the list is
        made distinct in a single task, with no shuffle, and then broadcast by
        the join that uses it.
        """
        return (
            self.reference_lists.where((F.col("list_name") == list_name) & F.col("value").isNotNull())
            .select("value")
            .coalesce(1)
            .distinct()
        )

    def exemption_keys(self, rule: str, key: str = "key_1") -> DataFrame:
        """Trimmed, distinct, non-null exemption keys of one rule as a ``value`` frame."""
        return (
            self.exemptions.where(F.col("rule") == rule)
            .select(F.trim(F.col(key)).alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
        )

    def row_count(self, name: str) -> int:
        """Rows of an input table, counted once per ``Tables``; an upper bound for any lookup built from it."""
        counts = self.__dict__.setdefault("_row_counts", {})
        if name not in counts:
            counts[name] = self.read(name).count()
        return counts[name]

    def hot_ledger_keys(self, key: Column) -> DataFrame:
        """Values of a ledger key expression that hold a large share of all ledger rows.

        Counted on the base table, so lookups chained on a ledger frame never
        recount their own earlier joins.
        """
        from ledgerwatch.operators.skew import hot_keys

        return hot_keys(self.ledger_rows, key)

    def exemption_keys_exact(self, rule: str, key: str = "key_1") -> DataFrame:
        """Exemption keys of one rule as stored, distinct and non-null."""
        return (
            self.exemptions.where(F.col("rule") == rule)
            .select(F.col(key).alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
        )


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)

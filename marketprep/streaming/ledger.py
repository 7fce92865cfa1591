"""Streaming refresh of the dividend ledger.

Each micro-batch of vendor responses is parsed (JSON and HTML), mapped to
symbols and issuers, and its payments land under ``payments/batch_id=<n>``.
The ledger is the distinct (symbol, ex_date, amount) over all batches with
the smallest reporting source, exactly as the batch ledger job computes it,
so a payment reported again later adds no row.  Bad payloads yield no rows
and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.plans.dividends import build_ledger
from marketprep.schemas import VENDOR_RESPONSES
from marketprep.session import state_dir
from marketprep.sources.dividend_payloads import all_payments
from marketprep.sources.tables import MarketTables
from marketprep.streaming.batches import CompactedLog, table_stream, run_available

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("issuer", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)


def reduce_payments(rows: DataFrame) -> DataFrame:
    """One row per (symbol, ex_date, amount) with the smallest reporting source."""
    return rows.groupBy("symbol", "ex_date", "amount").agg(
        F.min("issuer").alias("issuer"), F.min("currency").alias("currency"), F.min("source").alias("source")
    ).select(*PAYMENT_SCHEMA.fieldNames())


class LedgerRefresh:
    """Keeps a dividend ledger current as vendor responses land."""

    def __init__(self, spark: SparkSession, tables: MarketTables, folder: str, compact_every: int = 50):
        self.spark = spark
        self.tables = tables
        self.folder = folder.rstrip("/")
        self.log = CompactedLog(spark, f"{self.folder}/payments", PAYMENT_SCHEMA, reduce_payments, compact_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        r = self.tables
        # Within a batch the ledger rule already de-duplicates; across batches
        # ``ledger`` applies it again.
        self.log.write(build_ledger(all_payments(batch), r.symbol_map, r.issuers), batch_id)

    def ledger(self) -> DataFrame:
        return self.log.table()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.handle, f"{self.folder}/_checkpoint")


def streaming_ledger_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Streams the vendor responses under ``base`` into a ledger and returns it."""
    refresh = LedgerRefresh(spark, MarketTables(spark, base), state_dir(spark, "ledger_refresh", base))
    refresh.run(table_stream(spark, base, "vendor_responses", VENDOR_RESPONSES))
    return refresh.ledger()

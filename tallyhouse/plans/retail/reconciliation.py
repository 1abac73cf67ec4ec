"""Match cancellations to their original sales so that cancelled orders do not inflate counts or extreme values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_us_timestamp
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.matching import match_latest_open
from tallyhouse.plans.retail.lines import is_cancelled
from tallyhouse.runtime.workspace import create_scratch_folder, stage
from tallyhouse.sources.datasets import RETAIL_LINES, Source
from tallyhouse.sources.writers import write_report

# Join keys for matching a cancellation to its original sale.
MATCH_KEYS = ["customer_id", "stock_code", "unit_price", "returned"]


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Add ``time``, a ``cancels`` flag and ``partner`` (the matched line's invoice number and time) to each line.

    A cancellation with a negative quantity matches the latest unmatched prior sale with the opposite quantity and
    the same customer, product and price, with no lookback limit. Within a minute, sales sort before cancellations,
    then by invoice number. Lines with a null in any of these fields or an invalid timestamp are left unmatched.
    """
    quantity = F.col("quantity")
    return_qty = F.when(is_cancelled() & (quantity < 0), quantity).when(
        ~is_cancelled() & (quantity > 0), -quantity
    )
    parsed = lines.withColumns(
        {"time": parse_us_timestamp("invoice_date"), "cancels": is_cancelled()}
    )
    parsed = parsed.withColumn("returned", F.when(F.isnotnull("time"), return_qty))
    cancellation_keys = (
        parsed.filter("cancels")
        .select(MATCH_KEYS)
        .dropna()
        .distinct()
        .withColumn("claimed", F.lit(True))
    )
    flagged = stage(
        join_lookup(parsed, cancellation_keys, MATCH_KEYS, "left"), "claimed-lines"
    )
    order_by = ["time", "cancels", "invoice_no"]
    partner_cols = ["invoice_no", "time"]
    matched = stage(
        match_latest_open(
            flagged.filter("claimed"), MATCH_KEYS, order_by, "cancels", partner_cols
        ),
        "matched-lines",
    )
    return union_all([matched, flagged.filter(F.isnull("claimed"))]).drop(
        "claimed", "returned"
    )


def run_reconciliation(
    spark: SparkSession, source: Source | str, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return all ``cancellations``, matched ``pairs``, ``remaining_lines`` and a ``summary`` of counts."""
    lines = match_cancellations(RETAIL_LINES.read(spark, source))
    cancellations = _select_cancellations(lines)
    is_unmatched = F.isnull("sale_invoice_no")
    tables = {
        "cancellations": cancellations,
        "pairs": cancellations.filter(~is_unmatched),
        "remaining_lines": lines.filter(F.isnull("partner")).select(
            *RETAIL_LINES.columns
        ),
        "summary": cancellations.agg(
            F.count("*").alias("cancellations"),
            F.count_if(is_unmatched).alias("without_sale"),
        ),
    }
    return write_report(output_dir, tables)


def cancellation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cancelled line with the invoice number and timestamp of its matched sale, if any."""
    return run_reconciliation(
        spark,
        RETAIL_LINES.path(data_dir),
        create_scratch_folder(spark, "reconciliation"),
    )["cancellations"]


def _select_cancellations(lines: DataFrame) -> DataFrame:
    return lines.filter("cancels").select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "customer_id",
        F.col("time").alias("cancelled_at"),
        F.col("partner.invoice_no").alias("sale_invoice_no"),
        F.col("partner.time").alias("sold_at"),
    )

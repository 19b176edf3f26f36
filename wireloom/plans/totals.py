"""Jobs that sum inbound and outbound amounts by account and by bank, without currency conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wireloom.operators import totals
from wireloom.operators.landing import parse_landing
from wireloom.operators.sides import AMOUNT_COLUMNS
from wireloom.runtime.scratch import create_scratch_dir
from wireloom.schema import INBOUND, OUTBOUND, PAIR_KEY, SIDES, TransferSide
from wireloom.sinks.console import print_preview
from wireloom.sinks.tables import MergeTable
from wireloom.sinks.text_files import write_keyed_totals
from wireloom.sources import dataset


def account_total_in(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Sum the amount received per account across all landed transfers."""
    return _preview_result(
        totals.sum_by_account(
            _read_landing_transfers(spark, data_dir, INBOUND), INBOUND
        ),
        preview,
    )


def account_total_out(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Sum the amount paid per account across all landed transfers."""
    return _preview_result(
        totals.sum_by_account(
            _read_landing_transfers(spark, data_dir, OUTBOUND), OUTBOUND
        ),
        preview,
    )


def bank_total_in(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Sum the amount received per bank across all landed transfers."""
    return _preview_result(
        totals.sum_by_bank(_read_landing_transfers(spark, data_dir, INBOUND), INBOUND),
        preview,
    )


def bank_total_out(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Sum the amount paid per bank across all landed transfers."""
    return _preview_result(
        totals.sum_by_bank(
            _read_landing_transfers(spark, data_dir, OUTBOUND), OUTBOUND
        ),
        preview,
    )


def keyed_account_totals_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``account_total_in`` directory with one ``bank+account<TAB>total`` line per receiving account."""
    return _store_account_totals(spark, data_dir, output_dir, INBOUND)


def keyed_account_totals_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``account_total_out`` directory with one ``bank+account<TAB>total`` line per paying account."""
    return _store_account_totals(spark, data_dir, output_dir, OUTBOUND)


def bank_rollup_in(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``bank_total_in`` directory with bank totals rolled up from the stored account totals."""
    return _store_bank_totals(spark, data_dir, output_dir, INBOUND)


def bank_rollup_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``bank_total_out`` directory with bank totals rolled up from the stored account totals."""
    return _store_bank_totals(spark, data_dir, output_dir, OUTBOUND)


def merge_account_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge newly landed transfers into the stored account totals.

    The first run is seeded from the keyed totals in ``data_dir``; later runs start from the previous result
    and process only new files. The updated totals are also written as key-value lines for the bank rollup.
    Returns every total before and after the latest merge.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    table = MergeTable(
        spark, f"{output_dir}/account_totals", totals.MERGED_TOTALS_SCHEMA
    )
    new_lines = dataset.landing_lines(spark, data_dir, table.unseen)
    flows = totals.to_keyed_flows(
        parse_landing(new_lines, [*PAIR_KEY, *AMOUNT_COLUMNS])
    )
    if not table.commits():
        stored_totals = totals.parse_stored_totals(
            dataset.account_total_lines(spark, data_dir)
        )
        table.commit(totals.upsert_totals(stored_totals, flows), merged=new_lines)
    elif not new_lines.isEmpty():
        table.commit(
            totals.upsert_totals(
                table.read().withColumnRenamed("new_total", "total"), flows
            ),
            merged=new_lines,
        )
    merged_totals = table.read()
    for side in SIDES:
        keyed_totals = merged_totals.where(col("direction") == side.direction).select(
            "account_key", "new_total"
        )
        write_keyed_totals(keyed_totals, f"{output_dir}/account_total_{side.direction}")
    return merged_totals


def _read_landing_transfers(
    spark: SparkSession, data_dir: str, side: TransferSide
) -> DataFrame:
    return parse_landing(
        dataset.landing_lines(spark, data_dir), [*side.key, side.amount]
    )


def _preview_result(df: DataFrame, preview: bool) -> DataFrame:
    if preview:
        print_preview(df.orderBy(*df.columns), df.columns[-1])
    return df


def _store_account_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None, side: TransferSide
) -> DataFrame:
    keyed_totals = totals.sum_by_account_key(
        _read_landing_transfers(spark, data_dir, side), side
    )
    return write_keyed_totals(
        keyed_totals,
        f"{output_dir or create_scratch_dir(spark)}/account_total_{side.direction}",
    )


def _store_bank_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None, side: TransferSide
) -> DataFrame:
    stored_totals = totals.parse_stored_totals(
        dataset.account_total_lines(spark, data_dir, [side])
    )
    bank_totals = totals.roll_up_to_banks(stored_totals, side)
    return write_keyed_totals(
        bank_totals,
        f"{output_dir or create_scratch_dir(spark)}/bank_total_{side.direction}",
    )

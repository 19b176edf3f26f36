"""Group transfers labelled as laundering into investigation cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from wireloom.functions.accounts import has_distinct_accounts
from wireloom.graph.connectivity import connected_components
from wireloom.graph.network import AccountNetwork
from wireloom.runtime.scratch import self_cleaning
from wireloom.schema import ACCOUNT_KEY_COLUMNS


@self_cleaning
def labelled_cases(transfers: DataFrame) -> DataFrame:
    """Return one row per connected component of labelled transfers, with its size, time range and topology."""
    network = AccountNetwork(
        transfers.where(col("is_laundering") & has_distinct_accounts())
    )
    links = network.links(first_ts=F.min("ts"), last_ts=F.max("ts"))
    transfer_aggs = [
        F.sum("n_transfers").alias("n_transfers"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    outgoing_stats = links.groupBy(col("src").alias("id")).agg(
        count("*").alias("links_out"), *transfer_aggs
    )
    incoming_stats = links.groupBy(col("dst").alias("id")).agg(
        count("*").alias("links_in")
    )
    members = (
        connected_components(network.vertices, links)
        .join(outgoing_stats, "id", "left")
        .join(incoming_stats, "id", "left")
    )

    n_accounts = count("*")
    n_links = F.sum("links_out")
    n_senders = count("links_out")
    n_receivers = count("links_in")
    is_unbranched = (n_senders == n_links) & (n_receivers == n_links)
    shape = (
        when(n_links == 1, "single")
        .when(n_senders == 1, "fan_out")
        .when(n_receivers == 1, "fan_in")
        .when(is_unbranched & (n_links == n_accounts), "cycle")
        .when(is_unbranched, "chain")
        .when(n_senders + n_receivers == n_accounts, "bipartite")
        .otherwise("mixed")
    )
    root = F.min(struct(*ACCOUNT_KEY_COLUMNS))
    return (
        network.named(members)
        .groupBy("group")
        .agg(
            root["bank"].alias("root_bank"),
            root["account"].alias("root_account"),
            n_accounts.alias("n_accounts"),
            n_links.alias("n_links"),
            *transfer_aggs,
            shape.alias("shape"),
        )
        .drop("group")
    )

"""Graph analytics jobs, with accounts as vertices and transfers as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wireloom.graph import cases, communities, connectivity, flow, similarity
from wireloom.graph.network import AccountNetwork
from wireloom.operators.currency import with_euros
from wireloom.schema import INBOUND
from wireloom.sources import dataset


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into weakly connected components, each identified by its smallest account key."""
    network = AccountNetwork(dataset.transfers(spark, data_dir))
    components_df = connectivity.connected_components(
        network.vertices, network.links(), hub=network.busiest()
    )
    return network.named_groups(components_df, "component_size")


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components with more than one account."""
    network = AccountNetwork(dataset.transfers(spark, data_dir))
    components_df = network.named_groups(
        connectivity.strong_components(network.links()), "group_size"
    )
    return components_df.where(col("group_size") > 1)


def dense_core_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 5) by iteratively removing accounts with fewer than five remaining neighbours."""
    network = AccountNetwork(dataset.transfers(spark, data_dir))
    return network.named(connectivity.find_k_core(network.neighbours()))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other."""
    return communities.communities(dataset.transfers(spark, data_dir))


def laundering_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labelled laundering transfers into cases by connected component and classify each case's topology."""
    return cases.labelled_cases(dataset.transfers(spark, data_dir))


def trace_laundered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from labelled laundering transfers within five time-ordered hops."""
    return flow.trace_forward(dataset.transfers(spark, data_dir))


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their PageRank centrality in the transfer graph."""
    return flow.page_rank(dataset.transfers(spark, data_dir))


def laundering_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each account's inflow that comes directly or indirectly from labelled laundering."""
    return flow.exposure(
        with_euros(
            dataset.transfers(spark, data_dir),
            dataset.fx_rates(spark, data_dir),
            (INBOUND,),
        )
    )


def similar_payer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose payee sets have a Jaccard similarity of at least 0.5, a sign of common control."""
    return similarity.similar_payers(dataset.transfers(spark, data_dir))

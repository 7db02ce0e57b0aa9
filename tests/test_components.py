"""Connected components: long chains, hot nodes and odd links."""

from pyspark.sql import functions as F

from cdcvault.operators.components import connected_components
from cdcvault.plans.audits import client_groups


def components(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_a_long_chain_is_one_component(spark):
    # The nodes' order along the chain is mixed, so that no end attracts it all at once.
    place = (F.col("id") * 7919) % 1501
    chain = spark.range(1500).select(place.alias("a"), ((F.col("id") + 1) * 7919 % 1501).alias("b"))
    assert components(connected_components(chain, "a", "b")) == {i: 0 for i in range(1501)}


def test_components_of_small_graphs(spark):
    links = [(1, 2), (2, 1), (2, 3), (7, 7), (None, 4), (9, 8), (8, 9), (5, None), (3, 10)]
    found = components(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b"))
    assert found == {1: 1, 2: 1, 3: 1, 10: 1, 8: 8, 9: 8}


def test_no_links_give_no_components(spark):
    assert components(connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")) == {}


def test_client_groups_follow_chains_and_count_members(spark):
    pairs = [("t1", 5), ("t1", 3), ("t2", 3), ("t2", 4), ("t3", 9), ("t4", 9), ("t5", 6), ("t5", 6)]
    groups = client_groups(spark.createDataFrame(pairs, "transactions_sk string, client_id long"))
    assert sorted(map(tuple, groups.select("client_id", "group_id", "group_size").collect())) == [(3, 3, 3), (4, 3, 3), (5, 3, 3)]

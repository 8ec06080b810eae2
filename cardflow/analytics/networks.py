"""Graph analytics: transaction chains, linked customers and card-merchant risk propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import rules
from cardflow.functions.money import or_zero, ratio, total
from cardflow.functions.parsing import parse_id
from cardflow.functions.text import normalize_text
from cardflow.operators.graphs import connected_components, find_roots
from cardflow.operators.joins import lookup
from cardflow.operators.selection import with_merchant
from cardflow.schemas import TOTAL
from cardflow.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 3


def resolve_transaction_chains(transactions: DataFrame) -> DataFrame:
    """Resolve each reversal or adjustment to the root transaction of its chain.

    ``net_amount`` is the sum over the root and all its descendants. Root, depth and net amount are
    null if the chain contains a cycle.
    """
    nodes = transactions.select(
        F.col("transaction_id").alias("node"),
        parse_id("related_transaction_id").alias("parent"),
        "amount",
    )
    parents = transactions.selectExpr(
        "transaction_id AS parent", "amount AS parent_amount"
    )
    edges = materialize(lookup(nodes, parents, "parent", "inner"))

    chains = edges.join(find_roots(edges), "node")
    root_amount = F.max(F.when(F.col("depth") == 1, F.col("parent_amount")))
    net_amount = (or_zero(root_amount) + total("amount")).cast(TOTAL)
    chain_totals = chains.groupBy("root").agg(net_amount.alias("net_amount"))
    return lookup(chains, chain_totals, "root").selectExpr(
        "node AS transaction_id", "root AS root_id", "int(depth) AS depth", "net_amount"
    )


def group_linked_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Group customers linked directly or transitively by a shared phone, email or address.

    Each group is identified by its smallest customer id and includes its cards' total credit limit.
    """
    contacts = F.array(
        F.regexp_replace("phone_number", "[^0-9]", ""),
        normalize_text("email"),
        normalize_text("address"),
    )
    customer_contacts = customers.select(
        "customer_id", F.posexplode(contacts).alias("kind", "contact")
    )
    customer_contacts = customer_contacts.filter("contact <> ''")
    # Linking each customer to the contact's smallest customer id connects them without generating all pairs.
    contact_stats = customer_contacts.groupBy("contact", "kind").agg(
        F.min("customer_id").alias("low"), F.count("*").alias("holders")
    )
    edges = lookup(
        customer_contacts,
        contact_stats.filter("holders > 1"),
        ["contact", "kind"],
        "inner",
    )
    components = connected_components(edges.selectExpr("customer_id AS high", "low"))

    limits = cards.groupBy("customer_id").agg(F.sum("credit_limit").alias("limit"))
    members = (
        customers.select("customer_id")
        .join(components.toDF("customer_id", "group_id"), "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    groups = (
        members.join(limits, "customer_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), total("limit").alias("group_limit"))
    )
    return lookup(members, groups, "group_id", "inner").select(
        "customer_id", *groups.columns
    )


def propagate_decline_risk(
    log: DataFrame, num_iterations: int = 10, prior_weight: float = 0.15
) -> DataFrame:
    """Score merchants by propagating decline rates over the bipartite card-merchant graph.

    Each card's score starts at its decline rate. In each iteration, a merchant gets the mean score of
    its cards, and a card then gets a weighted average of its decline rate and its merchants' mean score.
    """
    pair_counts = (
        with_merchant(log.filter(rules.is_decided()).filter("card_id IS NOT NULL"))
        .groupBy("card_id", "merchant")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(rules.is_declined()).alias("declines"),
        )
    )
    decline_rates = pair_counts.groupBy("card_id").agg(
        ratio(F.sum("declines"), F.sum("rows")).alias("own_risk")
    )
    edges = materialize(
        lookup(pair_counts, decline_rates, "card_id", "inner").drop("rows", "declines")
    )

    def score_merchants(scored_edges: DataFrame, score_col: str) -> DataFrame:
        return scored_edges.groupBy("merchant").agg(
            F.count("*").alias("card_count"), F.avg(score_col).alias("risk")
        )

    weighted_risk = prior_weight * F.max("own_risk") + (1 - prior_weight) * F.avg(
        "risk"
    )
    merchant_scores = score_merchants(edges, "own_risk")
    for iteration in range(1, num_iterations):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            merchant_scores = materialize(merchant_scores)
        card_scores = (
            lookup(edges, merchant_scores, "merchant", "inner")
            .groupBy("card_id")
            .agg(weighted_risk.alias("score"))
        )
        merchant_scores = score_merchants(
            lookup(edges, card_scores, "card_id", "inner"), "score"
        )
    return merchant_scores

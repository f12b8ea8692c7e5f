"""Identity resolution, self-dealing detection and PageRank for buyer and seller accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.identifiers import matchable_email, matchable_name
from bidhouse.operators.components import connected_components
from bidhouse.operators.joins import skew_join
from bidhouse.operators.pagerank import pagerank
from bidhouse.sources.scratch import materialize

PAIR_KEYS = ["seller_id", "transactioner"]


def self_dealing(fact: DataFrame, sellers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return offer and sale counts for seller-bidder pairs that share a username or an email."""
    name = matchable_name("username").alias("transactioner")
    email = matchable_email("email").alias("email")
    sellers = materialize(sellers.select("seller_id", name, email))
    seller_emails = sellers.select("seller_id", "email").dropna().distinct()
    distinct_emails = seller_emails.select("email").distinct()
    buyer_emails = materialize(
        skew_join(
            buyers.select(name, email), distinct_emails, ["email"], "left_semi"
        ).distinct()
    )

    # Few bidders share a username or email with any seller, so filter to them before aggregating.
    candidates = sellers.select("transactioner").union(
        buyer_emails.select("transactioner")
    )
    offers = fact.withColumn("transactioner", matchable_name("transactioner"))
    pair_counts = materialize(
        skew_join(offers, candidates.distinct(), ["transactioner"], "left_semi")
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("*").alias("offer_count"),
            F.count_distinct("sales_id").alias("sale_count"),
        )
    )

    by_name = sellers.select(*PAIR_KEYS, F.lit(True).alias("same_name"))
    by_email = _filter_pairs_by_shared_email(
        pair_counts.select(PAIR_KEYS), seller_emails, buyer_emails
    )
    matched_by = F.when(F.bool_or("same_name"), "username").otherwise("email")
    matches = (
        by_name.unionByName(by_email, allowMissingColumns=True)
        .groupBy(PAIR_KEYS)
        .agg(matched_by.alias("matched_by"))
    )
    return matches.join(pair_counts, PAIR_KEYS)


def _filter_pairs_by_shared_email(
    pairs: DataFrame, seller_emails: DataFrame, buyer_emails: DataFrame
) -> DataFrame:
    """Return the seller-bidder pairs that share an email, with one row per shared email.

    Joining sellers to buyers on email would produce a cross product for each address. Instead,
    each pair that has traded is joined to the side with fewer emails and semi-joined to the other.
    """
    per_seller = seller_emails.groupBy("seller_id").agg(F.count("*").alias("of_seller"))
    per_buyer = buyer_emails.groupBy("transactioner").agg(
        F.count("*").alias("of_buyer")
    )
    counts = skew_join(
        skew_join(pairs, per_buyer, ["transactioner"]), per_seller, ["seller_id"]
    )
    seller_has_fewer = F.col("of_seller") <= F.col("of_buyer")
    from_seller = skew_join(
        counts.filter(seller_has_fewer), seller_emails, ["seller_id"]
    )
    from_buyer = skew_join(
        counts.filter(~seller_has_fewer), buyer_emails, ["transactioner"]
    )
    return (
        skew_join(from_seller, buyer_emails, ["transactioner", "email"], "left_semi")
        .unionByName(
            skew_join(from_buyer, seller_emails, ["seller_id", "email"], "left_semi")
        )
        .select(PAIR_KEYS)
    )


def identity_groups(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by email or username.

    Each account is linked only to the minimum account ID with the same identifier. This yields the
    same connected components as linking all pairs, with one edge per account and identifier.
    """
    accounts = _select_accounts(buyers, "buyer:", "id").unionByName(
        _select_accounts(sellers, "seller:", "seller_id")
    )
    match_keys = accounts.unpivot(
        "account", ["email", "username"], "kind", "identifier"
    ).dropna()
    hubs = match_keys.groupBy("kind", "identifier").agg(F.min("account").alias("hub"))
    edges = skew_join(match_keys, hubs, ["kind", "identifier"]).filter(
        F.col("account") != F.col("hub")
    )
    components = connected_components(
        edges.select("account", "hub").distinct().toDF("a", "b")
    )

    members = components.withColumnRenamed("node", "account")
    groups = members.groupBy("component").agg(
        F.min("account").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("account")
        .distinct()
        .join(skew_join(members, groups, ["component"]), "account", "left")
        .select(
            "account",
            F.coalesce("group_id", "account").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _select_accounts(dimension: DataFrame, prefix: str, key: str) -> DataFrame:
    return dimension.filter(F.col(key).isNotNull()).select(
        F.concat(F.lit(prefix), F.col(key).cast("string")).alias("account"),
        matchable_email("email").alias("email"),
        matchable_name("username").alias("username"),
    )


def influence(fact: DataFrame, sellers: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each trader's PageRank in the bidder-to-seller graph, weighted by offer count."""
    names = sellers.groupBy("seller_id").agg(
        F.min(matchable_name("username")).alias("target")
    )
    offer_counts = fact.groupBy(
        matchable_name("transactioner").alias("source"), "seller_id"
    ).count()
    edges = (
        skew_join(offer_counts, names, ["seller_id"])
        .filter(F.col("source") != F.col("target"))
        .withColumnRenamed("count", "weight")
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "trader")

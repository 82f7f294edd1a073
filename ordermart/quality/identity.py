"""Identity resolution: find accounts that probably belong to the same customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, nullif, trim

from ordermart.functions.text import extract_digits
from ordermart.operators.components import lowest_connected
from ordermart.operators.joins import lookup, union_all
from ordermart.operators.similarity import find_similar_pairs
from ordermart.operators.sizing import estimate_partitions
from ordermart.sources.tables import SourceTables

HANDS = 128


def match_duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of accounts at the same address whose names are within edit distance 2.

    Names are deduplicated per address, so each is compared once however many accounts use it.
    """

    def normalize_text(column: str) -> Column:
        return nullif(lower(trim(column)), lit("")).alias(column)

    required_cols = ["last_name", "address_line1", "town_city"]
    accounts = (
        SourceTables(spark, source)["customers"]
        .select("customer_id", *map(normalize_text, ["first_name", *required_cols]))
        .dropna(subset=required_cols)
        .selectExpr(
            "customer_id",
            "struct(address_line1, town_city) AS block",
            "concat_ws(' ', first_name, last_name) AS text",
        )
    )
    name_counts = accounts.groupBy("block", "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    name_pairs = find_similar_pairs(name_counts.drop("count")).unionByName(
        exact_matches
    )

    # Salt the join by customer id so that no single task generates all pairs for a common name.
    salt_expr = f"pmod(hash(customer_id), {HANDS}) AS hand"
    accounts_a = accounts.selectExpr("block", "text AS text_a", "customer_id AS a")
    accounts_b = accounts.selectExpr(
        "block", "text AS text_b", salt_expr, "customer_id AS b"
    )
    pairs = (
        name_pairs.join(accounts_b.drop("b").distinct(), ["block", "text_b"])
        .repartition(estimate_partitions(accounts), "block", "text_a", "hand")
        .join(accounts_a, ["block", "text_a"])
        .join(accounts_b, ["block", "text_b", "hand"])
    )
    return pairs.filter("distance > 0 OR a < b").selectExpr(
        "least(a, b) AS customer_id_a", "greatest(a, b) AS customer_id_b", "distance"
    )


def cluster_customer_identities(
    spark: SparkSession, source: str, max_holders: int = 20
) -> DataFrame:
    """Cluster accounts linked directly or transitively by an email address, phone or card.

    Identifiers shared by more than `max_holders` accounts are treated as placeholders and ignored.
    """
    tables = SourceTables(spark, source)
    customers = tables["customers"]
    methods = tables["customer_payment_methods"].join(
        customers, "customer_id", "left_semi"
    )
    email = lower(trim("email_address")).alias("email")
    phone = extract_digits("phone_number").alias("phone")
    card = extract_digits("credit_card_number").alias("card")
    identifiers = union_all(
        [
            customers.unpivot("customer_id", [email, phone], "kind", "value"),
            methods.unpivot("customer_id", card, "kind", "value"),
        ]
    )
    identifiers = identifiers.filter("value <> ''").distinct()
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("lower"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_holders))
    )
    linked_accounts = lookup(
        identifiers, shared_identifiers, ["kind", "value"], "inner"
    )
    edges = linked_accounts.selectExpr("customer_id AS node", "lower").filter(
        "lower < node"
    )

    components = lowest_connected(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(cluster_id, customer_id) AS cluster_id"
    )
    return lookup(members, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})

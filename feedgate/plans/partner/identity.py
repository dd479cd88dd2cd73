"""Check whether customer ids are stable by linking ids that share an email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.components import connected_components
from feedgate.operators.joins import lookup
from feedgate.plans.partner.customers import select_accepted_customers
from feedgate.storage.scratch import materialize


def cluster_customers(records: DataFrame) -> DataFrame:
    """Cluster accepted customer ids into connected components linked by shared emails.

    Each id gets an edge only to the minimum id for each of its emails, so the edge count stays
    linear rather than quadratic when millions of customers share a placeholder address.
    """
    pairs = (
        select_accepted_customers(records, "email")
        .select("customer_id", "email")
        .distinct()
    )
    pairs = materialize(pairs, "customer_emails")
    shared = (
        pairs.groupBy("email")
        .agg(F.min("customer_id").alias("right"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = lookup(
        pairs.withColumnRenamed("customer_id", "left"), shared, ["email"], "inner"
    )
    components = connected_components(edges.where(F.col("left") != F.col("right")))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered = lookup(components, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        pairs.groupBy("customer_id")
        .agg(F.count("*").alias("email_count"))
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
            "email_count",
        )
        .withColumn(
            "stable", (F.col("cluster_size") == 1) & (F.col("email_count") == 1)
        )
    )

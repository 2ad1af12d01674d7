"""Connected components of page urls linked through shared product keys.

The graph is bipartite: page urls (query string removed) on one side,
product keys (``load_dim_product``'s six attributes) on the other.  Each
product links its urls to the smallest of them, so the links between urls
are as many as the distinct (url, product) pairs.  The components are then
found in a few rounds, however long the chains of links are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.functions.keys import surrogate_key
from tomeflow.operators import warehouse as wh
from tomeflow.operators.components import connected_components


def page_url(c: str = "url"):
    return F.regexp_replace(F.col(c), r"\?.*$", "")


def product_url_clusters(staging: DataFrame) -> DataFrame:
    urls = staging.select(page_url().alias("page_url")).where(F.col("page_url").isNotNull()).distinct()
    edges = (staging.where(F.col("title").isNotNull() & F.col("url").isNotNull())
             .select(page_url().alias("page_url"), surrogate_key(*wh.product_parts()).alias("pkey"))
             .distinct())
    hubs = edges.groupBy("pkey").agg(F.min("page_url").alias("hub"))
    found = connected_components(edges.join(hubs, "pkey").select("page_url", "hub"))
    labels = (urls.join(found, urls["page_url"] == found["node"], "left")
              .select("page_url", F.coalesce("component", "page_url").alias("label")))
    url_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_urls"))
    # A product's urls all lie in one cluster, so its hub places it.
    prod_counts = (hubs.join(labels, hubs["hub"] == labels["page_url"])
                   .groupBy("label").agg(F.count(F.lit(1)).alias("cluster_products")))
    return (labels.join(url_counts, "label").join(prod_counts, "label", "left")
            .select("page_url", F.col("label").alias("cluster_id"), "cluster_urls",
                    F.coalesce("cluster_products", F.lit(0)).cast("bigint").alias("cluster_products")))

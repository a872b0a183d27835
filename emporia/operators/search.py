"""The word index behind the storefront's product search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{M}\p{N}]+"  # runs of letters, combining marks and numbers


def product_search_index(products: DataFrame) -> DataFrame:
    """How often each term occurs in the name and in the description of each active product.

    Terms are in lower case; there is no stemming and no stop list.
    """
    def terms(text: str, in_name: int) -> Column:
        found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM), F.lit(0))
        return F.transform(found, lambda t: F.struct(F.lower(t).alias("term"), F.lit(in_name).alias("in_name")))

    return (products.filter(F.col("is_active"))
            .select("product_id", F.inline(F.concat(terms("name", 1), terms("description", 0))))
            .groupBy("term", "product_id")
            .agg(F.sum("in_name").alias("name_count"), F.sum(1 - F.col("in_name")).alias("description_count"))
            .orderBy("term", "product_id"))

"""The category forest: trees, paths, subtrees, closure and roll-ups.

Categories form a fixed-size table, so the walks run as Spark SQL recursive CTEs
over it and the results are broadcast to fact-sized joins. Each walk carries the ids
it has visited, so a loop in the parent pointers stops the walk instead of running
forever; chains that stop that way are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import MONEY, money_sum
from emporia.sources.store import Store

ARROW = " → "

_WALK_SQL = """
WITH RECURSIVE walk(start_id, node_id, distance, seen) AS (
  SELECT category_id, category_id, 0, array(category_id) FROM {cats}
  UNION ALL
  SELECT w.start_id, e.parent_id, w.distance + 1, array_append(w.seen, e.parent_id)
  FROM walk w JOIN {edges} e ON e.child_id = w.node_id
  WHERE NOT array_contains(w.seen, e.parent_id)
)
SELECT start_id, node_id, distance FROM walk
"""


def _edges(categories: DataFrame) -> DataFrame:
    """Child-to-parent edges whose parent exists."""
    child = categories.select(F.col("category_id").alias("child_id"), "parent_id")
    parents = categories.select(F.col("category_id").alias("parent_id"))
    return child.join(parents, "parent_id").select("child_id", "parent_id")


def walks(categories: DataFrame) -> DataFrame:
    """Every (start_id, node_id, distance) where node_id is start_id or an ancestor of it.

    Also flags ``hits_loop`` on each start whose chain reaches a node visited before,
    and ``in_loop`` on starts that are their own ancestor.
    """
    spark = categories.sparkSession
    cats = categories.select("category_id").distinct()
    edges = _edges(categories)
    walk = spark.sql(_WALK_SQL, cats=cats, edges=edges)
    # A chain hits a loop when the last node it reached has an existing parent that is
    # already on the chain; it is in a loop when that parent is the start itself.
    tail = walk.join(edges.withColumnRenamed("child_id", "node_id"), "node_id")
    visited = walk.select("start_id", F.col("node_id").alias("parent_id"),
                          F.col("distance").alias("_seen_at"))
    closing = (tail.join(visited, ["start_id", "parent_id"])
               .filter(F.col("_seen_at") <= F.col("distance")))
    flags = (closing.groupBy("start_id")
             .agg(F.lit(True).alias("hits_loop"),
                  F.max(F.col("parent_id") == F.col("start_id")).alias("in_loop")))
    return (walk.join(flags, "start_id", "left")
            .withColumn("hits_loop", F.coalesce("hits_loop", F.lit(False)))
            .withColumn("in_loop", F.coalesce("in_loop", F.lit(False))))


def category_ancestor_closure(categories: DataFrame) -> DataFrame:
    """All (ancestor, descendant, distance) pairs, each category with itself at 0.

    Pairs of two distinct categories that both lie in one loop are left out.
    """
    w = walks(categories)
    in_loop = w.select(F.col("start_id").alias("node_id"), F.col("in_loop").alias("_node_loop")).distinct()
    pairs = (w.join(in_loop, "node_id", "left")
             .filter((F.col("distance") == 0) | ~(F.col("in_loop") & F.col("_node_loop"))))
    return (pairs.select(F.col("node_id").alias("ancestor_id"),
                         F.col("start_id").alias("descendant_id"),
                         F.col("distance").cast("int").alias("distance"))
            .orderBy("ancestor_id", "descendant_id"))


def category_tree(categories: DataFrame) -> DataFrame:
    """Every category reached from a root with its name path and depth (root depth 1)."""
    w = walks(categories)
    nodes = categories.select(F.col("category_id").alias("node_id"), F.col("name").alias("_node_name"),
                              F.col("parent_id").alias("_node_parent"))
    named = w.join(nodes, "node_id")
    # A start is reached when its walk ends at a node without a parent.
    reached = (named.filter(F.col("_node_parent").isNull())
               .select("start_id", (F.col("distance") + 1).cast("int").alias("depth")))
    paths = (named.join(reached.select("start_id"), "start_id", "left_semi")
             .groupBy("start_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                 F.struct(F.col("distance"), F.col("_node_name"))), asc=False),
                 lambda x: x["_node_name"]), ARROW).alias("full_path")))
    return (categories.join(reached, categories.category_id == reached.start_id)
            .join(paths, "start_id")
            .select("category_id", "name", "slug", "parent_id", "full_path", "depth")
            .orderBy("full_path", "category_id"))


def category_paths(categories: DataFrame, ids: DataFrame, order: str = "id") -> DataFrame:
    """Names of each category and its ancestors joined by arrows.

    ``ids`` has a ``category_id`` column. ``order='id'`` joins the names in ascending
    category id order; ``order='depth'`` joins them root first. An unknown id, or a
    chain that runs into a loop, gives a null path.
    """
    w = walks(categories)
    names = categories.select(F.col("category_id").alias("node_id"), F.col("name").alias("_n"))
    key = F.col("node_id") if order == "id" else -F.col("distance")
    paths = (w.filter(~F.col("hits_loop")).join(names, "node_id")
             .groupBy("start_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("_n")))),
                                           lambda x: x["_n"]), ARROW).alias("path")))
    wanted = ids.select("category_id").distinct()
    return (wanted.join(paths, wanted.category_id == paths.start_id, "left")
            .select("category_id", "path").orderBy("category_id"))


def category_subtree(categories: DataFrame, products: DataFrame, slug: str = "electronics") -> DataFrame:
    """The named category and its descendants, indented 4 spaces per level.

    ``products_count`` counts products attached directly to each node, inactive ones
    included. A loop inside the subtree raises an error.
    """
    w = walks(categories)
    # Following children never enters a loop unless the top node itself lies in one.
    # The flag arrives through a left join so the check stays on the top node's row.
    flags = w.filter(F.col("distance") == 0).select(F.col("start_id").alias("node_id"), "in_loop")
    top = (categories.filter(F.col("slug") == F.lit(slug))
           .select(F.col("category_id").alias("node_id"))
           .join(flags, "node_id", "left")
           .filter(F.when(F.coalesce(F.col("in_loop"), F.lit(False)),
                          F.raise_error(F.lit("category subtree contains a loop")))
                   .otherwise(F.lit(True)))
           .select("node_id"))
    checked = w.join(top, "node_id").select(F.col("start_id").alias("category_id"), "distance")
    counts = products.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    return (checked.join(categories.select("category_id", "name"), "category_id")
            .join(counts, "category_id", "left")
            .select("category_id",
                    F.concat(F.repeat(F.lit(" "), F.col("distance") * 4), F.col("name")).alias("tree"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("products_count"))
            .orderBy("category_id"))


def category_rollup_revenue(store: Store) -> DataFrame:
    """Line revenue of counted orders per category, alone and with all its descendants."""
    from emporia.operators.sales import product_revenue

    cats = store["categories"]
    tree = category_tree(cats).select("category_id", "depth")
    closure = (walks(cats).select(F.col("node_id").alias("ancestor_id"),
                                  F.col("start_id").alias("category_id"))
               .join(tree.select(F.col("category_id").alias("ancestor_id")), "ancestor_id", "left_semi"))
    per_product = product_revenue(store).join(store["products"].select("product_id", "category_id"),
                                              "product_id")
    # The closure is bounded by the fixed category table; broadcast it to the product rows.
    spread = per_product.join(F.broadcast(closure), "category_id")
    subtree = (spread.groupBy("ancestor_id")
               .agg(money_sum("revenue").alias("subtree_revenue"),
                    F.count_distinct("product_id").alias("subtree_products")))
    direct = per_product.groupBy("category_id").agg(money_sum("revenue").alias("direct_revenue"))
    zero = F.lit(0).cast(MONEY)
    return (tree.join(direct, "category_id", "left")
            .join(subtree, tree.category_id == subtree.ancestor_id, "left")
            .select("category_id", "depth",
                    F.coalesce("direct_revenue", zero).alias("direct_revenue"),
                    F.coalesce("subtree_revenue", zero).alias("subtree_revenue"),
                    F.coalesce("subtree_products", F.lit(0)).cast("long").alias("subtree_products"))
            .orderBy("category_id"))


def delete_empty_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Drop categories no product uses; children of a dropped category become roots."""
    used = products.select("category_id").distinct()
    kept = categories.join(used, "category_id", "left_semi")
    dropped = categories.join(used, "category_id", "left_anti").select(
        F.col("category_id").alias("_dropped"))
    return (kept.join(F.broadcast(dropped), kept.parent_id == dropped._dropped, "left")
            .withColumn("parent_id", F.when(F.col("_dropped").isNull(), F.col("parent_id")))
            .select("category_id", "name", "slug", "parent_id")
            .orderBy("category_id"))

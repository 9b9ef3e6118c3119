"""Connected components of a large graph, by rounds of large and small stars."""

from pyspark.sql import DataFrame, functions as F

from fleetscope.llm.tables import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One round on links (a, b).  Each node's neighbours, on its larger side
    or on its smaller one, are linked to the smallest of its neighbours and
    itself.  A node's smallest neighbour comes from an aggregate, so a node with
    many neighbours is never gathered in one task."""
    if large:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(lowest, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) that isn't the smallest of its component,
    with that smallest node: node, root.  No links give no rows.  Each round is
    written to the shared folder, so lost executors cost one round at most."""
    def seen(df):
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return row[0], row[1]

    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = seen(links)
    while before[0]:
        links = staged(_star(_star(links, large=True), large=False), "links")
        now = seen(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

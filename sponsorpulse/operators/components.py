"""Connected components of a graph given as links between pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in (a, b) links; a component is named by its smallest id.

    Every round gives each id the smallest name among its neighbours and then the name that this
    one has, so names spread over twice the distance each time.  Rounds end when no name changes;
    names stay in tables, only the number of changes comes to the driver.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "components")
    changed = 1
    while changed:
        near = both.join(names, both["b"] == names["id"]).groupBy("a").agg(F.min("component").alias("near"))
        spread = names.join(near, names["id"] == near["a"]).select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        further = names.select(F.col("id").alias("of"), F.col("component").alias("further"))
        moved = spread.join(further, spread["component"] == further["of"], "left")
        moved = staged(moved.select("id", "was", F.least("component", "further").alias("component")), "components")
        changed = moved.where("was <> component").count()
        names = moved.drop("was")
    return names

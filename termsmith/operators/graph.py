"""Connected components of the label-term graph.

Nodes are distinct labels and distinct object ids; every mapping is an edge.
Each object starts in the component named by itself; every round, labels take
the smallest component of their objects, objects the smallest of their labels,
and a pointer-jumping join lets an object adopt its component's own component
(halving long chains).  Rounds repeat until no object changes; each round's
state is written to the checkpoint folder so lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.session import durable


def _round(edges: DataFrame, obj_comp: DataFrame) -> DataFrame:
    label_comp = edges.join(obj_comp, "object_id").groupBy("subject_label").agg(F.min("comp").alias("comp"))
    from_labels = edges.join(label_comp, "subject_label").groupBy("object_id").agg(F.min("comp").alias("comp"))
    jump = from_labels.alias("a").join(
        from_labels.select(F.col("object_id").alias("via"), F.col("comp").alias("comp2")), F.col("a.comp") == F.col("via"), "left"
    )
    return jump.select("object_id", F.least(F.col("a.comp"), F.coalesce("comp2", F.col("a.comp"))).alias("comp"))


def components(edges: DataFrame) -> DataFrame:
    """(kind, node, component, n_labels, n_objects) for every node of the edge list."""
    edges = durable(edges.select("subject_label", "object_id").distinct())
    obj_comp = durable(edges.select("object_id").distinct().withColumn("comp", F.col("object_id")))
    changed = 1
    while changed:
        nxt = durable(_round(edges, obj_comp))
        changed = nxt.alias("n").join(obj_comp.alias("o"), "object_id").where(F.col("n.comp") != F.col("o.comp")).limit(1).count()
        obj_comp = nxt
    label_comp = edges.join(obj_comp, "object_id").groupBy("subject_label").agg(F.min("comp").alias("component"))
    nodes = label_comp.select(F.lit("label").alias("kind"), F.col("subject_label").alias("node"), "component").unionByName(
        obj_comp.select(F.lit("object").alias("kind"), F.col("object_id").alias("node"), F.col("comp").alias("component"))
    )
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("kind") == "label").alias("n_labels"), F.count_if(F.col("kind") == "object").alias("n_objects")
    )
    return nodes.join(sizes, "component").select("kind", "node", "component", "n_labels", "n_objects")

"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are checkpointed to shared storage, so only the current step is recomputed
after an executor failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.joins import clear_output_partitioning, lookup
from turnstile.scratch import materialize
from turnstile.session import union_all

_ITERATIONS_PER_CHECKPOINT = 5


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve the (node, parent) links of a forest to (node, root, hops), omitting root nodes.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor,
    so a chain of length n takes about log2(n) iterations. Resolved nodes are not rewritten.
    """
    unresolved = parent_links.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).alias("hops"),
        F.lit(False).alias("done"),
    )
    resolved = []
    while True:
        all_nodes = union_all([unresolved, *resolved])
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "hops", "done").alias("onward"),
        )
        updated = materialize(
            lookup(unresolved, ancestors, "root").select(
                "node",
                F.coalesce("onward.root", "root").alias("root"),
                (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
                F.coalesce("onward.done", F.lit(True)).alias("done"),
            )
        )
        resolved.append(updated.where("done"))
        unresolved = updated.where(~F.col("done"))
        if unresolved.isEmpty():
            return union_all(resolved).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for undirected (a, b) edges, where root is the component's minimum node.

    Root nodes are omitted. Each phase links every node to its minimum neighbour, contracts the
    resulting trees to their roots, and keeps only the edges between trees. The number of connected
    nodes at least halves in every phase, and a star graph converges in one.
    """
    root_mappings = []
    edges = _canonicalize_edges(edges)
    while not root_mappings or not edges.isEmpty():
        roots = find_roots(_link_to_min_neighbours(edges)).select("node", "root")
        root_mappings.append(roots)
        for endpoint in ("a", "b"):
            joined = lookup(edges, roots.toDF(endpoint, "root"), endpoint)
            edges = joined.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = _canonicalize_edges(edges)
    if len(root_mappings) == 1:
        return root_mappings[0]
    return find_roots(union_all(root_mappings).toDF("node", "parent")).select(
        "node", "root"
    )


def _link_to_min_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node to its minimum neighbour, or to that neighbour's minimum neighbour if smaller.

    The latter is never greater than the node itself, so the links form a forest.
    """
    bidirectional = edges.union(edges.select("b", "a"))
    minima = bidirectional.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("neighbour")
    )
    links = lookup(
        clear_output_partitioning(minima),
        minima.toDF("neighbour", "beyond"),
        "neighbour",
    )
    parents = links.select("node", F.least("neighbour", "beyond").alias("parent"))
    return materialize(parents.where(F.col("parent") < F.col("node")))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(ordered.where(F.col("a") != F.col("b")).distinct())


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run fixed-iteration PageRank on (source, target, weight) edges and return (node, score).

    Dangling nodes (those without outgoing edges) distribute their score over all nodes. The
    standard algorithm needs a global sum after each iteration to redistribute that score. Because
    an iteration is linear, the result can instead be expressed as a weighted sum of terms, where
    term k is the distribution of one unit of mass per node after k steps along the edges. The
    terms need no global sum, so several are computed from one shuffle of the edges, and their
    weights are derived from the per-term totals.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    transitions = materialize(
        lookup(edges, out_weights, "source").select("source", "target", share)
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()

    checkpoints = [
        materialize(nodes.withColumns({"mass": F.lit(1.0), "step": F.lit(0)}))
    ]
    for start in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
        stop = min(start + _ITERATIONS_PER_CHECKPOINT, iterations)
        checkpoints.append(
            materialize(
                _propagate_rank_terms(checkpoints[-1], transitions, start, stop)
            )
        )
    terms = union_all(checkpoints)

    mass_by_step = dict(terms.groupBy("step").agg(F.sum("mass")).collect())
    weight = F.lit(_compute_term_weights(mass_by_step, iterations))[F.col("step")]
    return terms.groupBy("node").agg(F.sum(weight * F.col("mass")).alias("score"))


def _propagate_rank_terms(
    terms: DataFrame, transitions: DataFrame, start: int, stop: int
) -> DataFrame:
    # Explicit null filters on both keys give every step the same subplan, so Spark computes it once.
    transitions = transitions.where(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )
    term = terms.where(F.col("step") == start)
    next_terms = []
    for step in range(start + 1, stop + 1):
        source_mass = term.select(F.col("node").alias("source"), "mass")
        term = (
            lookup(transitions, source_mass, "source", "inner")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("share") * F.col("mass")).alias("mass"))
        )
        next_terms.append(term.withColumn("step", F.lit(step)))
    return union_all(next_terms)


def _compute_term_weights(
    mass_by_step: dict[int, float], iterations: int
) -> list[float]:
    """Compute weight k as the score added to each node k iterations ago so that scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * mass_by_step.get(k, 0.0) for k, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated) / mass_by_step.get(0, 1.0))
    return weights

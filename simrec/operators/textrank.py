"""TextRank (Mihalcea and Tarau, 2004) over many weighted word graphs at once.

Scores start at 1, and every iteration sets

    score(w) = (1 - damping) / words + damping * sum of score(v) * weight(v, w) over neighbours v.

Convergence is checked per graph. Results are (key, word, score, iterations).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.operators.joins import LookupTable
from simrec.operators.kernels.graphs import GraphBatch
from simrec.operators.link_weights import UNIFORM_MIX, EdgeWeightMix
from simrec.operators.word_graph import map_graphs
from simrec.runtime import hash_repartition, stage

# Maximum edge count of a graph ranked in a single task; each edge takes about 100 bytes.
MAX_EDGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TextRankSettings:
    """A graph stops after ``max_iterations``, or once no score changes by more than ``tolerance``."""

    damping: float = 0.85
    max_iterations: int = 20
    tolerance: float = 0.0001

    def __post_init__(self):
        require_positive(max_iterations=self.max_iterations)
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, not {self.damping}")


def rank_small_graphs(
    nodes: DataFrame,
    key: str,
    settings: TextRankSettings = TextRankSettings(),
    mix: EdgeWeightMix = UNIFORM_MIX,
) -> DataFrame:
    """Rank graphs of ``nodes`` (key, word, links) that each fit in a task, such as document graphs.

    All iterations run in a single pass over the nodes, avoiding a shuffle per iteration.
    """

    def rank_batch(graphs: GraphBatch) -> list:
        *_, weights = mix.weigh(graphs)
        return [
            graphs.nodes[key],
            graphs.nodes["word"],
            *graphs.iterate(weights, **vars(settings)),
        ]

    return map_graphs(
        nodes, key, rank_batch, "word string, score double, iterations int"
    )


def rank_graphs(
    edges: DataFrame,
    key: str,
    settings: TextRankSettings = TextRankSettings(),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Rank uniformly weighted graphs of any size.

    Graphs with up to ``max_edges_per_task`` edges are ranked within a task, larger ones by joins.
    ``edges`` (key, src, dst) must include both directions; a null ``dst`` only declares a node.
    """

    def rank_locally(small_graph_edges: DataFrame) -> DataFrame:
        words = small_graph_edges.groupBy(key, F.col("src").alias("word"))
        return rank_small_graphs(
            words.agg(F.collect_list("dst").alias("links")), key, settings
        )

    edges = stage(edges)
    large_keys = LookupTable(
        edges.groupBy(key)
        .count()
        .filter(F.col("count") > max_edges_per_task)
        .select(key)
    )
    if large_keys.is_empty:
        return rank_locally(edges)
    large_graph_scores = _rank_large_graphs(
        large_keys.join(edges, [key]), key, settings
    )
    return rank_locally(large_keys.join(edges, [key], "left_anti")).unionByName(
        large_graph_scores
    )


def _rank_large_graphs(
    edges: DataFrame, key: str, settings: TextRankSettings
) -> DataFrame:
    """Rank graphs distributed across the cluster, with one join and aggregation per iteration."""
    degree = F.count("dst").alias("degree")
    words = stage(edges.groupBy(key, F.col("src").alias("word")).agg(degree))
    base_scores = words.groupBy(key).agg(
        ((1 - settings.damping) / F.count("*")).alias("base")
    )
    scores = LookupTable(base_scores).join(words, [key]).withColumn("score", F.lit(1.0))
    out_edges = edges.filter("dst IS NOT NULL").withColumnRenamed("src", "word")
    # Cache the edges partitioned by the join key so that only the scores are shuffled.
    out_edges = (
        hash_repartition(out_edges, key, "word")
        .sortWithinPartitions(key, "word")
        .persist()
    )

    converged_results = []
    try:
        for iteration in range(1, settings.max_iterations + 1):
            scores = stage(_propagate_scores(out_edges, scores, key, settings.damping))
            result = scores.select(
                key, "word", "score", F.lit(iteration).alias("iterations")
            )
            unconverged = scores.filter(F.col("change") > settings.tolerance)
            active_keys = LookupTable(unconverged.select(key).distinct())
            if iteration == settings.max_iterations or active_keys.is_empty:
                return reduce(DataFrame.unionByName, converged_results, result)
            converged_results.append(active_keys.join(result, [key], "left_anti"))
            scores = active_keys.join(scores, [key], "left_semi")
    finally:
        out_edges.unpersist()


def _propagate_scores(
    out_edges: DataFrame, scores: DataFrame, key: str, damping: float
) -> DataFrame:
    """Run one TextRank iteration and return (key, word, degree, base, score, change)."""
    contributions = out_edges.join(scores, [key, "word"]).select(
        key,
        F.col("dst").alias("word"),
        (F.col("score") / F.col("degree")).alias("inflow"),
    )
    previous_scores = scores.withColumn("inflow", F.lit(0.0))
    new_score = F.max("base") + damping * F.sum("inflow")
    words = previous_scores.unionByName(
        contributions, allowMissingColumns=True
    ).groupBy(key, "word")
    return words.agg(
        F.max("degree").alias("degree"),
        F.max("base").alias("base"),
        new_score.alias("score"),
        F.abs(new_score - F.max("score")).alias("change"),
    )

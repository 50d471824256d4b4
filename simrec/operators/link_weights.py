"""Edge weighting schemes that determine how a word's score is distributed to its neighbours.

Weight inputs are joined to the nodes, which are far fewer than the edges. The weights themselves
are computed in the task that holds the graph, so they are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.operators.joins import join_lookup
from simrec.operators.kernels.graphs import GraphBatch
from simrec.operators.word_graph import (
    document_frequencies,
    inverse_document_frequency,
    map_graphs,
)

WEIGHTING_SCHEMES = {
    "uniform": lambda graphs: graphs.shares_by(),
    "position": lambda graphs: graphs.shares_by("position_weight"),
    "idf": lambda graphs: graphs.shares_by("idf"),
    "similarity": lambda graphs: graphs.shares_by() * graphs.dot_products("vector"),
}


@dataclass(frozen=True)
class EdgeWeightMix:
    """Coefficients of the four weighting schemes.

    ``uniform`` weights a word's edges equally, ``position`` favours title words, ``idf`` favours
    words with a low document frequency, and ``similarity`` scales the uniform weight by the dot
    product of the word vectors.
    """

    uniform: float = 0
    position: float = 0
    idf: float = 0
    similarity: float = 0

    def __post_init__(self):
        if not self.shares():
            raise ValueError("at least one link coefficient must be above zero")

    def shares(self) -> dict[str, float]:
        """Return the positive coefficients, normalized to sum to one."""
        active = {scheme: value for scheme, value in vars(self).items() if value > 0}
        return {
            scheme: value / sum(active.values()) for scheme, value in active.items()
        }

    def weigh(self, graphs: GraphBatch) -> list[np.ndarray]:
        """Return the edge weights for each active scheme, followed by their weighted sum."""
        coefs = self.shares()
        weights = [WEIGHTING_SCHEMES[scheme](graphs) for scheme in coefs]
        return [
            *weights,
            sum(coef * weight for coef, weight in zip(coefs.values(), weights)),
        ]


UNIFORM_MIX = EdgeWeightMix(uniform=1)


def with_weight_inputs(
    nodes: DataFrame,
    documents: DataFrame,
    mix: EdgeWeightMix,
    word_vectors: DataFrame | None = None,
) -> DataFrame:
    """Return the ``nodes`` of ``documents`` as (doc_id, word, links) plus the inputs ``mix`` needs.

    ``word_vectors`` (item, vector) must be well-formed; a word without one has similarity zero.
    """
    columns = ["doc_id", "word", "links"]
    if mix.position > 0:
        columns.append("position_weight")
    if mix.similarity > 0:
        if word_vectors is None:
            raise ValueError("weighing links by similarity needs word vectors")
        vectors = word_vectors.selectExpr("item AS word", "vector")
        nodes = join_lookup(nodes, vectors, ["word"], "left")
        columns.append("vector")
    if mix.idf > 0:
        nodes = join_lookup(nodes, document_frequencies(documents), ["word"], "left")
        columns.append(
            inverse_document_frequency(F.col("df"), documents.count()).alias("idf")
        )
    return nodes.select(*columns)


def build_weighted_edges(nodes: DataFrame, key: str, mix: EdgeWeightMix) -> DataFrame:
    """Return every edge in both directions as (key, src, dst, w_<scheme>..., weight)."""

    def build_edge_columns(graphs: GraphBatch) -> list:
        sources = graphs.nodes.select([key, "word"]).take(graphs.source)
        return [*sources.columns, graphs.nodes["links"].flatten(), *mix.weigh(graphs)]

    scheme_ddl = "".join(f"w_{scheme} double, " for scheme in mix.shares())
    return map_graphs(
        nodes,
        key,
        build_edge_columns,
        f"src string, dst string, {scheme_ddl}weight double",
    )

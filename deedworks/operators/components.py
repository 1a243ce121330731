"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import to_aliased_columns, project
from deedworks.sources.scratch import checkpoint, checkpoint_with


def _normalise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated edges, directed from ``high`` to ``low`` without self-loops, and their count."""
    directed = project(
        edges.toDF("a", "b").filter("a <> b"), high="greatest(a, b)", low="least(a, b)"
    )
    directed, metrics = checkpoint_with(directed.distinct(), edges="count(*)")
    return directed, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, and flag those rows as ``moved``."""
    other_cols = [name for name in df.columns if name not in (column, "moved")]
    joined = df.join(
        mapping.selectExpr(f"node AS {column}", "component AS _into"), column, "left"
    )
    return project(
        joined,
        *other_cols,
        **{column: f"coalesce(_into, {column})"},
        moved="_into IS NOT NULL",
    )


def _merge_into_min_neighbours(edges: DataFrame) -> DataFrame:
    """Point each node at its smallest lower neighbour, then resolve it to its root by pointer jumping."""
    mapping = checkpoint(
        edges.groupBy(*to_aliased_columns(node="high")).agg(
            *to_aliased_columns(component="min(low)")
        )
    )
    while True:
        mapping, metrics = checkpoint_with(
            _relabel_nodes(mapping, "component", mapping), moved="count_if(moved)"
        )
        if not metrics["moved"]:
            return mapping.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected, two-column ``edges`` to the smallest node of its ``component``.

    Those root nodes themselves are omitted. Each phase merges nodes into lower neighbours and continues
    with the edges remaining between the merged groups. Two phases at least halve the node count, so even
    a long chain converges quickly, and a high-degree node's neighbours are never collected or self-joined.
    """
    edges, edge_count = _normalise_edges(edges)
    mappings = []
    while edge_count:
        mappings.append(_merge_into_min_neighbours(edges))
        edges, edge_count = _normalise_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "high", mappings[-1]), "low", mappings[-1]
            ).drop("moved")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        components = (
            _relabel_nodes(mappings.pop(), "component", components)
            .drop("moved")
            .unionByName(components)
        )
        if mappings:
            components = checkpoint(components)
    return components

"""Connected components (islands) of routers linked by established sessions with shared peers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, lit, struct, xxhash64

from peerscope.functions.states import ESTABLISHED
from peerscope.functions.text import UNKNOWN
from peerscope.operators.polls import latest_states
from peerscope.operators.staging import reshuffle_for_skew_join, stage, temporary_stages


def find_peering_islands(polls: DataFrame) -> DataFrame:
    """Return each polled router's island, labeled by its smallest router name, and the island's size."""
    established = latest_states(polls).filter(
        (col("state") == ESTABLISHED) & (col("neighbor") != UNKNOWN)
    )
    identity_mapping = polls.select(
        col("router").alias("node"), col("router").alias("into")
    ).distinct()
    with temporary_stages() as stage_result:
        mappings = _contract_graph(
            stage(established.select(col("router").alias("node"), "neighbor"))
        )
        # The last mapping is the smallest, so composing in reverse keeps the intermediate joins small.
        routers = stage_result(
            reduce(_compose_mappings, reversed([identity_mapping, *mappings]))
        )
    islands = routers.groupBy("into").agg(
        F.min("node").alias("island"), count("*").alias("island_size")
    )
    return routers.join(reshuffle_for_skew_join(islands), "into").select(
        col("node").alias("router"), "island", "island_size"
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node mappings, applying ``earlier`` and then ``later``."""
    next_mapping = later.select(col("node").alias("into"), col("into").alias("onward"))
    return earlier.join(next_mapping, "into", "left").select(
        "node", ifnull("onward", "into").alias("into")
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Merge nodes until none share a neighbor; return each iteration's ``(node, into)`` mapping.

    Each iteration maps every node to the highest-ranked node it shares a neighbor with. Ranks are
    hashes, so even a long chain needs only about log(n) iterations (randomised contraction: Boegeholz, Brand
    and Todor, ICDE 2020). Ranks change every second iteration, as two iterations with the same ranks collapse
    a star of any size. Routers that share a neighbor are never joined pairwise.
    """
    mappings: list[DataFrame] = []
    while True:
        ranked_node = struct(
            xxhash64("node", lit(len(mappings) // 2)).alias("rank"), "node"
        )
        leaders = edges.groupBy("neighbor").agg(
            F.max(ranked_node).alias("leader"), count("*").alias("nodes")
        )
        shared_edges = edges.join(
            reshuffle_for_skew_join(leaders.filter("nodes > 1")), "neighbor"
        )
        mapping = shared_edges.groupBy("node").agg(
            F.max("leader")["node"].alias("into")
        )
        mapped_edges = stage(
            shared_edges.join(reshuffle_for_skew_join(mapping), "node").select(
                "node", "neighbor", "into"
            )
        )
        if mapped_edges.isEmpty():
            return mappings
        mappings.append(mapped_edges.select("node", "into").distinct())
        edges = mapped_edges.select(col("into").alias("node"), "neighbor").distinct()

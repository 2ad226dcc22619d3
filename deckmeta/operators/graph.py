"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.functions.arrays import after
from deckmeta.operators.relational import lookup_join
from deckmeta.sources.scratch import materialize

# Row and byte limits on the edges a task buffers in memory. Labelling needs a few times as much memory.
EDGES_PER_CHUNK = 2_000_000
BYTES_PER_CHUNK = 24 << 20


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) a ``component``, identified by one of its nodes.

    Tasks label the components within each chunk of edges. Labels that share a node form a contracted graph,
    and the process repeats until no edges remain. Each iteration picks labels with a new hash seed, so the
    graph shrinks geometrically even for long chains, and a high-degree node's edges are spread across all tasks.
    """
    label_mappings = []
    while True:
        labels = _label_chunks(edges, chunk_size, seed=len(label_mappings))
        node_labels = materialize(
            labels.groupBy("node").agg(
                F.sort_array(F.collect_set("label")).alias("labels")
            )
        )
        first_label = F.col("labels")[0]
        other_labels = after(F.col("labels"), 0)
        label_mappings.append(
            node_labels.select("node", first_label.alias("component"))
        )
        contracted_edges = node_labels.select(
            "node", first_label.alias("a"), F.explode(other_labels).alias("b")
        )
        num_edges = contracted_edges.count()
        if not num_edges:
            break
        edges = contracted_edges.repartition(math.ceil(num_edges / chunk_size), "node")

    components = label_mappings.pop()
    while label_mappings:
        merged = lookup_join(
            label_mappings.pop(),
            components.toDF("component", "merged"),
            ["component"],
            "left",
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _label_chunks(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Label the nodes of each chunk of edges. Sorting first keeps chunk boundaries deterministic across task retries."""
    max_bytes = BYTES_PER_CHUNK

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if (
                sum(map(len, chunk)) >= chunk_size
                or sum(buffered.nbytes for buffered in chunk) >= max_bytes
            ):
                yield _label_by_min_hash_node(chunk)
                chunk = []
        if chunk:
            yield _label_by_min_hash_node(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ),
    )
    return hashed.sortWithinPartitions("hash_a", "hash_b").mapInArrow(
        label_partition, f"node {node_type}, label {node_type}"
    )


def _label_by_min_hash_node(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in chunk]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate(
        [batch[f"hash_{endpoint}"] for endpoint in "ab" for batch in chunk]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
    return pa.record_batch(
        {"node": nodes, "label": nodes.take(_find_component_roots(a, b, len(nodes)))}
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorized union-find: link each edge's larger endpoint to the smaller, then apply path compression."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root

"""DataFrame builders and reference implementations shared by the corpus operator tests."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import pyarrow as pa
from tokenizers import Tokenizer


def make_documents_df(spark, rows, partitions=3, **extra_columns):
    """Build a DataFrame of (doc_id, text) rows, with a constant column per extra keyword."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return _make_df(spark, columns, partitions, extra_columns)


def make_embeddings_df(spark, rows, partitions=3, **extra_columns):
    """Build a DataFrame of (vec_id, embedding) rows, with a constant column per extra keyword."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    return _make_df(spark, columns, partitions, extra_columns)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using depth-first search."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    roots = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def reference_token_ids(tokenizer_file, texts):
    """Encode each text directly with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    inputs = [text or "" for text in texts.values()]
    encoded = tokenizer.encode_batch(inputs, add_special_tokens=False)
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encoded)}


def assert_packed(chunks, token_ids, capacity):
    """Assert each token is packed exactly once, with no gaps or overflow; return sorted sequence lengths."""
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == packed_counts[chunk.doc_id] and chunk.length > 0
        chunk_tokens = token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *chunk_tokens)
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sorted(sequence_lengths.values())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _make_df(spark, columns, partitions, extra_columns):
    table = pa.table(columns)
    for name, value in extra_columns.items():
        table = table.append_column(
            name, pa.array([value] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table).repartition(partitions)

"""Print DataFrames to the driver's standard output."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from curbflow.operators.messages import encode_json_payload
from curbflow.sources.files import list_child_names
from curbflow.sources.workspace import scratch_folder

_BLOCK_SCHEMA = "block binary"
_BATCHES_PER_BLOCK = 5
_BLOCKS_PER_FETCH = 32


def print_records(df: DataFrame) -> None:
    """Print every row as one line of JSON, in partition order.

    Executors serialize the rows and compress them in blocks. Regardless of partition size, the
    driver holds only a few compressed blocks and one decoded block in memory.
    """
    spark = df.sparkSession
    lines_df = df.select(encode_json_payload(dict(df.dtypes)).alias("line"))
    with scratch_folder(spark) as temp_dir:
        blocks_df = _pack(lines_df, len(df.columns))
        blocks_df.write.option("maxRecordsPerFile", _BLOCKS_PER_FETCH).parquet(temp_dir)
        for file_name in sorted(
            name
            for name in list_child_names(spark, temp_dir)
            if name.startswith("part-")
        ):
            for (block,) in (
                spark.read.schema(_BLOCK_SCHEMA)
                .parquet(f"{temp_dir}/{file_name}")
                .collect()
            ):
                print(_decode_block(block), flush=True)


def _pack(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Encode lines as Parquet blocks, split on commas into columns for much better compression."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while line_arrays := [
            batch.column(0) for batch in islice(batches, _BATCHES_PER_BLOCK)
        ]:
            split_lines = pc.split_pattern(
                pa.chunked_array(line_arrays), ",", max_splits=num_fields - 1
            )
            columns = {
                str(i): pc.list_element(split_lines, i) for i in range(num_fields)
            }
            # Offsets and timestamps rarely repeat, but consecutive values share a prefix.
            high_cardinality_cols = [
                name
                for name, values in columns.items()
                if len(values.unique()) > len(values) / 10
            ]
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.table(columns),
                buffer,
                compression="zstd",
                compression_level=9,
                use_dictionary=[
                    name for name in columns if name not in high_cardinality_cols
                ],
                column_encoding=dict.fromkeys(
                    high_cardinality_cols, "DELTA_BYTE_ARRAY"
                ),
            )
            yield pa.record_batch({"block": [buffer.getvalue().to_pybytes()]})

    return lines_df.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _decode_block(block: bytes) -> str:
    columns = pq.ParquetFile(pa.BufferReader(block)).read().columns
    return "\n".join(pc.binary_join_element_wise(*columns, ",").to_pylist())

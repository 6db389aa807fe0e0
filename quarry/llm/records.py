"""Token ids as length-delimited binary records, with an offset index beside them.

A record file is a run of frames:

    length of the payload       8 bytes, little-endian
    masked CRC-32 of the length 4 bytes
    payload                     ids as little-endian unsigned integers
    masked CRC-32 of payload    4 bytes

An id takes two bytes where the vocabulary fits in them, else four. The index, a Parquet file beside
each record file, has one row per record in the same order: the document's id, the frame's offset and
its number of ids. Any record can thus be read alone, in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from quarry.llm.graph import durable
from quarry.llm.tokens import read_file, slices, vocabulary, vocabulary_size
from quarry.session import work_dir
from quarry.sources.tables import read_table

END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
MASK = 0xA282EAD8
HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
INDEX_SUFFIX = ".index.parquet"
PLACES_AT_ONCE = 256


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, so that checksums of data that itself holds
    checksums stay meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + TAIL.pack(masked_crc(length)) + payload + TAIL.pack(masked_crc(payload))


def read_frame(stream: pa.NativeFile) -> bytes | None:
    """The next payload of a record file, or None at its end. A damaged or cut frame raises ValueError."""
    head = stream.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    length = HEAD.unpack(head)[0]
    body = stream.read(length + TAIL.size)
    if len(body) != length + TAIL.size or masked_crc(body[:length]) != TAIL.unpack(body[length:])[0]:
        raise ValueError("damaged record")
    return body[:length]


def write_records(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes the ids of every whole text plus the end id, in ascending order of ``id_col`` (null ids
    first, equal ids by text), as record files with indexes into ``folder``.

    Returns the manifest, one row per file: ``part`` (the files' order), ``path``, ``records``, ``tokens`` and
    ``id_bytes``. A task that runs again writes a file of another name, and only files in the manifest
    count, so lost executors do no harm. An empty table gives an empty manifest."""
    content = read_file(tokenizer_file)
    width = 2 if vocabulary_size(content) <= 1 << 16 else 4
    content = docs.sparkSession.sparkContext.broadcast(content)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = vocabulary(content.value), TaskContext.get().partitionId()
        system, inner = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        stream = index = None
        offset = records = tokens = 0
        for batch in slices(batches, 1):
            if stream is None:
                system.create_dir(inner)
                stream = system.open_output_stream(f"{inner}/{name}")
                schema = pa.schema([("id", batch.schema.field(0).type), ("offset", "int64"), ("n_tokens", "int64")])
                index = pq.ParquetWriter(f"{inner}/{name}{INDEX_SUFFIX}", schema, filesystem=system)
            ids, edges = table.ids(batch.column(1))
            offsets, counts = [], np.diff(edges) + 1
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                framed = frame(np.append(ids[a:b], END_ID).astype(f"<u{width}").tobytes())
                stream.write(framed)
                offsets.append(offset)
                offset += len(framed)
            index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(offsets, "int64"), pa.array(counts, "int64")], schema=schema))
            records += batch.num_rows
            tokens += int(counts.sum())
        if stream is not None:
            stream.close()
            index.close()
            row = {"part": part, "path": f"{folder}/{name}", "records": records, "tokens": tokens, "id_bytes": width}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    ordered = ordered.repartitionByRange(id_col).sortWithinPartitions(id_col, "_text")  # texts stay out of the ranges' sample
    return durable(ordered.mapInArrow(write, "part bigint, path string, records bigint, tokens bigint, id_bytes bigint"))


def read_records(manifest: DataFrame, id_col: str, id_type: str) -> DataFrame:
    """Every record of the manifest's files, checked against its checksums: the document's id, ``start``
    (the ids of all records before it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers.
    The driver holds one row per file."""
    files, start = [], 0
    for row in sorted(manifest.collect()):
        files.append((row["path"], start, row["id_bytes"]))
        start += row["tokens"]
    spark = manifest.sparkSession
    listed = spark.createDataFrame(files, "path string, start bigint, id_bytes bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, width in (r.values() for b in batches for r in b.to_pylist()):
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_stream(inner) as stream:
                for index in pq.ParquetFile(f"{inner}{INDEX_SUFFIX}", filesystem=system).iter_batches(1024):
                    payloads = [np.frombuffer(read_frame(stream), f"<u{width}").astype("<u4") for _ in range(index.num_rows)]
                    sizes = np.array([len(p) for p in payloads])
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    ids = pa.array([p.tobytes() for p in payloads], "binary")
                    yield pa.RecordBatch.from_arrays([index.column(0), pa.array(starts, "int64"), pa.array(sizes, "int64"), ids], [id_col, "start", "n_tokens", "ids"])

    schema = f"`{id_col}` {id_type}, start bigint, n_tokens bigint, ids binary"
    return listed.repartition(max(1, len(files)), "path").mapInArrow(read, schema)


def record_places(manifest: DataFrame, id_col: str, id_type: str) -> DataFrame:
    """Where each record of the manifest's files lies: the document's id, ``path``, ``offset``, ``n_tokens`` and ``id_bytes``. Only the
    indexes are read. An empty manifest has no places."""
    indexes = [f"{row['path']}{INDEX_SUFFIX}" for row in manifest.select("path").collect()]
    if not indexes:
        return manifest.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, path string, offset bigint, n_tokens bigint, id_bytes bigint")
    index = manifest.sparkSession.read.parquet(*indexes).withColumn("_name", F.col("_metadata.file_name"))
    files = manifest.select("path", "id_bytes", F.concat(F.substring_index("path", "/", -1), F.lit(INDEX_SUFFIX)).alias("_name"))
    return index.join(files, "_name").select(F.col("id").alias(id_col), "path", "offset", "n_tokens", "id_bytes")


def read_places(places: DataFrame) -> DataFrame:
    """The records at ``places``, a choice of the rows of ``record_places`` in any order, which is kept: all columns, and ``ids`` as
    little-endian unsigned 32-bit integers. Nothing else in the files is read, so a few documents can be looked up, or all be
    read in a new random order for each pass of a training run. A damaged record raises ValueError."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, PLACES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PLACES_AT_ONCE)):
            where = list(zip(*(batch.column(name).to_pylist() for name in ("path", "offset", "id_bytes"))))
            ids: list[bytes] = [b""] * len(where)
            in_file_order = sorted(range(len(where)), key=where.__getitem__)
            for path, rows in groupby(in_file_order, key=lambda i: where[i][0]):
                system, inner = fs.FileSystem.from_uri(path)
                with system.open_input_file(inner) as stream:
                    for i in rows:
                        stream.seek(where[i][1])
                        ids[i] = np.frombuffer(read_frame(stream) or b"", f"<u{where[i][2]}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, "binary")], [*batch.schema.names, "ids"])

    return places.mapInArrow(read, StructType([*places.schema.fields, StructField("ids", BinaryType())]))


def document_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the ids of the whole ``documents`` table into a new folder under ``spark.checkpoint.dir`` with
    the byte-level vocabulary in ``$TOKENIZER_DIR``, and sums up what is read back from the files."""
    docs = read_table(spark, base_dir, "documents")
    folder = f"{work_dir(spark)}/quarry/token-records/{uuid.uuid4().hex}"
    manifest = write_records(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    records = read_records(manifest, "doc_id", docs.schema["doc_id"].dataType.simpleString())
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

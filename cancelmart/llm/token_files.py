"""Writes a corpus as one stream of token ids in `doc_id` order, and reads it back.

    <folder>/data/<task>-<number>-<attempt>.planes   token ids, see plane_file.py
    <folder>/manifest/                               Parquet: file, start, n_tokens, n_documents

Tasks write files directly, with names unique to each attempt. The manifest lists only files from
committed attempts, and readers use only the manifest, so orphaned files from a lost executor are
never read. The folder must be accessible through `pyarrow.fs` from every executor: a shared mount,
HDFS or an object store.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cancelmart.llm.batches import split_at_offsets, flat_bytes, iter_text_slices
from cancelmart.llm.codec import ID_TYPE, Codec, get_codec, broadcast_tokenizer
from cancelmart.llm.frames import text_or_empty
from cancelmart.llm.plane_file import Layout, PlaneReader, PlaneWriter
from cancelmart.operators.skew import get_shuffle_partitions
from cancelmart.storage import files

FILE_TOKENS = 1 << 28

_FILE_DOCUMENTS = 1 << 20
_READ_TOKENS = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer: str | None = None,
    layout: Layout = Layout(),
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each full text, append `eos_id`, and write the ids by ascending integer `doc_id`.

    A null or empty text produces only the EOS token. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicates are preserved. Other columns are ignored. Empty input
    produces an empty manifest. Files roll over at a document boundary soon after `file_tokens`
    tokens. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    data_uri = _get_data_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_path = FileSystem.from_uri(data_uri)
        chunks = _iter_encoded_parts(batches, get_codec(tokenizer_bc), eos_id)
        for file_index, first_chunk in enumerate(chunks):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid4().hex}.planes"
            fs.create_dir(data_path)
            with fs.open_output_stream(f"{data_path}/{name}") as sink:
                writer = PlaneWriter(sink, layout)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if (
                        writer.n_tokens >= file_tokens
                        or writer.n_documents >= _FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": name,
                        "n_tokens": writer.n_tokens,
                        "n_documents": writer.n_documents,
                    }
                ]
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    manifest = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_files, "file string, n_tokens bigint, n_documents bigint")
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens` and packed `ids`."""
    data_uri = _get_data_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_path = FileSystem.from_uri(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{data_path}/{entry['file']}") as source:
                yield from _iter_document_batches(PlaneReader(source), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _get_data_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the data folder through Spark and return a PyArrow-compatible URI."""
    fs, path = files.resolve_path(spark, f"{folder}/data")
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _iter_encoded_parts(
    batches: Iterator[pa.RecordBatch], codec: Codec, eos_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield chunks of (document ids, token counts, token ids) for `PlaneWriter.add`."""
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices([batch["text"]]):
            data, byte_offsets = flat_bytes(codec.encode(texts))
            token_offsets = byte_offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), token_offsets[1:], eos_id)
            yield doc_ids[: len(texts)], np.diff(token_offsets) + 1, ids
            doc_ids = doc_ids[len(texts) :]


def _iter_document_batches(
    reader: PlaneReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(reader.bounds[1:] // _READ_TOKENS, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
        bounds = reader.bounds[start : end + 1]
        ids = split_at_offsets(
            reader.read(bounds[0], bounds[-1]), (bounds - bounds[0]) * ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids.cast(pa.binary()),
            }
        )

"""Read and write token ids as Arrow IPC files that a trainer can memory-map for random access.

The documents' token ids are concatenated in ascending ``doc_id`` order and packed into fixed-length sequences. Each
row of a file is one sequence:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit for a large vocabulary;
* ``mask``: a fixed-size list of booleans, false for the padding at the end of each file;
* ``doc_ids``, ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets within it.

Each task streams one ``doc_id`` range into one file. The ``manifest`` table in the same folder is written last and
lists the files in order. A folder without a manifest is incomplete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from supplyweave.llm.arrays import binary_column, split_text_batches
from supplyweave.llm.blocks import parts_needed
from supplyweave.llm.corpus import materialize, select_texts
from supplyweave.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary
from supplyweave.sources.files import FileSystemClient

_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one token file per roughly ``file_bytes`` of text to a new folder accessible to both Hadoop and PyArrow.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens``, ``n_sequences`` and ``first_token``. Null or empty
    text is encoded as just the end token, long texts span multiple sequences, and empty input gives an empty manifest.
    For ``doc_id`` edge cases, see ``corpus.deduplicate_documents``.
    """
    spark = docs.sparkSession
    if FileSystemClient(spark).exists(folder):
        raise FileExistsError(f"{folder} exists already.")
    uri = FileSystemClient(spark).uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.arrow"
        file_system, path = fs.FileSystem.from_uri(uri)
        file_system.create_dir(path)
        # Task attempts are idempotent: each writes the same bytes, so it does not matter which one commits its file.
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        encoder = Encoder(vocabulary)
        with file_system.open_output_stream(temp_path) as sink:
            writer = _SequenceWriter(sink, sequence_length, vocabulary.narrowest_type)
            for batch in chain([first_batch], text_batches):
                writer.add(batch["doc_id"].to_numpy(), *encoder.encode(batch["text"]))
            writer.finish()
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )

    texts = select_texts(docs)
    n_files = max(
        parts_needed(texts, file_bytes), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    materialize(
        sorted_texts.mapInArrow(
            write_partition, "file STRING, n_documents BIGINT, n_tokens BIGINT"
        )
    ).selectExpr(
        "*",
        f"(n_tokens + {sequence_length - 1}) DIV {sequence_length} AS n_sequences",
        "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS first_token",
    ).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    uri = FileSystemClient(spark).uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from TokenFile(f"{uri}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._batch_rows = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._batch_rows
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask as read-only views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch = self._reader.get_batch(number // self._batch_rows)
        row_index = number % self._batch_rows
        return (
            batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True),
            batch["mask"][row_index].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents, reassembled from its packed sequences."""
        pending_ids = np.empty(0, TOKEN_ID_DTYPE)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = np.concatenate([pending_ids, batch["input_ids"].flatten().to_numpy()])
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            doc_ends = batch["doc_ends"].flatten().to_numpy()
            offsets = np.concatenate(
                [
                    [0],
                    len(pending_ids)
                    + row_indices * batch["input_ids"].type.list_size
                    + doc_ends,
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": binary_column(ids, offsets),
                }
            )
            pending_ids = ids[offsets[-1] :]
            first_token = first_token + offsets[-1]


class _SequenceWriter:
    """Packs a stream of documents into record batches with a fixed sequence count, buffering less than one batch."""

    def __init__(self, sink: pa.NativeFile, length: int, id_dtype: np.dtype):
        self.n_documents = self.n_tokens = 0
        self._length = length
        self._batch_tokens = max(_TOKENS_PER_BATCH // length, 1) * length
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = np.empty(0, np.int64)
        self._doc_ends = np.empty(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents and write any full batches."""
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._doc_ids = np.concatenate([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate([self._doc_ends, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def finish(self) -> None:
        """Pad and flush the remaining tokens, then write the footer that enables random access to the batches."""
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, n_tokens: int) -> None:
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        doc_offsets = np.searchsorted(
            self._doc_ends, np.arange(0, len(ids) + 1, self._length), side="right"
        )
        n_completed_docs = doc_offsets[-1]
        doc_ends = (self._doc_ends[:n_completed_docs] - 1) % self._length + 1
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_tokens), self._length
            ),
            pa.ListArray.from_arrays(
                doc_offsets, pa.array(self._doc_ids[:n_completed_docs])
            ),
            pa.ListArray.from_arrays(doc_offsets, pa.array(doc_ends, pa.int32())),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = (
            self._ids[n_tokens:],
            self._doc_ids[n_completed_docs:],
        )
        self._doc_ends = self._doc_ends[n_completed_docs:] - n_tokens

"""A corpus as flat files of token ids.

Each task writes the documents of one range of ids as three files that share a
name: ``.ids`` holds all token ids in a row as unsigned integers, ``.offsets``
holds 64-bit positions of the documents in it (one more than there are
documents), ``.docs`` holds their 64-bit document ids.  The manifest has one
row for each committed set of files with its base, the number of tokens in all
files before it.  Files that a lost or repeated task attempt left behind are in
no manifest and are never read.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from fleetscope.llm.tables import staged
from fleetscope.llm.token_ids import word_tokenizer
from fleetscope.session import new_work_dir

MANIFEST = "part int, path string, width int, docs long, tokens long"
#: Stands for a null document id in ``.docs`` files.
NO_ID = np.iinfo("int64").min
#: Most tokens that a reader holds at once, unless one document has more.
READ_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str = None) -> DataFrame:
    """Writes the ids of every text of ``docs`` (doc_id, text), each document
    closed by ``end_id``, in ascending order of doc_id.  Returns the manifest
    with bases.

    A null text counts as empty and has the end id only; a null doc_id comes
    first; rows that share a doc_id stay side by side.  An empty table gives an
    empty manifest.  ``folder`` must be shared by all executors; it defaults to
    a new one below the checkpoint folder.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-files")

    def write(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        width = np.dtype(tokenizer.dtype).itemsize
        files, lengths, ids = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                part = TaskContext.get().partitionId()
                path = f"{root}/{part:06d}-{uuid.uuid4().hex}"
                files = store.open_output_stream(f"{path}.ids")
            for run, starts in tokenizer.encode(batch.column("text"), end_id):
                files.write(run.tobytes())
                lengths.append(np.diff(starts))
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        if files is not None:
            files.close()
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
            for suffix, values in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
                with store.open_output_stream(f"{path}.{suffix}") as out:
                    out.write(values.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([path]), pa.array([width], pa.int32()),
                 pa.array([len(offsets) - 1]), pa.array([int(offsets[-1])])],
                names=["part", "path", "width", "docs", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first())
    manifest = staged(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    # one row for each file: small enough for one task at any size of corpus
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long"))).withColumn(
        "store", F.lit(folder))


def _mapped(store, path: str) -> pa.Buffer:
    """A file's bytes: memory-mapped on a mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return source.read_buffer()
    with store.open_input_file(path) as source:
        return source.read_buffer()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of a manifest: doc_id, start (ids of all documents before
    it), width (bytes for each id) and ids (binary)."""

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(file["store"])
                ids = _mapped(store, f"{file['path']}.ids")
                offsets = np.frombuffer(_mapped(store, f"{file['path']}.offsets"), "<i8")
                docs = np.frombuffer(_mapped(store, f"{file['path']}.docs"), "<i8")
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_TOKENS, "right")) - 1)
                    cuts = ((offsets[first:last + 1] - offsets[first]) * file["width"]).astype("int32")
                    data = ids.slice(int(offsets[first]) * file["width"], int(cuts[-1]))
                    n = last - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[first:last], mask=docs[first:last] == NO_ID),
                         pa.array(offsets[first:last] + file["base"]),
                         pa.array(np.full(n, file["width"], "int32")),
                         pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), data])],
                        names=["doc_id", "start", "width", "ids"])
                    first = last

    files = max(1, manifest.count())
    return manifest.repartition(min(files, 10_000)).mapInArrow(
        read, "doc_id long, start long, width int, ids binary")

"""Token ids, token files and packing against the tokenizer library itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import queries, token_ids
from fleetscope.llm.curve_packing import hilbert_key, pack, sequence_starts
from fleetscope.llm.token_files import read_token_files, write_token_files
from fleetscope.llm.token_ids import default_tokenizer, word_tokenizer
from tests.llm.conftest import ODD_TEXTS


def plain_ids(text, end):
    ids = word_tokenizer(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_word_memo_equals_whole_texts(data_dir, spark, monkeypatch):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()] + ODD_TEXTS
    tokenizer = word_tokenizer(default_tokenizer())
    monkeypatch.setattr(token_ids, "CHUNK", 20_000)
    runs = [run[a:b].tolist() for run, starts in tokenizer.encode(pa.array(texts), 7) for a, b in zip(starts, starts[1:])]
    assert runs == [plain_ids(text, 7).tolist() for text in texts]


def test_token_files_round_trip(odd_docs, tmp_path):
    folder = str(tmp_path / "tokens")
    manifest = write_token_files(odd_docs, default_tokenizer(), end_id=2, folder=folder)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -5, 0, 1, 2, 3, 3, *range(4, len(ODD_TEXTS))]
    at, texts = 0, dict(enumerate(ODD_TEXTS)) | {None: "no id here", -5: None}
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), f"<u{r.width}")
        assert r.start == at and ids.tolist() == plain_ids(texts[r.doc_id], 2).tolist()
        at += len(ids)
    assert sum(os.path.getsize(r.path + ".ids") for r in manifest.collect()) == at * rows[0].width


def test_token_files_of_no_documents(no_docs):
    assert read_token_files(write_token_files(no_docs, default_tokenizer(), end_id=2)).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_rest_is_cut_at_powers_of_two():
    assert sequence_starts(2048 + 11, 2048) == [2048, 2056, 2058]
    assert sequence_starts(4096, 2048) == []


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_restore_every_document(odd_docs, length):
    pieces = pack(odd_docs, default_tokenizer(), end_id=1, length=length).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), f"<u{p.width}").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id, p.doc_tokens].append((p.start, ids))
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at == length or at & (at - 1) == 0
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id here", -5: None}
    for (doc_id, n), parts in docs.items():
        ids = [x for _, part in sorted(parts) for x in part]
        want = plain_ids(texts[doc_id], 1).tolist()
        assert n == len(want) and (ids == want or doc_id == 3 and len(ids) == 2 * len(want))
    assert len(docs) == len(texts)


def test_packing_no_documents(no_docs):
    assert pack(no_docs, default_tokenizer()).count() == 0


def test_packing_job_digests(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    pieces = queries.packed_pieces(spark, tables).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    for p in pieces:
        ids = plain_ids(texts[p.doc_id], 1)
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())


def test_token_file_job_digests(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    at, docs = 0, spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    for doc, row in zip(docs, queries.tokenized_documents(spark, tables).orderBy(F.col("start")).collect(), strict=True):
        ids = plain_ids(doc.text, 2)
        assert tuple(row) == (doc.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)

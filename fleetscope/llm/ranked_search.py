"""Ranked lexical search that adds up short posting lists and skips along long ones.

Documents are searched in shards that fit a task.  For each query the short
lists of a shard are read term by term into summed accumulators.  These then
serve as one more list, whose bound is its largest sum, next to the long lists.
All of them are read document by document: once k documents are found, lists
whose bounds together can't reach the kth score no longer propose documents and
are only looked up, and only for documents that can still reach it.

Statistics cover all documents.  Queries are answered in blocks of bounded size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetscope.llm.tables import staged

#: Distinct terms of the queries that are answered together; a single larger query is a block of its own.
BLOCK_TERMS = 200_000
#: Documents and postings that a task searches at once; a shard ends with the batch that fills it.
SHARD, SHARD_POSTINGS = 1 << 16, 1 << 22
#: Lists that hold at most this share of a shard's documents are short.
SHORT = 1 / 64
#: Documents that are read in one step along the long lists.
STEP = 1 << 13
#: Bytes that end a term, ASCII except for letters and digits, and capitals to small letters.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


def query_blocks(queries: DataFrame) -> Iterator[dict]:
    """Terms of each query id, in blocks.  Rows of one id are one query; rows
    without text have no terms."""
    block, seen, last = {}, set(), None
    for row in queries.select("item_id", "text").where("text is not null").orderBy("item_id").toLocalIterator():
        if len(seen) >= BLOCK_TERMS and row.item_id != last:
            yield block
            block, seen = {}, set()
        last, own = row.item_id, set(terms(row.text))
        block[last] = block.get(last, set()) | own
        seen |= own
    if seen:
        yield block


def postings(docs: DataFrame, numbers: dict) -> DataFrame:
    """doc_id, size (terms with repeats), and the terms among ``numbers`` that
    each document holds with their occurrences; documents without any term are
    left out."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sizes, found, times, ends = [], [], [], [0]
                for text in part.column("text").to_pylist():
                    words = terms(text)
                    held = Counter(map(numbers.get, words))
                    held.pop(None, None)
                    sizes.append(len(words))
                    found.extend(held)
                    times.extend(held.values())
                    ends.append(len(found))
                ends = pa.array(ends, pa.int32())
                whole = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc_id", "size", "terms", "times"])
                yield whole.filter(pa.array(np.array(sizes) > 0))

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        read, f"doc_id {kind}, size long, terms array<int>, times array<long>")


def document_counts(found: DataFrame, n: int) -> np.ndarray:
    """How many documents hold each of ``n`` terms."""
    def count(batches):
        total = np.zeros(n, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype("int32")), pa.array(total[held])], names=["term", "n"])

    counts = found.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n, np.int64)
    out[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return out


class Shard:
    """Posting lists of some documents: for each term its documents, by rising
    number, and what they score there."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, score: np.ndarray, docs: int, n_terms: int):
        order = np.argsort(term, kind="stable")
        self.doc, self.score, self.docs = doc[order], score[order], docs
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def list(self, term: int) -> tuple:
        at = slice(self.starts[term], self.starts[term + 1])
        return self.doc[at], self.score[at]

    def search(self, query: np.ndarray, k: int, least: int) -> tuple:
        """Documents and scores that may be among the ``k`` best, given that
        ``k`` documents with ``least`` or more are known; all of the best are
        in it."""
        sizes = self.starts[query + 1] - self.starts[query]
        short = (sizes > 0) & (sizes <= self.docs * SHORT)
        lists = [self.list(t) for t in query[sizes > self.docs * SHORT]]
        if short.any():
            docs, scores = (np.concatenate(x) for x in zip(*map(self.list, query[short])))
            held, where = np.unique(docs, return_inverse=True)
            sums = np.zeros(len(held), np.int64)
            np.add.at(sums, where, scores)
            lists.append((held, sums))
        if not lists:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        lists.sort(key=lambda x: x[1].max())
        reach = np.cumsum([x[1].max() for x in lists])  # what a list and all with lower bounds can add
        best_doc, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, self.docs, STEP):
            first = int(np.searchsorted(reach, least))  # lists before it can't reach the kth score
            if first == len(lists):
                break
            total = np.zeros(min(STEP, self.docs - start), np.int64)
            for docs, scores in lists[first:]:
                at = slice(*np.searchsorted(docs, (start, start + STEP)))
                total[docs[at] - start] += scores[at]
            near = np.flatnonzero(total)
            total = total[near]
            for rest in range(first - 1, -1, -1):
                able = total + reach[rest] >= least
                near, total = near[able], total[able]
                docs, scores = lists[rest]
                at = np.minimum(np.searchsorted(docs, near + start), len(docs) - 1)
                total = total + np.where(docs[at] == near + start, scores[at], 0)
            able = total >= max(least, 1)
            best_doc, best = np.concatenate([best_doc, near[able] + start]), np.concatenate([best, total[able]])
            if len(best) >= k:
                least = max(least, int(np.partition(best, -k)[-k]))
                best_doc, best = best_doc[best >= least], best[best >= least]
        return best_doc, best


def _search(found: DataFrame, queries: list, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each of ``queries``, arrays of
    term numbers: query, doc_id, score."""
    kind = found.schema["doc_id"].dataType.simpleString()

    def search(batches):
        best = [None] * len(queries)

        def add(held):
            table = pa.Table.from_batches(held)
            ids = table["doc_id"].to_pandas(types_mapper=pd.ArrowDtype)
            listed = table["terms"].combine_chunks()
            term, times = listed.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
            lengths = listed.value_lengths().to_numpy()
            middle = 50 + 50 * table["size"].to_numpy() * n_docs // n_terms
            score = weights[term] * (10 ** 9 * times // (1000 * times + 20 * np.repeat(middle, lengths)))
            shard = Shard(term, np.repeat(np.arange(len(ids)), lengths), score, len(ids), len(weights))
            for q, query in enumerate(queries):
                least = int(best[q]["score"].iloc[-1]) if best[q] is not None and len(best[q]) == k else 0
                docs, scores = shard.search(query, k, least)
                if len(docs):
                    new = pd.DataFrame({"query": np.int32(q), "doc_id": ids.iloc[docs].array, "score": scores})
                    both = new if best[q] is None else pd.concat([best[q], new])
                    best[q] = (both.sort_values("doc_id", na_position="last")
                               .sort_values("score", ascending=False, kind="stable").head(k))

        held, size, count = [], 0, 0
        for batch in batches:
            held.append(batch)
            size, count = size + batch.num_rows, count + len(batch.column("terms").flatten())
            if size >= SHARD or count >= SHARD_POSTINGS:
                add(held)
                held, size, count = [], 0, 0
        if size:
            add(held)
        rows = [b for b in best if b is not None]
        if rows:
            yield from pa.Table.from_pandas(pd.concat(rows), preserve_index=False).to_batches()

    return found.mapInArrow(search, f"query int, doc_id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each query
    (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count, so a query has fewer rows if fewer documents
    share a term with it, and none if it is null or has no term.  Equal scores
    go to the smaller doc_id.  Each row of ``docs`` is a document, also if it
    repeats another or has no id; rows of ``queries`` with the same id are one
    query.  Empty tables give no rows.
    """
    spark, kind = docs.sparkSession, queries.schema["item_id"].dataType
    found = None
    for block in query_blocks(queries):
        numbers = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        held = staged(postings(docs, numbers), "postings")
        n_docs, n_terms = held.agg(F.count("*"), F.sum("size")).first()
        if not n_docs:
            break
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * document_counts(held, len(numbers)) + 1.0))).astype(np.int64)
        asked = [np.array(sorted(numbers[t] for t in own), np.int64) for own in block.values()]
        names = spark.createDataFrame(list(enumerate(block)), f"query int, item_id {kind.simpleString()}")
        best = _search(held, asked, weights, n_docs, n_terms, k)
        # tasks are ranked in groups first, so no task gets the finds of all
        groups = 1 + int((n_docs / SHARD) ** 0.5)
        for by in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(groups))], ["query"]):
            order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = staged(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked")
        found = best if found is None else found.unionByName(best)
    if found is None:
        doc_kind = docs.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id {doc_kind}, score long")
    return found

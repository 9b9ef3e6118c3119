"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on normalizing and splitting, and word
frequencies are steep.  White space always ends a token of the vocabularies
used here, so a text's ids are those of its words in a row.  Words are told
apart by Arrow, and a bounded memo answers for those seen before.
"""

import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Words remembered by one Python worker; the memo starts anew beyond it.
MEMO_WORDS = 400_000
#: Bytes of text encoded at once.
CHUNK = 4 << 20
#: Stands between new words while they are encoded together.  It is one token,
#: and no text without it has that token.
SEPARATOR = "\x01"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts with a word-end BPE tokenizer file that drops white space
    and lower-cases.  Ids have ``dtype``, the narrowest unsigned type that
    holds the vocabulary."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = id_dtype(self.tokenizer.get_vocab_size(with_added_tokens=True))
        separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else None
        self.memo: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: set) -> None:
        """Adds the ids of new words.  A word that ends in full stops or commas
        after a plain letter or digit has the ids of both parts in a row.  Words
        of plain letters need no normalizing and go straight to the model; the
        others are encoded as one text."""
        memo, ended, fresh = self.memo, [], set()
        merge, kind = self.tokenizer.model.tokenize, np.dtype(self.dtype).char
        for word in words:
            stem = word.rstrip(b".,")
            if stem != word and stem[-1:].isalnum():
                tail = word[len(stem):]
                ended.append((word, stem, tail))
                if tail not in memo:
                    fresh.add(tail)
                if stem in memo:
                    continue
                word = stem
            if word.isalpha():
                memo[word] = array(kind, [t.id for t in merge(word.decode())]).tobytes()
            else:
                fresh.add(word)
        fresh = [w.decode() for w in fresh]
        if self.separator is None or any(SEPARATOR in w for w in fresh):
            memo.update((w.encode(), self._whole(w)) for w in fresh)
            fresh = []
        if fresh:
            ids = np.array(self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(fresh)],
                                                            add_special_tokens=False)[0].ids, self.dtype)
            width, data, at = ids.itemsize, ids.tobytes(), 0
            ends = [*(np.flatnonzero(ids == self.separator) * width).tolist(), len(data)]
            for word, end in zip(fresh, ends, strict=True):
                memo[word.encode()] = data[at:end]
                at = end + width
        for word, stem, tail in ended:
            memo[word] = memo[stem] + memo[tail]

    def encode(self, texts: pa.Array, end_id: int):
        """Yields runs of texts: their ids in a row, each text closed by
        ``end_id``, and where each text starts in them, the total last.  A null
        text counts as empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK, "right")))
            yield self._encode(texts.slice(start, end - start), end_id)
            start = end

    def _encode(self, texts: pa.Array, end_id: int) -> tuple:
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        lowered = pc.ascii_lower(texts)
        # a text with "<|" may hold a control token, whose letters keep their case;
        # it is encoded whole and stands in as one word, which no lower-case word equals
        controls = {f"T{k}".encode(): self._whole(texts[k].as_py())
                    for k in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)).tolist()}
        if controls:
            line = lowered.to_pylist()
            for name in controls:
                line[int(name[1:])] = name.decode()
            lowered = pa.array(line, texts.type)
        split = pc.ascii_split_whitespace(lowered)
        coded = split.flatten().dictionary_encode()
        # one joined value splits faster than Arrow hands out single ones
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")
        words = joined[0].as_buffer().to_pybytes().split(b" ")
        found = list(map((self.memo | controls if controls else self.memo).get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = [self.memo[w] if ids is None else ids for w, ids in zip(words, found)]
        known = np.frombuffer(b"".join(found), self.dtype)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // known.itemsize
        word = coded.indices.to_numpy()
        counts = lengths[word]
        ends = np.cumsum(counts)
        first = (np.cumsum(lengths) - lengths)[word] - (ends - counts)
        ids = known[np.repeat(first, counts) + np.arange(ends[-1] if len(ends) else 0)]
        per_text = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        cuts = np.concatenate([[0], ends])[per_text]
        return np.insert(ids, cuts, end_id), np.concatenate([[0], cuts + np.arange(1, len(cuts) + 1)])


def id_dtype(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and memo for each Python worker."""
    return WordTokenizer(path)


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series, width: pd.Series) -> pd.Series:
    """CRC-32 of ids as little-endian unsigned 32-bit integers, from bytes that
    hold ``width`` bytes for each id."""
    import zlib

    return pd.Series([zlib.crc32(np.frombuffer(b, f"<u{w}").astype("<u4").tobytes())
                      for b, w in zip(ids, width)], dtype="int64")

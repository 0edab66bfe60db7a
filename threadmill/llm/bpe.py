"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Encoding: a recursive query turns the tokens of new words into rows of (word,
position, token, next token), joins these with the merge table and contracts the
leftmost pair of the lowest rank of every word, until no word has a pair left.  Decoding: an ordered aggregate puts the tokens' bytes together.
Bytes travel through DuckDB as characters 0 to 255.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.pieces import PieceEncoder, chunks
from threadmill.llm.tables import read_corpus

#: Cuts a text into words that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Memory and threads of a task's DuckDB, and words contracted by one query.
DUCKDB = {"threads": 1, "memory_limit": "200MB"}
WORDS_AT_ONCE = 20_000
#: Words whose ids a task remembers, beside as many older ones that are dropped unless they occur again.
REMEMBERED = 250_000

CONTRACT = """
WITH RECURSIVE state(word, tokens, done) AS (
  SELECT word, tokens, false FROM words
  UNION ALL
  SELECT s.word,
         CASE WHEN best IS NULL THEN s.tokens ELSE
           list_concat(list_append(s.tokens[:best % 4294967296 - 1], (best // 4294967296)::INT), s.tokens[best % 4294967296 + 2:])
         END,
         best IS NULL
  FROM (FROM state WHERE NOT done) s
  LEFT JOIN (
    SELECT word, min(merged::BIGINT * 4294967296 + pos) AS best
    FROM (
      SELECT word, unnest(tokens[:-2]) AS lhs, unnest(tokens[2:]) AS rhs, unnest(range(1, len(tokens))) AS pos
      FROM state WHERE NOT done
    )
    JOIN merges USING (lhs, rhs)
    GROUP BY word
  ) USING (word)
)
SELECT tokens FROM state WHERE done ORDER BY word
"""

# With one thread the aggregate takes the rows in the subquery's order.
DECODE = """
SELECT text, string_agg(piece, '') AS bytes
FROM (SELECT text, piece FROM ids JOIN vocabulary USING (token) ORDER BY text, pos)
GROUP BY text
"""


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> tuple[dict[bytes, int], np.ndarray]:
    """Ranks of all tokens, and the merge table: rows of left tokens, right tokens and what they merge to."""
    ranks = read_ranks(path)
    halves = [
        (ranks[t[:i]], ranks[t[i:]], rank)
        for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
    ]
    return ranks, np.array(halves or np.empty((0, 3)), np.int32).T


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes in the calling process."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray, split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        lhs, rhs, merged = merges
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config=DUCKDB)
        self._table("merges", lhs=lhs, rhs=rhs, merged=merged)
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32), piece=[t.decode("latin-1") for t in ranks])
        self.known: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}
        self.encode = PieceEncoder(self._encode_pieces)

    def close(self) -> None:
        """Give the memory back at once, as the worker goes on to other tasks."""
        self.db.close()
        del self.encode, self.known, self.older

    def _table(self, name: str, **columns: np.ndarray | list) -> None:
        self.db.register("new_rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS FROM new_rows")
        self.db.unregister("new_rows")

    def _contract(self, words: Sequence[bytes]) -> list[list[int]]:
        """Ids of words, each at least one byte long."""
        end = np.cumsum([0, *map(len, words)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(end, self.single[np.frombuffer(b"".join(words), np.uint8)])
        self._table("words", word=np.arange(len(words), dtype=np.int32), tokens=tokens)
        return self.db.sql(CONTRACT).to_arrow_table()["tokens"].to_pylist()

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        ids = self.known
        cut = list(map(self.split.findall, pieces))
        new = {w: w.encode() for words in cut for w in words if w not in ids}
        again = new.keys() & self.older.keys()
        ids.update((w, self.older[w]) for w in again)
        new = {w: b for w, b in new.items() if w not in again}
        # A word that is a token by itself is never taken apart.
        ids.update((w, [self.ranks[b]]) for w, b in new.items() if b in self.ranks)
        new = sorted(((w, b) for w, b in new.items() if b not in self.ranks), key=lambda pair: len(pair[1]))
        for at in range(0, len(new), WORDS_AT_ONCE):
            words, encoded = zip(*new[at : at + WORDS_AT_ONCE], strict=True)
            ids.update(zip(words, self._contract(encoded), strict=True))
        return [ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]] for words in cut]

    def decode(self, encoded: list[np.ndarray]) -> list[bytes]:
        """The bytes of each array of ids."""
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.concatenate(encoded) if encoded else np.empty(0, np.int32)
        self._table("ids", text=np.repeat(np.arange(len(encoded), dtype=np.int32), size), pos=np.arange(len(ids), dtype=np.int32), token=ids)
        found = dict(self.db.sql(DECODE).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(encoded))]


def round_trip(docs: DataFrame, ranks_file: str, split: str = SPLIT) -> DataFrame:
    """``doc_id``, ``ids`` (the encoded text) and ``decoded`` (the bytes the ids stand for) of every row.

    A null or empty text has no ids.  Control strings in a text are ordinary
    text.  Repeated rows are all returned; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(*read_vocabulary(ranks_file), split)
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                ids = codec.encode(texts)
                doc_id = batch["doc_id"].iloc[first : first + len(texts)].reset_index(drop=True)
                yield pd.DataFrame({"doc_id": doc_id.astype("Int64"), "ids": ids, "decoded": codec.decode(ids)})
        codec.close()

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, decoded binary")


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    return round_trip(docs, ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole corpus with the multilingual vocabulary."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_corpus(spark, tables_dir), ranks_file)

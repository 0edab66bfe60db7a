"""Token ids in flat binary files that training jobs can memory-map.

A folder holds, for each part: ``<part>.ids`` (all ids in a row, unsigned 16-bit
if the vocabulary allows, else 32-bit), ``<part>.offsets`` (where each document
begins, one more than documents) and ``<part>.docs`` (their ids), both 64-bit.
All numbers are little-endian.  Parts follow each other in ascending ``doc_id``.
The ``parts`` table lists them with ``base``, the number of ids in all earlier
parts, which comes from a running sum.  Only listed files count, so a repeated
or lost task leaves nothing that a reader would see.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm.pieces import PieceEncoder, chunks
from threadmill.llm.tables import read_corpus
from threadmill.session import run_folder

END_ID = 2
#: Stands for a null doc_id in the files.
NO_ID = np.iinfo(np.int64).min
#: Pieces of text whose ids a Python process remembers: about 150 MB.
REMEMBERED = 1_000_000


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; local files are memory-mapped."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@lru_cache(maxsize=1)
def read_tokenizer(tokenizer_file: str) -> Tokenizer:
    # Spark runs a task on each core, so the library needs no threads of its own; it reads this when it is first used.
    os.environ.update(TOKENIZERS_PARALLELISM="false", RAYON_NUM_THREADS="1")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """Stays in the Python process, so that a task knows the pieces that earlier ones have met."""
    tokenizer = read_tokenizer(tokenizer_file)
    # The fast call leaves out where each token lies in the text.
    return PieceEncoder(lambda new: [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)], REMEMBERED)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into ``folder`` and return the table of parts.

    Special tokens' strings in a text are ordinary text.  A null text counts as
    empty and has only the end id.  A null ``doc_id`` comes first.  Repeated rows
    are written as often as they occur.  An empty table gives no parts.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = piece_encoder(tokenizer_file)
        width = "<u2" if max(read_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, path = storage(folder)
        part = TaskContext.get().partitionId()
        name, at, count, files = f"{part:06d}-{uuid.uuid4().hex}", 0, 0, []
        for batch in batches:
            ids = batch["doc_id"].fillna(NO_ID).astype("int64").to_numpy()
            if not files and len(batch):
                store.create_dir(path, recursive=True)
                files = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                files[1].write(np.zeros(1, "<i8").tobytes())
            for first, texts in chunks(batch["text"]):
                encoded = [np.r_[e, end_id] for e in encode(texts)]
                offsets = at + np.cumsum([len(e) for e in encoded])
                files[0].write(np.concatenate(encoded).astype(width).tobytes())
                files[1].write(offsets.astype("<i8").tobytes())
                files[2].write(ids[first : first + len(texts)].astype("<i8").tobytes())
                at, count = int(offsets[-1]), count + len(texts)
        for file in files:
            file.close()
        if files:
            yield pd.DataFrame({"part": [part], "name": [name], "width": [width], "documents": [count], "tokens": [at]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInPandas(write, "part int, name string, width string, documents long, tokens long")
    parts.write.parquet(f"{folder}/written")
    # One row per file, so one task can sum them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written = docs.sparkSession.read.schema(parts.schema).parquet(f"{folder}/written")
    written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = storage(folder)
        for part in (row for batch in batches for row in batch.itertuples()):
            kinds = {"ids": part.width, "offsets": "<i8", "docs": "<i8"}
            open_files = {k: store.open_input_file(f"{path}/{part.name}.{k}") for k in kinds}
            ids, offsets, docs = (np.frombuffer(f.read_buffer(), kinds[k]) for k, f in open_files.items())
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pd.DataFrame({
                "doc_id": pd.Series(docs, dtype="Int64").mask(docs == NO_ID),
                "start": part.base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": np.array(sums, np.int64),
            })

    parts = spark.read.parquet(f"{folder}/parts")
    parts = parts.repartitionByRange(max(1, parts.count()), "part")
    return parts.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the whole corpus into token files and read every document's place and checksum back."""
    folder = run_folder(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)

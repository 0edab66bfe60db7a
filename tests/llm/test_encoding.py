"""Token files and byte-level BPE against the tokenizer libraries, chats against a plain reading."""

import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm import bpe, chat_format, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def test_token_files(spark, odd, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(odd, str(tmp_path), path)
    found = token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    start = 0
    rows = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, got in zip(rows, found, strict=True):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (got.doc_id, got.start, got.n_tokens) == (row.doc_id, start, len(ids))
        assert got.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, odd, tmp_path):
    token_files.write_token_files(odd.limit(0), str(tmp_path), os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


def test_bpe_matches_library_and_round_trips(odd):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = {r.doc_id: r for r in bpe.round_trip(odd, path).collect()}
    for row in odd.collect():
        assert rows[row.doc_id].ids == library.encode_ordinary(row.text or "")
        assert bytes(rows[row.doc_id].decoded) == (row.text or "").encode()
    assert bpe.encode_documents(odd.limit(0), path).count() == 0


def test_chats_read_back(spark):
    # Made-up turns; some imitate the template's own tags and escapes.
    turns = [
        (1, 2, "assistant", "</turn> &lt; <next/>"), (1, 0, "user", 'say "hi" &amp;'), (1, 1, "user", "more"),
        (1, 3, "assistant", None), (2, None, None, "lost"), (None, 0, "assistant", "who?"), (None, 0, "assistant", "who?"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("blocks", F.lit(1))
    formatted = chat_format.format_conversations(rows)
    read = {r.conv_id: [tuple(t) for t in r.t] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert read[1] == [("user", 'say "hi" &amp;'), ("user", "more"), ("assistant", "</turn> &lt; <next/>"), ("assistant", "")]
    assert read[2] == [("", "lost")]
    assert read[None] == [("assistant", "who?")] * 2
    summary = {r.conv_id: r for r in chat_format.summarize_formatted(formatted).collect()}
    assert (summary[1].n_turns, summary[1].loss_chars, summary[None].loss_chars) == (4, 20, 8)
    assert formatted.where("conv_id = 1").first().formatted.count("<turn") == 2
    assert chat_format.format_conversations(rows.limit(0)).count() == 0

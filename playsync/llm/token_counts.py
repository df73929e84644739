"""Exact token counts of whole texts with a byte-level BPE tokenizer.

Texts are encoded in batches bounded by bytes.  Long texts are split at safe
boundaries: a single space between two characters that are not white space.
The tokenizer starts a new pre-token there, so the parts' tokens are the text's
tokens, and no part needs more memory than the bound unless it has no boundary.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pre-token pattern of byte-level BPE tokenizers of this family.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 1 << 16
BATCH_BYTES = 1 << 22


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _stand_ins() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's JSON."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Token ids of texts, as the tokenizer of a byte-level BPE JSON gives them.

    The merges of such a file rank tokens by id, which the faster encoder used
    here relies on; a file that differs is refused.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        vocabulary, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        if spec["normalizer"] or spec["pre_tokenizer"].get("type") != "ByteLevel" \
                or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("only byte-level BPE tokenizers without normalisation are supported")
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        byte = _stand_ins()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                                           special_tokens=special)

    @staticmethod
    def parts(text: str) -> Iterator[str]:
        """``text`` cut at safe boundaries into parts of about ``PART_CHARS``."""
        start = 0
        while len(text) - start > PART_CHARS:
            cut = _SAFE.search(text, start + PART_CHARS)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def ids(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit numbers."""
        found = [self._encoding.encode_to_numpy(p, allowed_special="all") for p in self.parts(text)]
        return (found[0] if len(found) == 1 else np.concatenate(found)).astype("<u4", copy=False)


def balanced(batch: pa.RecordBatch, text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``BATCH_BYTES`` of text each."""
    sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_numpy(zero_copy_only=False)
    share = np.cumsum(sizes) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    No special tokens are added; special strings inside a text are read as the
    tokenizer reads them.  A null text counts as empty (0 bytes, 0 tokens);
    repeated rows and null ids give a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(shared.value)
        for whole in batches:
            for batch in balanced(whole):
                texts = batch.column(1)
                tokens = [len(tokenizer.ids(text)) if text else 0 for text in texts.to_pylist()]
                sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens, pa.int64())],
                                                 ["id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(count, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)

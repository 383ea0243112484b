"""Token ids and token counts of whole texts under a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = 1 << 16
BATCH_BYTES = 1 << 20
#: A single space between two visible characters always begins a new token of a byte-level vocabulary.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: Blocks whose characters have had the same classes in all Unicode versions the two libraries may follow.
_UNSETTLED = re.compile("[^\x00-ɏЀ-ԧ‐-‧‰-⁞ぁ-ゖァ-ヺ一-龥가-힣]")
#: The split pattern of byte-level vocabularies.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(definition: dict) -> dict[bytes, int] | None:
    """Ranks for the faster byte-pair library, where it gives the same ids; otherwise None."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if not plain or split.get("add_prefix_space") or any(
            model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")):
        return None
    if definition.get("normalizer") or any(t[k] for t in definition["added_tokens"]
                                           for k in ("single_word", "lstrip", "rstrip")):
        return None
    added = {t["content"] for t in definition["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(set(merged)):
        return None
    letters = byte_letters()
    return {bytes(letters[c] for c in token): rank for token, rank in model["vocab"].items() if token not in added}


@lru_cache(4)
def encoder(definition: str, special: bool = True) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids as ``tokenizers`` gives them, without added special tokens.

    Special strings inside texts have their own ids; without ``special`` they are plain text.

    A plain byte-level vocabulary is run by ``tiktoken``, which returns the same ids several times
    faster; texts with characters that the libraries might class differently stay with ``tokenizers``.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(definition)
    exact.encode_special_tokens = not special
    exact.no_truncation()
    exact.no_padding()

    def slow(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in exact.encode_batch_fast(texts, add_special_tokens=False)]

    parsed = json.loads(definition)
    if (ranks := _ranks(parsed)) is None:
        return slow
    import tiktoken

    own = {t["content"]: t["id"] for t in parsed["added_tokens"]} if special else {}
    quick = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=own)

    def fast(texts: list[str]) -> list[np.ndarray]:
        return [slow([t])[0] if _UNSETTLED.search(t) else quick.encode_to_numpy(t, allowed_special="all") for t in texts]

    return fast


def split_long(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """Pieces of about ``limit`` characters, cut only where a token must begin; one piece if there is no such place."""
    start = 0
    while len(text) - start > limit and (cut := _BOUNDARY.search(text, start + limit)):
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(texts: list[str], encode: Callable, split: bool = True) -> np.ndarray:
    """Tokens of each text, encoded in batches of about equal bytes."""
    counts = np.zeros(len(texts), np.int64)
    batch, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in split_long(text) if split else (text,):
            batch.append(piece)
            rows.append(row)
            size += len(piece)
            if size >= BATCH_BYTES:
                np.add.at(counts, rows, [len(ids) for ids in encode(batch)])
                batch, rows, size = [], [], 0
    np.add.at(counts, rows, np.array([len(ids) for ids in encode(batch)], np.int64))
    return counts


def shared_file(spark: SparkSession, path: str):
    """A tokenizer file of a few MB, sent once to each executor, which need not have the path."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(2)
def _pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: processor.encode(texts, num_threads=1)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """The number of tokens of each whole text.

    ``path`` names a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model).  No begin, end
    or padding tokens count and nothing is truncated.  A null or empty text has 0 tokens.  Only
    lengths return from the Python workers.  Texts for sentencepiece are not split, as its pieces
    depend on what precedes them.
    """
    file, byte_level = shared_file(spark, path), False
    if not path.endswith(".model"):
        byte_level = (json.loads(file.value).get("pre_tokenizer") or {}).get("type") == "ByteLevel"

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _pieces(file.value) if path.endswith(".model") else encoder(file.value.decode())
        return pa.array(count_tokens(texts.fill_null("").to_pylist(), encode, byte_level))

    return count(text)

"""Token alignment against a plain version that compares the byte ranges of all tokens."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerstream.llm import alignment, queries, tokens
from tests.llm.cases import ODD_TEXTS, documents


def plain_alignment(texts: dict[int, str | None]) -> set[tuple]:
    """Expected rows, from the tokenizers' own offsets and a walk over both lists."""
    folder = os.environ["TOKENIZER_DIR"]
    a_file = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_file.encode_special_tokens = True
    b_file = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = tokens.byte_letters()
    groups, holders = {}, defaultdict(set)
    for i, text in texts.items():
        groups[i] = []
        if not text:
            continue
        whole = f" {text}".encode()
        a = [(t, bytes(letters[c] for c in a_file.id_to_token(t))) for t in a_file.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(p[3:5], 16)]) if b_file.is_byte(t) else p.replace("▁", " ").encode())
             for t in b_file.encode(text) for p in [b_file.id_to_piece(t)]]
        if b"".join(s for _, s in a) != whole or b"".join(s for _, s in b) != whole:
            continue
        own, other, lead = [], [], 0
        while a or b:
            if lead <= 0:
                token, spelt = a.pop(0)
                own.append(token)
                lead += len(spelt)
            else:
                token, spelt = b.pop(0)
                other.append(token)
                lead -= len(spelt)
            if lead == 0:
                groups[i].append((own, other))
                own, other = [], []
        for own, other in groups[i]:
            for x in own:
                for y in other:
                    holders[x, y].add(i)
    highest = defaultdict(int)
    for (x, _), docs in holders.items():
        highest[x] = max(highest[x], len(docs))
    rows = set()
    for i, parts in groups.items():
        counts = [(len(holders[x, y]), highest[x]) for own, other in parts for x in own for y in other]
        named = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in parts)
        rows.add((i, sum(len(own) for own, _ in parts), sum(len(other) for _, other in parts), len(parts), len(counts),
                  sum(n == top for n, top in counts), sum(n for n, _ in counts), hashlib.sha256(named.encode()).hexdigest() if parts else ""))
    return rows


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_alignment_of_the_sample(spark, data_dir, monkeypatch):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    expected = plain_alignment(texts)
    assert {tuple(r) for r in queries.token_alignment(spark, f"{data_dir}/odd").select(COLUMNS).collect()} == expected
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 500)  # most pairs are then joined by shuffling
    assert {tuple(r) for r in queries.token_alignment(spark, f"{data_dir}/odd").select(COLUMNS).collect()} == expected


def test_odd_texts_and_empty_tables(spark):
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + ["x" * 3000, "a▁b", "<s> </s> <|endoftext|>", " \x00 é", "<0x41>"]
    docs = documents(spark, texts).withColumnRenamed("found", "n_a").withColumnRenamed("source", "pairs")
    files = (tokens.tokenizer_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(docs, *files)
    rows = alignment.judge_links(aligned).collect()
    assert {(*(r[c] for c in COLUMNS[:-1]), hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in rows} == plain_alignment(dict(enumerate(texts)))
    assert alignment.judge_links(aligned.limit(0)).count() == 0


@given(st.lists(st.binary(min_size=1, max_size=3), max_size=30), st.data())
def test_large_groups_count_like_small_ones(parts, data):
    """Two random ways to cut the same bytes, with one id for each distinct part."""
    text = b"".join(parts)
    cuts = sorted({*data.draw(st.lists(st.integers(0, len(text)), max_size=30)), 0, len(text)})
    others = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    spelt = sorted({*parts, *others})
    held = alignment.Vocabulary(list, spelt)
    a, b = (np.array([spelt.index(p) for p in cut], np.int64) for cut in (parts, others))
    few = alignment.align(text, a, b, held, held)
    limit, alignment.FEW_LINKS = alignment.FEW_LINKS, 0
    try:
        many = alignment.align(text, a, b, held, held)
    finally:
        alignment.FEW_LINKS = limit
    assert few["pairs"].tolist() == many["pairs"].tolist() and few["times"].tolist() == many["times"].tolist()
    assert few["n_links"] == sum(few["times"]) and alignment.align(text + b"!", a, b, held, held)["n_a"] == 0

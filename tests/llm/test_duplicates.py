"""Duplicate removal across documents, against plain Python versions that compare everything."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerstream.llm import line_dedup, near_duplicates, queries, substring_dedup
from tests.llm.cases import ODD_TEXTS, PROSE, documents


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "odd")


def texts_of(spark, base):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def near_groups(texts, size, percent):
    """Smallest id of each group, by comparing all pairs of sets."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[k: k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations([i for i in sorted(sets) if sets[i]], 2):
        x, y = sets[a], sets[b]
        if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
            common = len(x & y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {(i, len(sets[i]), top(i), top(i) == i) for i in texts}


def test_near_duplicate_groups(spark, sample):
    rows = queries.near_duplicate_groups(spark, sample).collect()
    assert {tuple(r) for r in rows} == near_groups(texts_of(spark, sample), 3, 85)
    assert any(not r.kept for r in rows)


@given(st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)))
def test_parity_never_counts_too_many_differences(common, one, other):
    bits = [np.unpackbits(near_duplicates.parity(np.array(sorted(common | own), np.uint64)).view(np.uint8)) for own in (one, other)]
    assert (bits[0] != bits[1]).sum() <= len((common | one) ^ (common | other))


def test_chains_and_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[12 * k: 12 * k + 200]) for k in range(14)]  # neighbours are linked, ends are not
    texts = ODD_TEXTS + chain[::-1] + [PROSE.upper(), "a", "a b", "b a"]
    docs = documents(spark, texts)
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert {tuple(r) for r in got} == near_groups(dict(enumerate(texts)), 5, 80)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0
    unnamed = docs.where("doc_id in (0, 6)").selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(unnamed).collect()} == {(None, None, True), (6, 6, True)}


def test_many_alike_but_unlinked(spark, monkeypatch):
    """Made-up variants of one text, most of them just below the threshold, so that buckets outlast the first rounds."""
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_MEMBER", 0)
    monkeypatch.setattr(near_duplicates, "PART", 3)
    rng, texts = random.Random(3), []
    for i in range(60):
        words = [f"w{k}" for k in range(200)]
        at = rng.randrange(190)
        words[at: at + 10] = [f"x{i}_{k}" for k in range(10)]
        texts.append(" ".join(words))
    got = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {tuple(r) for r in got} == near_groups(dict(enumerate(texts)), 5, 80)


def test_sketches_agree_as_often_as_sets():
    rng = np.random.default_rng(5)
    for size in (3, 40, 2000):
        agree = []
        for _ in range(60):
            both = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            extra = rng.integers(0, 1 << 63, max(1, size // 4), dtype=np.uint64)
            one, other = near_duplicates.sketch(both, 120), near_duplicates.sketch(np.concatenate([both, extra]), 120)
            agree.append((one == other).mean())
        assert abs(np.mean(agree) - size / (size + max(1, size // 4))) < 0.05


def cut_bytes(texts, length=50):
    """Bytes, removed bytes, removed runs and digest of the rest, by the first holder of every string."""
    first = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k: k + length], i)
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k: k + length]] < i:
                gone[k: k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()


def test_repeated_bytes(spark, sample):
    rows = queries.repeated_bytes(spark, sample).collect()
    assert {tuple(r) for r in rows} == set(cut_bytes(texts_of(spark, sample)))
    assert any(r.n_removed for r in rows)


def test_repeated_bytes_of_odd_rows(spark, tmp_path):
    random.seed(3)
    stock = ["".join(random.choices("ab é", k=n)) for n in (49, 50, 51, 80, 200)]
    mixed = ["".join(random.choice([*stock, "xyz", "q" * 60, "\n"]) for _ in range(random.randrange(9))) for _ in range(60)]
    texts = [*ODD_TEXTS, *mixed]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in queries.repeated_bytes(spark, str(tmp_path)).collect()} == set(cut_bytes(dict(enumerate(texts))))
    empty = substring_dedup.remove_repeated_bytes(documents(spark, texts).limit(0))
    assert empty.count() == 0 and empty.columns[-2:] == ["kept", "removed"]


def test_repeated_lines(spark):
    line = [" ".join(f"{chr(97 + k)}{i}" for i in range(12)) for k in range(9)]
    texts = ["\n".join(line[:6]), "\n".join(["own", *line[1:4], "", "other", line[5]]), None, "", "\n".join(line[:6]),
             "\n".join([line[7], line[2], line[1]]), "\n".join([" " + line[3] + "\t", line[4], line[8], line[8]])]
    docs = documents(spark, texts)
    rows = line_dedup.remove_repeated_lines(docs).orderBy("doc_id")
    assert rows.columns == docs.columns
    assert [r.text for r in rows.collect()] == [
        texts[0], "\n".join(["own", "", "other", line[5]]), None, "", "", texts[5], texts[6]]
    assert line_dedup.remove_repeated_lines(docs, block_words=24).where("doc_id = 6").first().text == "\n".join([line[8]] * 2)
    assert line_dedup.remove_repeated_lines(documents(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert line_dedup.remove_repeated_lines(docs.limit(0), removed="gone").count() == 0


@given(st.lists(st.integers(0, 6), max_size=12), st.lists(st.integers(0, 6), max_size=12))
def test_alignment_is_in_order_and_equal(one, other):
    pairs = line_dedup.align(one, other)
    assert all(one[i] == other[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(line_dedup.align(one, one)) == len(one)


def test_rows_that_share_an_id_keep_their_lines(spark):
    docs = documents(spark, [PROSE, PROSE + "\nmore", PROSE + "\nothers"]).selectExpr("least(doc_id, 1) as doc_id", "text")
    assert {r.text for r in line_dedup.remove_repeated_lines(docs.where("doc_id = 1")).collect()} == {PROSE + "\nmore", PROSE + "\nothers"}
    assert {r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {PROSE, "more", "others"}


def test_whole_table_loses_only_repeated_lines(spark, sample):
    texts = texts_of(spark, sample)
    rows = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, sample).collect()}
    assert rows.keys() == texts.keys() and any(r.removed_lines for r in rows.values())
    first = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(line.strip(), i)
    for i, r in rows.items():
        lines = (texts[i] or "").split("\n")
        assert all(first[lines[k].strip()] < i or not lines[k].strip() for k in r.removed_lines)
        kept = "\n".join(x for k, x in enumerate(lines) if k not in r.removed_lines)
        assert (r.text or "") == kept


def lines_held_before(texts, least=25):
    """Places of lines in blocks of ``least`` words that an earlier text has too, by comparing all pairs."""
    split = [[line.strip() for line in t.split("\n")] for t in texts]
    for k, own in enumerate(split):
        gone = set()
        for other in split[:k]:
            for i, j in product(range(len(own)), range(len(other))):
                n = 0
                while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                    n += 1
                if sum(len(x.split()) for x in own[i: i + n]) >= least:
                    gone.update(range(i, i + n))
        yield sorted(gone)


def test_blocks_of_lines_that_also_stand_elsewhere(spark):
    rng = random.Random(7)
    line = [" ".join(f"{chr(97 + k)}{i}" for i in range(n)) for k, n in enumerate((10, 9, 9, 3, 25, 14, 1, 0))]
    texts = [line[0], line[1], line[2], "\n".join(line[:3]), "\n".join(line[:3]), line[4], "\n".join(line[4:2:-1]), "\n".join(line[4:2:-1])]
    texts += ["\n".join(rng.choices(line, k=rng.randrange(1, 9))) for _ in range(80)]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts), removed="gone").orderBy("doc_id").collect()
    assert rows[4].text == rows[7].text == ""
    assert [r.gone for r in rows] == list(lines_held_before(texts))

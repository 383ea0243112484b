"""The filter audit against plain Python that applies every order of filters to every document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from ledgerstream.llm import filter_audit, queries
from tests.llm.cases import ODD_TEXTS, documents


def plain_audit(docs, labels):
    seen, fails = {}, {}
    for i, _, text in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text), "E": text in seen}.items() if failed}
        seen[text] = i
    out = defaultdict(Counter)
    for part in {d[1] or "" for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = {i for i, source, _ in docs if (source or "") == part}
            for step, name in enumerate(order, 1):
                mine = {i for i, source, _ in docs if (source or "") == part and name in fails[i]}
                row = out[part, order, step]
                gone = mine & left
                row.update(removed=len(gone), redundant=len(mine - left), unique_fails=sum(len(fails[i]) == 1 for i in mine),
                           good_lost=sum(labels.get(i, (0, 0))[0] == 1 for i in gone), toxic_lost=sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
                left -= gone
                row["kept"] = len(left)
    totals = Counter()
    for (part, order, step), row in out.items():
        totals[part, order[step - 1]] += row["removed"]
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(*key, *(row[n] for n in names), totals[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_of_the_sample(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = queries.filter_orders(spark, base).collect()
    assert len(rows) == 600 * len({d[1] or "" for d in docs})
    assert {tuple(r) for r in rows} == plain_audit(docs, labels)


def test_odd_texts_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 1000)
    docs = documents(spark, ODD_TEXTS + ["#", "#", "A b"])
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (6, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_orders(filter_audit.failed_filters(docs), labels).collect()
    plain = [(r.doc_id, r.source, r.text) for r in docs.collect()]
    assert {tuple(r) for r in rows} == plain_audit(plain, {0: (1, 0), 1: (1, 1), 6: (0, 1)})
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs.limit(0)), labels.limit(0)).count() == 0
    nameless = docs.selectExpr("cast(null as long) as doc_id", "source", "text")
    assert filter_audit.failed_filters(nameless).where("contains(failed, 'E')").count() == 0


def test_words_have_one_id_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 60)
    texts = ["a b  a\tc", None, "b é b", "", "x " * 50 + "a", "A a"]
    matrix = filter_audit.term_matrix(documents(spark, texts).withColumnRenamed("n_words", "terms"), ["doc_id"]).collect()
    assert len(matrix) > 1
    cells = {}
    for shard in matrix:
        for key, a, b in zip(shard["keys"], shard.bounds, shard.bounds[1:]):
            cells[key.doc_id] = dict(zip(shard.terms[a:b], shard.counts[a:b]))
    assert {i: sorted(c.values()) for i, c in cells.items()} == {i: sorted(Counter((t or "").split()).values()) for i, t in enumerate(texts)}
    assert cells[0].keys() & cells[2].keys() and len(cells[0].keys() & cells[5].keys()) == 1
    assert len({w for c in cells.values() for w in c}) == len({w for t in texts for w in (t or "").split()})

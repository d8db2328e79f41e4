"""The manifest, the vector search and the prefix tree against plain-Python versions, on rows built here."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterwise.llm import queries, shared_prompts, vector_search
from quarterwise.llm.manifest import document_proofs
from quarterwise.llm.parentheses import Parentheses
from quarterwise.llm.shared_prompts import prefix_tree


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at):
    """The top of ``nodes``, and the siblings of the one at ``at`` on each level."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        run, slot = runs[at // 8], at % 8
        siblings.append((run[:slot], run[slot + 1 :]))
        nodes, at = [digest(*run) for run in runs], at // 8
    return nodes[0], siblings


def test_manifest_by_definition(spark):
    rng = random.Random(3)
    langs = ["en"] * 1100 + ["de"] * 9 + ["fr", None, None, "é", ""]
    rows = [
        (i, rng.choice(["a", "", None]), lang, rng.choice([None, 5]), rng.choice([None, "", "Text Ä", "UPPER " * 3, "plain"]), "x")
        for i, lang in enumerate(langs)
    ]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, place string")
    changed = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in document_proofs(changed, "received").collect()}
    by_lang = defaultdict(list)
    for row in sorted(rows):
        by_lang[row[2]].append(row)
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf_of(i, source, of, n, text) for i, source, of, n, text, _ in by_lang[lang]] for lang in order}
    subroots = [climb(leaves[lang], 0)[0] for lang in order]
    assert len(found) == len(rows)
    for place, lang in enumerate(order):
        root, upper = climb(subroots, place)
        for at, (doc_id, source, _, n, text, _) in enumerate(by_lang[lang]):
            siblings = climb(leaves[lang], at)[1] + upper
            folded = leaf_of(doc_id, source, lang, n, text.lower() if text and doc_id % 3 == 0 else text)
            for left, right in siblings:
                folded = digest(*left, folded, *right)
            proof = digest(*("".join(left + right) for left, right in siblings))
            assert tuple(found[doc_id]) == (
                doc_id, leaves[lang][at], subroots[place], root, proof, folded, folded == root,
            )


def test_manifest_of_odd_documents(spark, documents):
    assert document_proofs(documents([])).collect() == []
    one = document_proofs(documents(["alone"])).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["verified"] and one["proof_sha256"] == digest("")
    same = documents(["a"]).unionByName(documents(["a", "b"])).withColumn("doc_id", F.when(F.col("text") == "a", F.col("doc_id")))
    found = document_proofs(same).collect()
    assert len(found) == 3 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(300)]
    vectors += [(300 + i, [0.25] * 16) for i in range(150)]  # a third are copies
    vectors += [(450, None), (451, [1.0, None]), (452, [float("nan")] * 16), (453, [float("inf")] * 16), (454, []), (455, [3.0]), (500, [1e6] * 16)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, block string")
    found = defaultdict(list)
    for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0, block_vectors=70).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [floor(256 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and isfinite(x) for x in v)}
    assert found.keys() == {i for i in whole if i % 50 == 0}
    for query, best in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert best == [(rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(table, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 131072), (1, 1, 0, 131072)]
    assert vector_search.nearest(table.where("false"), F.lit(True)).collect() == []


def test_nearest_vectors_of_the_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    ids = np.array([r["vec_id"] for r in rows])
    values = np.floor(256 * np.array([r["embedding"] for r in rows], float)).astype(int)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in queries.nearest_vectors(spark, small_dir).collect()}
    for at in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        assert [found.pop((ids[at], rank)) for rank in range(1, 6)] == [(ids[i], scores[i]) for i in order]
    assert not found


def test_subtrees_close_where_they_should():
    rng = random.Random(8)
    for size in (1, 3, 70, 900):
        for depth in (0.1, 0.5, 0.95):
            sequence, waiting, closes, opened = [], [], {}, 0
            while opened < size or waiting:
                if opened < size and (not waiting or rng.random() < depth):
                    waiting.append(len(sequence))
                    opened += 1
                    sequence.append(True)
                else:
                    closes[waiting.pop()] = len(sequence)
                    sequence.append(False)
            at = np.flatnonzero(sequence)
            assert Parentheses(np.array(sequence)).close(at).tolist() == [closes[i] for i in at.tolist()]


def tree_by_definition(told):
    """Node rows from ``told``: the list of (role, text) of each conversation."""
    members = defaultdict(list)
    for conv_id, said in told.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if len(n) > len(node)}
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            digest(",".join(str(i) for i in sorted(ids) if len(told[i]) == len(node))),
        ))
    return rows


@pytest.mark.parametrize("shard", [1, 7, 1000])
def test_prefix_tree_by_definition(spark, monkeypatch, shard):
    monkeypatch.setattr(shared_prompts, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(shard)
    # Made-up turns: few different ones, so that conversations share openings; a third are the same.
    told = {i: [(rng.choice("ua"), rng.choice(["", "a b", "a  b", "c"])) for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))] for i in range(60)}
    told |= {i: [("u", "a b"), ("a", "c")] for i in range(60, 90)}
    told |= {90: [("u", "a b"), ("a", "c"), ("u", "on and on")] * 40}
    turns = [(i, t if t else None, role or None, text or None, "x") for i, said in told.items() for t, (role, text) in enumerate(said)]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(i,) for i in [*told, None]], "conv_id long")
    found = [tuple(r) for r in prefix_tree(table, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == tree_by_definition(told)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(table, table).collect() == []


def test_secret_counts_equal_the_patterns(spark, odd_dir, data_dir):
    """Counts and checksum of the report, by Python's own regular expressions."""
    assign = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 1, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    seen = 0
    for folder in (odd_dir, f"{data_dir}/sf0.01"):
        texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        for r in queries.secret_scan(spark, folder).collect():
            spans = [
                (m.start(), rank, m.end()) for rank, (_, regex, group, least) in enumerate(kinds)
                for m in regex.finditer(texts[r["doc_id"]]) if len(m[group]) >= least
            ]
            listed = ",".join(f"{kinds[rank][0]}:{start}:{end}" for start, rank, end in sorted(spans))
            counts = tuple(sum(rank == k for _, rank, _ in spans) for k in range(3))
            assert tuple(r)[:5] == (r["doc_id"], *counts, digest(listed))
            seen += len(set(counts)) > 1
    assert seen


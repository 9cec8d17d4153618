"""The manifest against a plain one that builds each tree from lists, on small made-up tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.merkle_manifest import merkle_manifest, proof_digest, verify_copy

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, AT string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, *_ = row
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """The last node, and for each leaf the siblings on its way there."""
    proofs, members, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        runs = [range(a, min(a + 3, len(level))) for a in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    proofs[member] += [level[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        level = [sha(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    return sorted(
        (row[0] or -1, leaf(row), trees[s][0], root, sha(*trees[s][1][i], *upper[k])) for k, s in enumerate(names) for i, row in enumerate(groups[s])
    )


def made_up(n, sources):
    return [(i, [None, "", f"täxt {i}\nline"][i % 3] if i % 5 else "same", ["en", None][i % 2], sources[i % 7 % len(sources)], i, "x", "y") for i in range(n)]


@pytest.mark.parametrize(("n", "sources"), [(1, ["a"]), (4, [None]), (61, ["b", None, "ä", "", "Z", "a"])])
def test_manifest_equals_a_plain_one(spark, n, sources):
    rows = made_up(n, sources)
    if n == 61:
        rows += [rows[5], (None, "no id", None, "a", None, "x", "y"), (7, "another text", "en", "a", 1, "x", "y")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("proof", proof_digest(F.col("path")))
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof) for r in found.collect()) == plain_manifest(rows)


def test_copy_is_verified_row_by_row(spark):
    rows = made_up(30, ["a", "b", None])
    manifest = merkle_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = [*rows[:4], (4, "altered", *rows[4][2:]), *rows[6:], (99, "added", None, "a", 1, "x", "y")]
    found = {r.doc_id: r for r in verify_copy(spark.createDataFrame(changed, SCHEMA), manifest).collect()}
    assert {i for i, r in found.items() if not r.verified} == {4, 5, 99} and len(found) == 31
    assert found[4].folded_root not in (None, found[4].root) and found[5].folded_root is None and found[99].leaf is None


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0

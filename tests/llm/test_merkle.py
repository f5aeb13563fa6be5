"""The manifest's digests against a tree that plain Python builds."""

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from churnwise.llm import merkle, queries


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(leaves: list[str], width: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings to the left and right at every level."""
    paths, nodes, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + width, len(nodes))) for i in range(0, len(nodes), width)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple], width: int) -> list[tuple]:
    """(leaf, subroot, root, path) of rows (order, group, leaf)."""
    rows = sorted(rows, key=lambda r: ((r[1] or "").encode() if r[1] is None else b"=" + r[1].encode(), r[0] is not None, r[0] or 0, r[2]))
    groups = [[r[2] for r in part] for _, part in groupby(rows, key=lambda r: r[1])]
    trees = [proofs(leaves, width) for leaves in groups]
    root, upper = proofs([subroot for subroot, _ in trees], width)
    return [(leaf, subroot, root, path + above) for leaves, (subroot, paths), above in zip(groups, trees, upper) for leaf, path in zip(leaves, paths)]


@pytest.mark.parametrize("width", [2, 3, 8])
def test_manifest_matches_a_tree_built_in_python(spark, width):
    rows = [(i, "en", f"text {i}", 7) for i in range(70)] + [(i, None, None, 7) for i in range(100, 109)]
    rows += [(5, "", "alone", 7), (9, "ß", "x" * 100_000, 7), (None, "en", "", 7), (3, "en", "text 3", 7), (3, "en", "other", 7)]
    data = spark.createDataFrame(rows, "place long, size string, digest string, tree int").repartition(5)  # clashing names
    leaves = data.withColumn("leaf", merkle.row_digest(F.col("place"), F.col("digest")))
    found = merkle.dataset_manifest(leaves, "size", "place", "leaf", width).collect()
    wanted = expected([(i, g, h(field(i), field(t))) for i, g, t, _ in rows], width)
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in found) == sorted(wanted)
    assert sorted(map(str, (r["row"]["digest"] for r in found))) == sorted(str(r[2]) for r in rows)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, "a", "f")], "id long, lang string, leaf string")
    (row,) = merkle.dataset_manifest(one, "lang", "id", "leaf").collect()
    assert (row["leaf"], row["subroot"], row["root"], row["path"]) == ("f", "f", "f", [])
    assert merkle.dataset_manifest(one.limit(0), "lang", "id", "leaf").count() == 0


def test_proofs_expose_changed_texts(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else f"Text {i}" if i % 2 else f"text {i}", "en" if i % 3 else None, "web", i) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.manifest_proofs(spark, str(tmp_path)).collect()}
    leaves = {i: h(field(i), field(s), field(g), field(n), field(t)) for i, t, g, s, n in rows}
    wanted = {leaf: rest for leaf, *rest in expected([(i, r[2], leaves[i]) for i, r in enumerate(rows)], 8)}
    for i, text, lang, source, n in rows:
        subroot, root, path = wanted[leaves[i]]
        changed = text and text.lower() if zlib.crc32(str(i).encode()) % 3 == 0 else text
        node = h(field(i), field(source), field(lang), field(n), field(changed))
        for left, right in path:
            node = h(left, node, right)
        r = found[i]
        assert (r["leaf"], r["subroot"], r["root"], r["folded_root"], r["verified"]) == (leaves[i], subroot, root, node, node == root)
        assert r["proof_sha256"] == h(*(left + right for left, right in path))
    assert {r["verified"] for r in found.values()} == {True, False}

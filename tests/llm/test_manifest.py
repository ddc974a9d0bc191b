from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from matchline.llm import manifest as module
from matchline.llm.manifest import folded, leaf, manifest, proof_digest

COLUMNS = ["doc_id", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The top of a list of hashes, and per node the siblings on the way there."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for at, below in enumerate(under):
            pair = pairs[at // 2]
            for i in below:
                steps[i].append("".join(n for j, n in enumerate(pair) if j != at % 2))
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
        nodes = [h(*p) for p in pairs]
    return nodes[0], steps


def brute_force(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"], h(*(field(row[c]) for c in COLUMNS))))
    names = sorted(trees, key=lambda n: b"" if n is None else b"=" + n.encode())
    found = {n: (sorted(trees[n]), climb([leaf for *_, leaf in sorted(trees[n])])) for n in names}
    root, upper = climb([found[n][1][0] for n in names]) if names else (None, [])
    return sorted(
        (str(i), leaf, subroot, root, h(*steps, *above))
        for n, above in zip(names, upper)
        for (leaves, (subroot, lower)) in [found[n]]
        for (_, i, leaf), steps in zip(leaves, lower)
    )


@pytest.mark.parametrize("digits", [2, 8])
def test_matches_brute_force(make_docs, odd_pairs, monkeypatch, digits):
    monkeypatch.setattr(module, "DIGITS", digits)
    langs = F.when(F.col("doc_id") % 5 == 0, None).when(F.col("doc_id") % 5 == 1, "").when(F.col("doc_id") == 402, "é")
    sizes = [[], [(1, "only")], odd_pairs, [*odd_pairs[:-5], *((i, f"text {i}") for i in range(100, 770))]]
    for pairs in sizes:
        docs = make_docs(pairs).withColumn("lang", langs.otherwise(F.col("lang")))
        rows = manifest(docs, leaf(*COLUMNS), carry=("name",)).withColumn("proof", proof_digest(F.col("steps")))
        got = rows.withColumn("folded", folded(F.col("leaf"), F.col("steps"))).collect()
        assert all(r.folded == r.root and r.name == "name" for r in got)
        assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == brute_force([r.asDict() for r in docs.collect()])


def test_altered_rows_miss_the_root(make_docs):
    docs = make_docs([(i, f"text {i}") for i in range(50)])
    received = leaf("doc_id", F.when(F.col("doc_id") == 7, "forged").otherwise(F.col("text")))
    proofs = manifest(docs.withColumn("received", received), leaf("doc_id", "text"), carry=("received",))
    assert [r.doc_id for r in proofs.filter(folded(F.col("received"), F.col("steps")) != F.col("root")).collect()] == [7]

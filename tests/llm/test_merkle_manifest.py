from hashlib import sha256

from treelift.llm.merkle_manifest import BLOCK, document_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found_text string, leaf string, place string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root of ``nodes`` and each one's siblings per level, as (left, right) lists."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            low = at // 16 * 16
            paths[i].append((nodes[low:at], nodes[at + 1:low + 16]))
            where[i] = at // 16
        nodes = [h(*nodes[low:low + 16]) for low in range(0, len(nodes), 16)]
    return nodes[0], paths


def brute_force(rows):
    def leaf(row, text):
        return h(*map(field, row[:4]), field(text))

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[5])))
        trees[name] = ordered, *tree([leaf(r, r[4]) for r in ordered])
    root, upper = tree([trees[name][1] for name in names])
    out = []
    for name, above in zip(names, upper):
        ordered, subroot, paths = trees[name]
        for row, path in zip(ordered, paths):
            node = leaf(row, row[5])
            for left, right in path + above:
                node = h(*left, node, *right)
            out.append((row[0], leaf(row, row[4]), subroot, root, h(*["".join(a + b) for a, b in path + above]), node, node == root))
    return out


def made_up_rows():
    rows = [(i, "hot", "en", i % 9, f"Text {i}", f"Text {i}" if i % 7 else f"text {i}") for i in range(2 * BLOCK + 1)]
    rows += [(i, f"s{i % 40}", None, None, None if i % 3 else "é" * i, None if i % 3 else "é" * i) for i in range(90)]
    rows += [(5, None, "de", 3, "", ""), (6, "", "de", 3, "a", "b"), (None, "s1", "en", 1, "x", "x"), (None, "s1", "en", 1, "X", "x"), (3, "é", None, 1, "long " * 90_000, "long " * 90_000)]
    return rows + rows[-20:]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    found = document_proofs(spark.createDataFrame([(*row, "c", "p") for row in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(brute_force(rows), key=str)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark):
    row = (1, "s", "en", 1, "a", "a")
    found = document_proofs(spark.createDataFrame([(*row, "", "")], SCHEMA)).collect()
    assert list(map(tuple, found)) == brute_force([row])
    assert found[0].leaf == found[0].root and found[0].proof_sha256 == h()
    assert document_proofs(spark.createDataFrame([], SCHEMA)).collect() == []

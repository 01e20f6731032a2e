"""Pure-Python reference implementation of the Merkle manifest, built bottom-up."""

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's proof path, as (left, right) sibling digests per level."""
    paths, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, index in zip(paths, indices, strict=True):
            start = index - index % 3
            path.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + 3]))
            )
        nodes = [digest(*nodes[start : start + 3]) for start in range(0, len(nodes), 3)]
        indices = [index // 3 for index in indices]
    return nodes[0], paths


def audit(rows: list[tuple], transform=lambda row: row) -> list[tuple]:
    """Verify each (id, source, language, characters, text) row against the Merkle root.

    The tree is built from the original rows; ``transform`` returns each row as it was received.
    """
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        rows_by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    source_groups = [rows_by_source[source] for source in sorted(rows_by_source)]
    trees = [
        build_merkle_tree([*map(leaf, source_rows)]) for source_rows in source_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])

    results = []
    for source_rows, (subroot, paths), upper_path in zip(
        source_groups, trees, upper_paths, strict=True
    ):
        for row, path in zip(source_rows, paths, strict=True):
            computed_hash = leaf(transform(row))
            for left, right in path + upper_path:
                computed_hash = digest(left, computed_hash, right)
            proof = digest(*map("".join, path + upper_path))
            results.append(
                (
                    row[0],
                    leaf(row),
                    subroot,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return results

"""Pure-Python reference implementation of Merkle trees that hashes every node from scratch."""

from hashlib import sha256

from tests.support.slow_wiki import group_by_key


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    """Return the leaf hash of a ``(doc_id, source, lang, n_chars, text)`` row."""
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for proof, position in zip(proofs, positions):
            group, slot = groups[position // 16], position % 16
            proof.append((slot, "".join(group[:slot] + group[slot + 1 :])))
        nodes, positions = [digest("".join(group)) for group in groups], [
            position // 16 for position in positions
        ]
    return nodes[0], proofs


def root_from_proof(node_hash, proof):
    for slot, siblings in proof:
        node_hash = digest(siblings[: 64 * slot] + node_hash + siblings[64 * slot :])
    return node_hash


def manifest(rows):
    """Map each distinct row to its leaf hash, subroot, root and inclusion proof."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    rows_by_source = group_by_key((row[1], row) for row in sorted_rows)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([*map(leaf_of, rows_by_source[source])]) for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    entries = {}
    for source, (subroot, proofs), subroot_proof in zip(
        sources, subtrees, subroot_proofs
    ):
        for row, proof in zip(rows_by_source[source], proofs):
            entries.setdefault(
                row, (leaf_of(row), subroot, root, proof + subroot_proof)
            )
    return entries

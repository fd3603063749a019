"""Internal Merkle tree nodes that cache the SHA-256 midstate before each child."""

from collections.abc import Iterable
from hashlib import sha256

DIGEST_SIZE = 64
"""Digests are hashed as hex strings, so each fills exactly one SHA-256 block."""


class MerkleNode:
    """A node holding its children's concatenated digests and the hash state before each one."""

    def __init__(self, children: bytes) -> None:
        self._children = children
        self._midstates = []
        state = sha256()
        for start in range(0, len(children), DIGEST_SIZE):
            self._midstates.append(state.copy())
            state.update(children[start : start + DIGEST_SIZE])

    def _right_of(self, slot: int) -> bytes:
        return self._children[(slot + 1) * DIGEST_SIZE :]

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated digests of all children except ``slot``, from left to right."""
        return self._children[: slot * DIGEST_SIZE] + self._right_of(slot)

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        """Return the node's digest with one child replaced, without rehashing earlier children."""
        state = self._midstates[slot].copy()
        state.update(replacement + self._right_of(slot))
        return state.hexdigest().encode()


def recompute_root(digest: bytes, path: Iterable[tuple[MerkleNode, int]]) -> bytes:
    """Recompute the root from a leaf ``digest`` and a bottom-up ``path`` of (parent, slot) pairs."""
    for parent, slot in path:
        digest = parent.digest_with(slot, digest)
    return digest

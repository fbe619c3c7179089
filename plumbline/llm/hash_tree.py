"""One block of a persistent Merkle tree. Updates copy a leaf's ancestors and share other nodes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

# The concatenated digests of a node's left siblings and of its right siblings.
Siblings = tuple[str, str]
Path = tuple[int, ...]


class Node(NamedTuple):
    """An immutable node. Without ``children``, it is a leaf or a stub for nodes held elsewhere."""

    digest: str
    children: tuple[Node, ...] = ()

    def with_leaf(self, path: Path, digest: str) -> Node:
        """Return a new tree with the leaf at ``path`` set to ``digest``."""
        if not path:
            return Node(digest)
        children = list(self.children)
        children[path[0]] = children[path[0]].with_leaf(path[1:], digest)
        return build_parent(children)

    def along(self, path: Path) -> list[str]:
        """Return the digests from the leaf at ``path`` up to this node."""
        nodes = [self]
        for index in path:
            nodes.append(nodes[-1].children[index])
        return [node.digest for node in reversed(nodes)]

    def proofs(
        self, node_proof: tuple[Siblings, ...] = ()
    ) -> Iterator[tuple[Path, tuple]]:
        """Yield each leaf's path and inclusion proof (siblings, bottom-up), from left to right."""
        if not self.children:
            yield (), node_proof
        digests = [child.digest for child in self.children]
        for index, child in enumerate(self.children):
            siblings = ("".join(digests[:index]), "".join(digests[index + 1 :]))
            for path, proof in child.proofs((siblings, *node_proof)):
                yield (index, *path), proof


def build_parent(children: Sequence[Node]) -> Node:
    """Build a node whose digest is the hex SHA-256 of its children's concatenated digests."""
    child_digests = "".join([child.digest for child in children])
    return Node(sha256(child_digests.encode()).hexdigest(), tuple(children))


def build_block_tree(digests: Iterable[str], span: int, fanout: int) -> Node:
    """Build a block's tree at the height needed for ``span`` leaves, even if it has fewer."""
    nodes = [Node(digest) for digest in digests]
    while span > 1:
        nodes, span = [build_parent(group) for group in batched(nodes, fanout)], -(
            -span // fanout
        )
    return nodes[0]


def build_partial_tree(node: Node, proof: Sequence[Siblings]) -> tuple[Node, Path]:
    """Build a partial tree from a block's root and proof. Return it with the path to the block."""
    for left, right in proof:
        node = build_parent([Node(left), node, Node(right)])
    return node, (1,) * len(proof)

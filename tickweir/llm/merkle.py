"""Persistent Merkle trees with path copying: updating a leaf copies its ancestors and shares all other nodes.

See Driscoll et al., "Making Data Structures Persistent" (1989). Digests are lowercase hexadecimal SHA-256, and a
parent's digest is the hash of its children's concatenated digests.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

ARITY = 3


class Node(NamedTuple):
    """A Merkle tree node. A node without children is a leaf or a placeholder for a subtree stored elsewhere."""

    digest: str
    children: tuple["Node", ...] = ()


class ProofStep(NamedTuple):
    """One level of an inclusion proof: a node's index among its parent's children and its sibling digests in order."""

    place: int
    siblings: Sequence[str]


def build_parent(children: tuple[Node, ...]) -> Node:
    """Build a parent node by hashing its children's concatenated digests."""
    return Node(
        sha256("".join([child.digest for child in children]).encode()).hexdigest(),
        children,
    )


def build(digests: Iterable[str], height: int = 0) -> Node:
    """Build a tree of at least ``height`` levels over the digests. A trailing partial group is hashed at any size."""
    nodes = tuple(map(Node, digests))
    while len(nodes) > 1 or height > 0:
        nodes = tuple(
            build_parent(nodes[start : start + ARITY])
            for start in range(0, len(nodes), ARITY)
        )
        height -= 1
    return nodes[0]


def build_from_proof(node: Node, proof: Iterable[ProofStep]) -> Node:
    """Rebuild the tree around a subtree from its inclusion proof, using placeholder nodes for the siblings."""
    for index, siblings in proof:
        sibling_nodes = tuple(map(Node, siblings))
        node = build_parent((*sibling_nodes[:index], node, *sibling_nodes[index:]))
    return node


def iter_proofs(
    node: Node, upper_proof: tuple[ProofStep, ...] = ()
) -> Iterator[tuple[ProofStep, ...]]:
    """Yield each leaf's inclusion proof up to ``node``, extended with ``upper_proof``, in left-to-right order."""
    if not node.children:
        yield upper_proof
    digests = [child.digest for child in node.children]
    for index, child in enumerate(node.children):
        yield from iter_proofs(
            child,
            (ProofStep(index, digests[:index] + digests[index + 1 :]), *upper_proof),
        )


def replace_leaf(node: Node, proof: Sequence[ProofStep], digest: str) -> Node:
    """Return a new version of the tree with the leaf identified by ``proof`` set to ``digest``."""
    if not proof:
        return Node(digest)
    index, children = proof[-1].place, node.children
    return build_parent(
        (
            *children[:index],
            replace_leaf(children[index], proof[:-1], digest),
            *children[index + 1 :],
        )
    )

"""A persistent binary Merkle tree. Updating a leaf creates a new version that shares all nodes outside its path.

Digests are lower-case hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests. An
unpaired node at the end of a level is hashed alone.
"""

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

# Whether a node is a left or right child. A node's `sides` lists this for the node and each ancestor, bottom-up.
LEFT, RIGHT = "L", "R"


class Node(NamedTuple):
    """A digest and its child nodes. A node without children is a leaf or represents a subtree stored elsewhere."""

    digest: str
    children: tuple = ()


def make_parent(children: Sequence[Node]) -> Node:
    """Create the parent of one or two child nodes."""
    return Node(
        sha256("".join([child.digest for child in children]).encode()).hexdigest(),
        tuple(children),
    )


def build(digests: Sequence[str], height: int) -> Node:
    """Build a tree of exactly the given height from at most `2**height` leaf digests."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(height):
        nodes = [make_parent(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    (root,) = nodes
    return root


def get_path_sides(leaf_index: int, height: int) -> str:
    """Return the bottom-up left/right path of the leaf at `leaf_index` in a tree of the given height."""
    return "".join(
        [RIGHT if leaf_index >> level & 1 else LEFT for level in range(height)]
    )


def build_tree_from_proof(node: Node, sides: str, siblings: Sequence[str]) -> Node:
    """Build a partial tree from `node` and the sibling digests in its Merkle proof, and return the root."""
    for side, sibling in zip(sides, siblings):
        sibling_nodes = [Node(sibling)] if sibling else []
        node = make_parent(
            [*sibling_nodes, node] if side == RIGHT else [node, *sibling_nodes]
        )
    return node


def get_ancestors(root: Node, sides: str) -> list[Node]:
    """Return a leaf's ancestors, from its parent up to the root."""
    path = [root]
    for side in reversed(sides):
        path.append(path[-1].children[side == RIGHT])
    return path[:-1][::-1]


def get_proof_siblings(root: Node, sides: str) -> list[str]:
    """Return a leaf's Merkle proof, bottom-up: each level's sibling digest, or an empty string if there is none."""
    parents = zip(sides, get_ancestors(root, sides))
    return [
        parent.children[side == LEFT].digest if len(parent.children) == 2 else ""
        for side, parent in parents
    ]


def replace_leaf(root: Node, sides: str, digest: str) -> Node:
    """Return a new version of the tree with one leaf replaced. Only its ancestors are copied; `root` is unchanged."""
    node = Node(digest)
    for side, parent in zip(sides, get_ancestors(root, sides)):
        node = make_parent(
            [parent.children[0], node]
            if side == RIGHT
            else [node, *parent.children[1:]]
        )
    return node

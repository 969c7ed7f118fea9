"""Pure-Python reference implementations of the prefix trie and the Merkle tree manifest."""

import hashlib
from collections import defaultdict
from collections.abc import Callable


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return one summary row per distinct conversation prefix. Each conversation is a list of ``(role, text)``."""
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        n_leaves = sum(child_leaves for child_leaves, _ in children) or 1
        saved_bytes = sum(child_bytes for _, child_bytes in children) + (
            len(ids) - 1
        ) * len(prefix[-1][1].encode() if prefix else b"")
        if prefix:
            children_by_prefix[prefix[:-1]].append((n_leaves, saved_bytes))
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(children),
                n_leaves,
                saved_bytes,
                sha256(terminal_ids),
            )
        )
    return sorted(nodes)


def leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(digests: list[str], proof_index: int = 0) -> tuple[str, list[str]]:
    """Return the ternary Merkle root of ``digests`` and the inclusion proof for the leaf at ``proof_index``."""
    siblings = []
    while len(digests) > 1:
        groups = [digests[start : start + 3] for start in range(0, len(digests), 3)]
        proof_index, position = divmod(proof_index, 3)
        siblings += groups[proof_index][:position] + groups[proof_index][position + 1 :]
        digests = [sha256(*group) for group in groups]
    return digests[0], siblings


def audit(docs: list[tuple], modify_row: Callable[[tuple], tuple]) -> list[tuple]:
    """Audit ``(doc_id, source, ...)`` rows, rebuilding the per-source and top-level trees for each modified row."""
    sources = sorted(
        {row[1] for row in docs},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_docs = sorted(
        docs, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    )
    groups = [[row for row in sorted_docs if row[1] == source] for source in sources]
    subroots = [fold([leaf(row) for row in group])[0] for group in groups]
    result = []
    for group_idx, group in enumerate(groups):
        leaves, (root, subroot_proof) = [leaf(row) for row in group], fold(
            subroots, group_idx
        )
        for row_idx, row in enumerate(group):
            new_subroot, leaf_proof = fold(
                [*leaves[:row_idx], leaf(modify_row(row)), *leaves[row_idx + 1 :]],
                row_idx,
            )
            new_root, _ = fold(
                [*subroots[:group_idx], new_subroot, *subroots[group_idx + 1 :]]
            )
            result.append(
                (
                    row[0],
                    leaves[row_idx],
                    subroots[group_idx],
                    root,
                    sha256(*leaf_proof, *subroot_proof),
                    new_root,
                )
            )
    return [(*row, row[3] == row[5]) for row in result]

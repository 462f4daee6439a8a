"""Per-block steps of alternating least squares (Hu, Koren and Volinsky, 2008).

Users and items are handled symmetrically. A block owns some *members* of one side, and each rating
links a member to a *partner* on the other. To solve for a member, its block needs the Gram matrix
of the entire other side and the *moments* of its partners: the sum of ``z z^T``, where ``z`` is a
partner's vector with a 1 appended.

Normally the partners' vectors are sent to the member's block. A *hot* member has too many ratings
for that, so its partners' blocks pre-aggregate the moments locally and send only the partial sums.

A Gram matrix is summed over one side's blocks. They send partial sums to the model's first block,
which distributes the total in ``forward_messages``. Models with few blocks use ``direct`` to skip
that step and send to every peer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicrec.models.arrays import downcast_integers, iter_padded_batches
from topicrec.models.blocks import Arrays, Inbox, Message, sum_by_id, route_messages

# Message types. Results use the name of their side as the type.
GIVEN = "given"
VECTORS = "vectors"
MOMENTS = "moments"
GRAM = "gram"
LOSS = "loss"
USER, ITEM = "user", "item"


def pack_block(entries: pa.Table) -> Arrays:
    """Build index arrays from a block's entries (id, partner, partner_block, sum_for_partner).

    An entry with a null partner only identifies a block that needs a hot member's vector. Returns:

    ids                          member ids in ascending order
    n_held, held_partners        each member's partner count and indices into the received vectors
    route_blocks, route_members  routing table of destination blocks for the member vectors
    hot_ids, hot_blocks          hot partners and the blocks that own them
    hot_starts, summed_members   members whose moments are summed for each hot partner
    """
    ids, members = np.unique(entries["id"].to_numpy(), return_inverse=True)
    entries = entries.append_column("member", pa.array(members))
    ratings = _to_sorted_arrays(
        entries.filter(entries["partner"].is_valid()), "member", "partner"
    )
    hot_ratings = _to_sorted_arrays(
        entries.filter(entries["sum_for_partner"]), "partner_block", "partner", "id"
    )
    hot_starts = np.sort(np.unique(hot_ratings["partner"], return_index=True)[1])
    outgoing = entries.filter(pc.invert(entries["sum_for_partner"]))
    routes = outgoing.group_by(
        ["partner_block", "member"], use_threads=False
    ).aggregate([])
    routes = _to_sorted_arrays(routes, "partner_block", "member")
    return {
        "ids": ids,
        "n_held": downcast_integers(np.bincount(ratings["member"], minlength=len(ids))),
        "held_partners": _compute_inbox_indices(
            ratings["partner"], ratings["partner_block"]
        ),
        "route_blocks": downcast_integers(routes["partner_block"]),
        "route_members": downcast_integers(routes["member"]),
        "hot_ids": hot_ratings["partner"][hot_starts],
        "hot_blocks": hot_ratings["partner_block"][hot_starts],
        "hot_starts": hot_starts,
        "summed_members": downcast_integers(hot_ratings["member"]),
    }


def _compute_inbox_indices(
    partners: np.ndarray, partner_blocks: np.ndarray
) -> np.ndarray:
    """Return each partner's index into the received vectors.

    Vectors arrive sorted by source block and then by id, so no search is needed.
    """
    distinct_ids, ranks = np.unique(partners, return_inverse=True)
    source_blocks = np.empty(len(distinct_ids), partner_blocks.dtype)
    source_blocks[ranks] = partner_blocks
    return downcast_integers(np.argsort(np.argsort(source_blocks, kind="stable")))[
        ranks
    ]


def _to_sorted_arrays(table: pa.Table, *sort_keys: str) -> Arrays:
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    return {name: table[name].to_numpy() for name in table.column_names}


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([vectors, np.ones(len(vectors))])
    return (augmented.T @ augmented).ravel()


def _send_to_partner_blocks(
    block: int, arrays: Arrays, vectors: np.ndarray
) -> Iterator[Message]:
    """Send member vectors to their partners' blocks, or aggregated moments for hot partners."""
    routed = arrays["route_members"]
    for message in route_messages(
        arrays["route_blocks"], block, VECTORS, routed, vectors[routed]
    ):
        # The receiver already knows the ids and their order, so send one flat row without ids.
        yield message._replace(ids=np.array([0]), values=message.values.reshape(1, -1))
    members_per_partner = np.split(arrays["summed_members"], arrays["hot_starts"])[1:]
    sums = np.array(
        [_compute_moments(vectors[members]) for members in members_per_partner]
    )
    yield from route_messages(
        arrays["hot_blocks"], block, MOMENTS, arrays["hot_ids"], sums
    )


def _send_gram(
    block: int, peers: range, direct: bool, vectors: np.ndarray
) -> Iterator[Message]:
    gram = vectors.T @ vectors
    for peer in peers if direct else peers[:1]:
        yield Message(peer, block, GRAM, np.arange(len(gram)), gram)


def _publish(
    block: int,
    arrays: Arrays,
    peers: range,
    direct: bool,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> Iterator[Message]:
    """Publish vectors and their Gram matrix to ``peers``. ``ids`` must be in ascending order."""
    yield from _send_gram(block, peers, direct, vectors)
    if not arrays:
        return
    member_vectors = vectors[np.searchsorted(ids, arrays["ids"])]
    if direct:
        yield from _send_to_partner_blocks(block, arrays, member_vectors)
    else:
        yield Message(block, block, GIVEN, arrays["ids"], member_vectors)


def forward_messages(
    block: int, arrays: Arrays, inbox: Inbox, peers: range
) -> Iterator[Message]:
    """Forward the aggregated Gram matrix and the vectors that were not published directly."""
    if partial_grams := inbox.pop(GRAM, None):
        rows, gram = sum_by_id(partial_grams)
        yield from (Message(peer, block, GRAM, rows, gram) for peer in peers)
    for message in inbox.pop(GIVEN, []):
        yield from _send_to_partner_blocks(block, arrays, message.values)
    for messages in inbox.values():
        yield from messages


def announce(
    block: int, arrays: Arrays, inbox: Inbox, peers: range, *, direct: bool
) -> Iterator[Message]:
    """Publish precomputed vectors to the other side's blocks (``peers``) as if just solved."""
    (message,) = inbox[GIVEN]
    return _publish(block, arrays, peers, direct, message.ids, message.values)


def resume(block: int, arrays: Arrays, inbox: Inbox) -> Iterator[Message]:
    """Send the item vectors from a checkpoint. Their Gram matrix has already been sent."""
    for message in inbox.pop(ITEM, []):
        yield from _send_to_partner_blocks(block, arrays, message.values[:, :-1])
    for messages in inbox.values():
        yield from messages


def _solve_batch(
    partners: np.ndarray, diagonals: np.ndarray, alpha: float
) -> np.ndarray:
    """Solve ``(diagonal + alpha * P^T P) x = (1 + alpha) * P^T 1`` for a stack of matrices P."""
    _, n_ratings, k = partners.shape
    if n_ratings >= k:
        lhs = alpha * (partners.mT @ partners)
        lhs[:, np.arange(k), np.arange(k)] += diagonals
        return (1 + alpha) * np.linalg.solve(lhs, partners.sum(axis=1)[:, :, None])[
            :, :, 0
        ]
    # Most members have fewer ratings than factors. The Woodbury identity reduces their system
    # to one equation per rating.
    scaled = partners / diagonals[:, None, :]
    lhs = np.eye(n_ratings) + alpha * (scaled @ partners.mT)
    return (1 + alpha) * (
        np.linalg.solve(lhs, np.ones(n_ratings))[:, None, :] @ scaled
    )[:, 0, :]


def _rotate_vectors(messages: list[Message], basis: np.ndarray) -> np.ndarray:
    """Rotate the received vectors into ``basis``, preserving order, and append a zero row."""
    received = [message.values.reshape(-1, len(basis)) for message in messages]
    rotated = np.zeros((sum(map(len, received)) + 1, len(basis)))
    end = 0
    for vectors in received:
        start, end = end, end + len(vectors)
        np.matmul(vectors, basis, out=rotated[start:end])
    return rotated


def _solve_members(
    arrays: Arrays, inbox: Inbox, reg: float, alpha: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each member's optimal vector, sum of partner vectors, and rating count."""
    gram = sum_by_id(inbox[GRAM])[1]
    k = len(gram)
    n_ratings = arrays["n_held"].astype(np.int64)
    ends = np.cumsum(n_ratings)

    # The Gram matrix is diagonal in its eigenbasis, as is the regularization term.
    eigenvalues, basis = np.linalg.eigh(gram)
    rotated = _rotate_vectors(inbox[VECTORS], basis)
    vectors, partner_sums = np.empty((2, len(n_ratings), k))
    for members, indices in iter_padded_batches(n_ratings):
        rows = np.where(indices < 0, indices, arrays["held_partners"][indices])
        partners = rotated.take(rows, axis=0)
        penalties = reg * n_ratings[members, None]
        vectors[members] = _solve_batch(partners, eigenvalues + penalties, alpha)
        partner_sums[members] = np.ones(indices.shape[1]) @ partners
    vectors = vectors @ basis.T
    partner_sums = partner_sums @ basis.T

    hot_ids, hot_sums = sum_by_id(inbox[MOMENTS]) if inbox[MOMENTS] else ([], [])
    for idx, sums in zip(
        np.searchsorted(arrays["ids"], hot_ids), hot_sums, strict=True
    ):
        # Ratings between two hot members are stored in the member's block, like regular ratings.
        partner_rows = arrays["held_partners"][ends[idx] - n_ratings[idx] : ends[idx]]
        moments = (sums + _compute_moments(rotated[partner_rows] @ basis.T)).reshape(
            k + 1, k + 1
        )
        partner_sums[idx], n_ratings[idx] = moments[k, :k], moments[k, k]
        lhs = gram + alpha * moments[:k, :k] + reg * n_ratings[idx] * np.eye(k)
        vectors[idx] = np.linalg.solve(lhs, (1 + alpha) * partner_sums[idx])
    return vectors, partner_sums, n_ratings


def solve(
    block: int,
    arrays: Arrays,
    inbox: Inbox,
    peers: range,
    *,
    direct: bool,
    side: str,
    reg: float,
    alpha: float,
    iteration: int,
    keep: bool,
) -> Iterator[Message]:
    """Solve for the member vectors that minimize the loss, and publish them.

    The block's partial loss is carried through all later steps. With ``keep``, the vectors are also
    carried to the end of the iteration, with their rating counts as the last column. Retained item
    vectors are sent later by ``resume``, so that a checkpoint stores each only once.
    """
    yield from inbox[LOSS]
    if side == ITEM:
        yield from inbox[USER]
    if not arrays:
        return

    vectors, partner_sums, n_ratings = _solve_members(arrays, inbox, reg, alpha)
    # At the optimum, the item error and regularization terms sum to (1 + alpha) * (1 - score) per
    # rating. User regularization accounts for the rest of the loss.
    if side == ITEM:
        loss = (1 + alpha) * (n_ratings.sum() - np.vdot(partner_sums, vectors))
    else:
        loss = reg * n_ratings @ np.square(vectors).sum(axis=1)
    yield Message(block, block, LOSS, np.array([iteration]), np.array([[loss]]))
    if keep:
        yield Message(
            block, block, side, arrays["ids"], np.column_stack([vectors, n_ratings])
        )
    if keep and side == ITEM:
        yield from _send_gram(block, peers, direct, vectors)
    else:
        yield from _publish(block, arrays, peers, direct, arrays["ids"], vectors)

"""Brute-force reference implementations of the models and metrics, using dense arrays and lists."""

from collections import defaultdict
from hashlib import md5

import numpy as np


def seeded_hash(*values):
    return int(md5(":".join(map(str, values)).encode()).hexdigest()[:8], 16)


def group_items_by_user(pairs):
    items_by_user = defaultdict(set)
    for user, item in pairs:
        items_by_user[user].add(item)
    return items_by_user


def build_rating_matrix(pairs, items=None):
    """Return the sorted users, the items (sorted by default) and the binary user-item matrix."""
    user_items = group_items_by_user(pairs)
    users, items = sorted(user_items), items or sorted({item for _, item in pairs})
    return (
        users,
        items,
        np.array([[float(item in user_items[u]) for item in items] for u in users]),
    )


def solve_factors(ratings, fixed_factors, settings):
    """Solve the regularized weighted least-squares problem for each row of ``ratings``."""
    factors = []
    for row in ratings:
        weighted = fixed_factors.T * (1 + settings.alpha * row)
        penalty = settings.reg * row.sum() * np.eye(settings.n_factors)
        factors.append(
            np.linalg.solve(weighted @ fixed_factors + penalty, weighted @ row)
        )
    return np.array(factors)


def als_loss(ratings, user_factors, item_factors, settings):
    errors = (1 + settings.alpha * ratings) * (
        ratings - user_factors @ item_factors.T
    ) ** 2
    sq_norms = ratings * np.add.outer(
        (user_factors**2).sum(axis=1), (item_factors**2).sum(axis=1)
    )
    return errors.sum() + settings.reg * sq_norms.sum()


def fit_als(pairs, settings):
    """Fit ALS and return the factors keyed by (side, id) and the loss after each iteration."""
    user_ids, item_ids, ratings = build_rating_matrix(pairs)
    components = range(settings.n_factors)
    init_hashes = [
        [seeded_hash(settings.seed, item, k) for k in components] for item in item_ids
    ]
    item_factors = np.array(init_hashes) / 2**32 - 0.5
    losses = []
    for _ in range(settings.iterations):
        user_factors = solve_factors(ratings, item_factors, settings)
        item_factors = solve_factors(ratings.T, user_factors, settings)
        losses.append(als_loss(ratings, user_factors, item_factors, settings))
    keys = [("user", u) for u in user_ids] + [("item", i) for i in item_ids]
    return dict(zip(keys, [*user_factors, *item_factors], strict=True)), losses


def top_items(user_factors, item_factors, n, exclude=()):
    """Return each user's top ``n`` (user, rank, item, score) rows. Factors are dicts keyed by id."""
    rows = []
    for user, vector in user_factors.items():
        scores = {
            i: float(np.float32(np.dot(vector, v))) for i, v in item_factors.items()
        }
        candidates = [item for item in item_factors if (user, item) not in exclude]
        top_n = sorted(
            candidates, key=lambda item, scores=scores: (-scores[item], item)
        )[:n]
        rows += [(user, rank, item, scores[item]) for rank, item in enumerate(top_n, 1)]
    return rows


def fit_lda(counts, vocab_size, settings):
    """Return topic mixtures by user, term probabilities (one row per term id) and perplexity."""
    user_ids, users = np.unique([user for user, _, _ in counts], return_inverse=True)
    _, terms, n = np.array(counts).T
    initial_topics = [
        seeded_hash(settings.seed, user, term) % settings.n_topics
        for user, term, _ in counts
    ]
    topic_counts = np.eye(settings.n_topics)[initial_topics] * n[:, None]

    def sum_counts_by(group_ids, n_groups):
        return np.column_stack(
            [np.bincount(group_ids, topic, n_groups) for topic in topic_counts.T]
        )

    def compute_term_probs():
        smoothed = sum_counts_by(terms, vocab_size) + settings.topic_prior - 1
        return smoothed / smoothed.sum(axis=0)

    for _ in range(settings.iterations):
        term_probs = compute_term_probs()[terms]
        weights = (sum_counts_by(users, len(user_ids)) + settings.doc_prior - 1)[
            users
        ] * term_probs
        topic_counts = weights * (n / weights.sum(axis=1))[:, None]

    mixtures = sum_counts_by(users, len(user_ids)) / np.bincount(users, n)[:, None]
    log_likelihood = n @ np.log(
        (mixtures[users] * compute_term_probs()[terms]).sum(axis=1)
    )
    mixtures_by_user = dict(zip(user_ids.tolist(), mixtures, strict=True))
    return mixtures_by_user, compute_term_probs(), np.exp(-log_likelihood / n.sum())


def sample_negatives(held_out, all_items, seed=43):
    """Sample negative items sequentially and return (user, draw, item) rows."""
    rows = []
    for user, positives in group_items_by_user(held_out).items():
        draws = (
            all_items[seeded_hash(seed, user, j) % len(all_items)]
            for j in range(len(all_items))
        )
        negatives = (
            (user, j, item) for j, item in enumerate(draws) if item not in positives
        )
        rows += [row for _, row in zip(positives, negatives, strict=False)]
    return rows


def auc(positive_scores, negative_scores):
    return np.mean(np.greater.outer(positive_scores, negative_scores))

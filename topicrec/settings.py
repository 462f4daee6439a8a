"""Job settings and their defaults."""

from dataclasses import dataclass

# Product categories included in the jobs: humanities, self-help, Korean literature,
# foreign literature and religion.
CATEGORIES = ("인문", "자기계발", "국내문학", "해외문학", "종교")


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(settings, name) <= 0:
            raise ValueError(f"{name} must be positive, not {getattr(settings, name)}")


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for implicit-feedback matrix factorization.

    Purchased user-item pairs have weight ``1 + alpha`` in the loss; all others have weight 1. Each
    factor vector's L2 penalty is ``reg`` times its rating count times its squared norm.
    """

    n_factors: int
    iterations: int
    reg: float
    alpha: float
    seed: int = 7

    def __post_init__(self) -> None:
        _require_positive(self, "n_factors", "iterations", "reg", "alpha")


GLOBAL_FACTOR_SETTINGS = FactorSettings(
    n_factors=30, iterations=20, reg=0.05, alpha=0.05
)
CLUSTER_FACTOR_SETTINGS = FactorSettings(
    n_factors=10, iterations=10, reg=0.01, alpha=0.01
)


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for latent Dirichlet allocation (LDA) fitted by expectation maximization.

    Training runs all ``iterations`` by default. Setting ``tolerance`` stops it early once the
    relative decrease in perplexity falls below that value. User cluster assignments can keep
    changing long after that point.
    """

    n_topics: int = 20
    iterations: int = 150
    tolerance: float = 0.0
    topic_prior: float = 1.1
    seed: int = 5

    def __post_init__(self) -> None:
        _require_positive(self, "n_topics", "iterations")
        if self.topic_prior <= 1:
            raise ValueError(f"topic_prior must exceed 1, not {self.topic_prior}")

    @property
    def doc_prior(self) -> float:
        """The standard document-topic prior (Griffiths and Steyvers, 2004), plus 1."""
        return 50 / self.n_topics + 1


@dataclass(frozen=True)
class HybridSettings:
    """Settings for the topic-clustered hybrid recommender."""

    topics: TopicSettings = TopicSettings()
    factors: FactorSettings = CLUSTER_FACTOR_SETTINGS
    clusters_per_user: int = 3
    candidates_per_cluster: int = 10
    list_length: int = 10

    def __post_init__(self) -> None:
        _require_positive(
            self, "clusters_per_user", "candidates_per_cluster", "list_length"
        )


@dataclass(frozen=True)
class HoldoutSettings:
    """Evaluation settings for the train/test split and the sampling of comparison items."""

    test_share: float = 0.1
    split_seed: int = 42
    draw_seed: int = 43

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

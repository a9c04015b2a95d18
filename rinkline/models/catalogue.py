"""Standard training recipes, hyperparameter grids and experiment definitions."""

from dataclasses import dataclass, replace
from enum import StrEnum
from itertools import product

from rinkline.models.learners import (
    MAX_TREE_DEPTH,
    Boosting,
    Forest,
    Learner,
    LinearBoosting,
    Logistic,
    Network,
    RandomBaseline,
)
from rinkline.models.sampling import NUM_NEIGHBOURS
from rinkline.models.training import InputMode, Recipe
from rinkline.operators.features import BASE_FEATURES

DISTANCE = ("shot_distance",)
ANGLE = ("shot_angle",)

LOGISTIC_RECIPES = {
    "distance": Recipe(Logistic(), DISTANCE),
    "angle": Recipe(Logistic(), ANGLE),
    "distance_angle": Recipe(Logistic(), DISTANCE + ANGLE),
}
BASELINE_RECIPES = {**LOGISTIC_RECIPES, "uniform": Recipe(RandomBaseline(), ())}

# The fixed tree counts are set where validation AUC plateaus; see the `boosting_validation_curves` job.
LOW_RATE_BOOSTING = Boosting(
    learning_rate=0.05, max_depth=10, subsample=0.5, trees=100, min_leaf_rows=100
)
STANDARD_BOOSTING = Boosting(learning_rate=0.2, max_depth=4, trees=40)
GEOMETRY_BOOSTING = Boosting(learning_rate=0.5, max_depth=3, trees=15)
EARLY_STOPPING_BOOSTING = Boosting(learning_rate=0.6, max_depth=4, min_improvement=0.01)
DEEP_BOOSTING = Boosting(learning_rate=0.2, max_depth=6, min_improvement=0.005)

BOOSTED_RECIPE = Recipe(LOW_RATE_BOOSTING, BASE_FEATURES)
BALANCED_BOOSTED_RECIPE = Recipe(STANDARD_BOOSTING, rebalance_neighbours=NUM_NEIGHBOURS)
GEOMETRY_BOOSTED_RECIPE = Recipe(GEOMETRY_BOOSTING, DISTANCE + ANGLE)
FOREST_RECIPE = Recipe(Forest())
NETWORK_RECIPE = Recipe(Network(), inputs=InputMode.SCALED)
RECIPES_BY_FAMILY = {
    "boosting": Recipe(STANDARD_BOOSTING),
    "forest": FOREST_RECIPE,
    "network": NETWORK_RECIPE,
    "logistic": Recipe(Logistic()),
}
SERVABLE_RECIPES = {
    "logistic-extra": Recipe(Logistic()),
    "boosted-early": Recipe(EARLY_STOPPING_BOOSTING),
}

GRID_LEARNING_RATES = (1.0, 0.1, 0.05)
GRID_BOOSTING_ROUNDS = 30


def with_num_trees(recipe: Recipe, num_trees: int) -> Recipe:
    return replace(recipe, learner=replace(recipe.learner, trees=num_trees))


def with_max_rows(recipe: Recipe, max_rows: int | None) -> Recipe:
    """Limit a forest recipe to a training sample of about `max_rows` rows. Other recipes are returned unchanged."""
    is_forest = isinstance(recipe.learner, Forest)
    return (
        replace(recipe, learner=replace(recipe.learner, max_rows=max_rows))
        if is_forest
        else recipe
    )


def build_boosting_grid(
    num_rounds: int = GRID_BOOSTING_ROUNDS,
) -> dict[tuple[str, float, int, float], Learner]:
    """Build candidates keyed by booster type, learning rate, depth and subsample, each with `num_rounds` rounds."""
    tree_candidates = {
        ("tree", rate, depth, subsample): Boosting(
            rate, depth, subsample, trees=num_rounds, min_leaf_rows=100
        )
        for rate, depth, subsample in product(
            GRID_LEARNING_RATES, (3, 10, 18), (0.5, 1.0)
        )
    }
    return tree_candidates | {
        ("linear", rate, 0, 1.0): LinearBoosting(rate, num_rounds)
        for rate in GRID_LEARNING_RATES
    }


# Spark limits tree depth to MAX_TREE_DEPTH, so all three depths produce the same forest.
FOREST_GRID = {
    (depth, min_leaf_rows): Forest(min(depth, MAX_TREE_DEPTH), min_leaf_rows)
    for depth, min_leaf_rows in product((30, 40, 50), (50, 100, 250))
}

LEARNING_RATE_GRID = {
    (rate,): replace(EARLY_STOPPING_BOOSTING, learning_rate=rate)
    for rate in (0.16, 0.18, 0.2, 0.22, 0.4, 0.6)
}

LEARNING_RATE_DEPTH_GRID = {
    (rate, depth): Boosting(rate, min(depth, MAX_TREE_DEPTH), min_improvement=0.005)
    for rate, depth in product((0.2, 0.4, 0.6), (30, 50, 75))
}

FINE_TUNING_LEARNING_RATES = (0.16, 0.18, 0.2, 0.22)
WEIGHT_DECAY_VALUES = tuple(10 ** (step / 2 - 1) for step in range(5))


def get_tuning_candidates(learner: Learner) -> tuple[Learner, ...]:
    """Return fine-tuning candidates that vary the most important hyperparameter of the learner's model family."""
    match learner:
        case Boosting():
            return tuple(
                replace(learner, learning_rate=rate)
                for rate in FINE_TUNING_LEARNING_RATES
            )
        case Forest():
            return tuple(
                replace(learner, min_leaf_rows=min_leaf_rows)
                for min_leaf_rows in (50, 100, 250)
            )
        case Network():
            return tuple(
                replace(learner, hidden_units=units) for units in (50, 100, 150)
            )
    return (learner,)


class FeatureSelection(StrEnum):
    """Feature selection method that an experiment applies to its recipe."""

    NONE = "none"
    INFORMATION = "mutual_information"
    FORWARD = "forward"


@dataclass(frozen=True)
class Experiment:
    """A recipe with optional feature selection and cross-validation over the learner `candidates`.

    If `shortlist` is set, forward selection only considers that many top features by mutual information.
    """

    family: str
    recipe: Recipe
    selection: FeatureSelection = FeatureSelection.NONE
    candidates: tuple[Learner, ...] = ()
    shortlist: int | None = None


_REDUCED_RATE_BOOSTING = replace(STANDARD_BOOSTING, learning_rate=0.16)

EXPERIMENTS = (
    Experiment("forest", Recipe(Forest(), BASE_FEATURES)),
    Experiment("forest", Recipe(Forest())),
    Experiment("forest", Recipe(Forest()), FeatureSelection.INFORMATION),
    Experiment("network", Recipe(Network(50), inputs=InputMode.SCALED)),
    Experiment("network", Recipe(Network(100), inputs=InputMode.SCALED)),
    Experiment("network", Recipe(Network(150), inputs=InputMode.SCALED)),
    Experiment(
        "network", Recipe(Network(100), inputs=InputMode.SCALED, rebalance_neighbours=4)
    ),
    Experiment("network", Recipe(Network(100), inputs=InputMode.COMPONENTS)),
    Experiment("early_stopping", Recipe(EARLY_STOPPING_BOOSTING, BASE_FEATURES)),
    Experiment("early_stopping", Recipe(EARLY_STOPPING_BOOSTING)),
    Experiment(
        "early_stopping", Recipe(EARLY_STOPPING_BOOSTING, rebalance_neighbours=3)
    ),
    Experiment("steady_boosting", Recipe(_REDUCED_RATE_BOOSTING, BASE_FEATURES)),
    Experiment("steady_boosting", Recipe(_REDUCED_RATE_BOOSTING)),
    Experiment("steady_boosting", Recipe(STANDARD_BOOSTING, rebalance_neighbours=3)),
    Experiment(
        "steady_boosting",
        Recipe(STANDARD_BOOSTING),
        FeatureSelection.FORWARD,
        get_tuning_candidates(STANDARD_BOOSTING),
        shortlist=10,
    ),
    Experiment(
        "deep_boosting",
        Recipe(DEEP_BOOSTING, rebalance_neighbours=4),
        candidates=(*LEARNING_RATE_DEPTH_GRID.values(),),
    ),
    Experiment("deep_boosting", Recipe(DEEP_BOOSTING, BASE_FEATURES)),
    Experiment(
        "deep_boosting", Recipe(DEEP_BOOSTING, BASE_FEATURES, rebalance_neighbours=4)
    ),
    Experiment("deep_boosting", Recipe(DEEP_BOOSTING, rebalance_neighbours=4)),
    Experiment("deep_boosting", Recipe(DEEP_BOOSTING)),
    Experiment(
        "deep_boosting", Recipe(DEEP_BOOSTING, BASE_FEATURES, rebalance_neighbours=4)
    ),
    Experiment("slow_boosting", BOOSTED_RECIPE),
)

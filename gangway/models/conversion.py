"""A Markov chain model of visits that estimates the conversion probability of each page."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from gangway.functions.urls import CONFIRMATION_PAGE, SITE_PAGES
from gangway.operators.visits import EXIT, OTHER, START
from gangway.sources.folders import materialize

_STATES = (START, *SITE_PAGES, OTHER, EXIT)


def _solve_absorbing_chain(
    transition_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's probability of reaching the confirmation page and its expected steps to absorption."""
    target_index = _STATES.index(CONFIRMATION_PAGE)
    identity = np.eye(len(_STATES))
    transient_matrix = transition_matrix * (1 - identity[:, [target_index]])
    expected_visits = np.linalg.inv(identity - transient_matrix)
    expected_visits[target_index] = identity[target_index]
    # The inverse has floating-point error, so use graph reachability to identify zero probabilities.
    can_reach_target = np.linalg.matrix_power(
        identity + transient_matrix > 0, len(_STATES)
    )[:, target_index]
    probabilities = np.where(
        can_reach_target, expected_visits[:, target_index].clip(0, 1), 0
    )
    return probabilities, expected_visits @ transient_matrix.any(axis=1)


def compute_conversion_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each page's conversion probability (`chance`) and the `expected_moves` until confirmation or exit.

    The log is already aggregated into a transition matrix over the site's thirteen states, so the
    absorbing chain is solved in closed form, which accounts for paths of any length.
    """
    transitions = materialize(transitions, "transitions")
    transition_matrix = np.zeros((len(_STATES), len(_STATES)))
    for row in transitions.collect():
        transition_matrix[_STATES.index(row.from_page), _STATES.index(row.to_page)] = (
            row.share
        )

    state_index = array_position(lit(list(_STATES)), col("page")).cast("int")
    probability, expected_moves = (
        element_at(lit(values.tolist()), state_index)
        for values in _solve_absorbing_chain(transition_matrix)
    )
    pages = transitions.selectExpr("from_page AS page").distinct()
    return pages.withColumns({"chance": probability, "expected_moves": expected_moves})

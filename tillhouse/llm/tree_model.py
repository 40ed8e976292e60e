"""A conditional random field (CRF) over DOM trees, with exact sum-product inference.

Each node has one of four states: article (the innermost container of all content), frame (an
ancestor of the article), content (within the article) or boilerplate. Node potentials are
log-linear in the node's features, and learned edge potentials couple parent and child states.
Evidence on one node, such as the name of a comment section, therefore propagates down to the plain
paragraphs below it, and their combined evidence propagates back up.

Message passing runs level by level, upward and then downward, vectorised over all trees in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from tillhouse.llm.descent import minimize_lbfgs

STATES = BOILERPLATE, CONTENT, ARTICLE, FRAME = range(4)


class Trees:
    """A forest stored as parent indices (-1 for roots), with non-root nodes grouped by depth."""

    def __init__(self, parents: ArrayLike, depths: ArrayLike):
        self.parents = np.asarray(parents)
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depths)))[1:-1]

    def totals(self, values: ArrayLike) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = np.array(values, np.float64)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals


@dataclass(frozen=True)
class Evidence:
    """Model input with one row of ``features`` per node. Subtrees without text are ignored.

    Only container nodes can be labelled article or frame; a paragraph, for example, cannot.
    """

    trees: Trees
    features: np.ndarray
    is_container: np.ndarray
    has_text: np.ndarray

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive each node's state from the content labels of the text blocks."""
        parents = self.trees.parents
        n_content = self.trees.totals(is_content)
        states = np.where(
            n_content > 0, np.where(parents < 0, ARTICLE, CONTENT), BOILERPLATE
        )
        for nodes in self.trees.levels:
            parent_ids = parents[nodes]
            has_all_content = (states[parent_ids] == ARTICLE) & (
                n_content[nodes] == n_content[parent_ids]
            )
            article_nodes = nodes[has_all_content & self.is_container[nodes]]
            states[article_nodes], states[parents[article_nodes]] = ARTICLE, FRAME
        return states


class Beliefs(NamedTuple):
    """Node marginals, expected edge counts per state pair, and the log partition function."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_total: float


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF with log potentials for (feature, state) and (parent state, child state) pairs."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        evidence: Evidence,
        is_content: np.ndarray,
        steps: int = 200,
        l2_penalty: float = 0.03,
    ) -> TreeModel:
        """Fit the weights by maximising the L2-regularised log-likelihood of the labels."""
        trees = evidence.trees
        features = evidence.features
        targets = np.eye(len(STATES))[evidence.states(is_content)]
        children = np.flatnonzero(evidence.has_text & (trees.parents >= 0))
        observed_pairs = targets[trees.parents[children]].T @ targets[children]
        observed = np.vstack([features.T @ targets, observed_pairs]).ravel()

        def build_model(weights: np.ndarray) -> TreeModel:
            return cls(*np.split(weights.reshape(-1, len(STATES)), [features.shape[1]]))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, pair_counts, log_partition = build_model(weights).infer(evidence)
            expected = np.vstack([features.T @ marginals, pair_counts]).ravel()
            loss = (
                log_partition - observed @ weights + l2_penalty * weights @ weights / 2
            )
            return loss, expected - observed + l2_penalty * weights

        return build_model(minimize_lbfgs(objective, observed + 10, steps))

    def infer(self, evidence: Evidence) -> Beliefs:
        parents = evidence.trees.parents
        edge_potentials = np.exp(self.edge_weights)
        levels = [nodes[evidence.has_text[nodes]] for nodes in evidence.trees.levels]
        # Inside scores per state, in log space: node potential times the messages from children.
        inside = self.node_weights.T @ evidence.features.T
        inside[ARTICLE:] += np.where(evidence.is_container, 0, -np.inf)
        upward_pass = []
        for nodes in reversed(levels):
            inside_probs, log_scale = _normalise_log_weights(inside.take(nodes, axis=1))
            message = edge_potentials @ inside_probs
            for state, log_message in zip(STATES, np.log(message) + log_scale):
                np.add.at(inside[state], parents[nodes], log_message)
            upward_pass.append((nodes, inside_probs, message))

        marginals = np.zeros_like(inside)
        pair_counts = np.zeros_like(edge_potentials)
        marginals[:, parents < 0], log_partitions = _normalise_log_weights(
            inside[:, parents < 0]
        )
        for nodes, inside_probs, message in reversed(upward_pass):
            # The downward message is the parent's belief divided by this child's upward message.
            outside = marginals.take(parents[nodes], axis=1) / message
            marginals[:, nodes] = inside_probs * (edge_potentials.T @ outside)
            pair_counts += edge_potentials * (outside @ inside_probs.T)
        return Beliefs(marginals.T, pair_counts, log_partitions.sum())


def _normalise_log_weights(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each column."""
    column_max = log_weights.max(axis=0)
    weights = np.exp(log_weights - column_max)
    totals = weights.sum(axis=0)
    return weights / totals, column_max + np.log(totals)

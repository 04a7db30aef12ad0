"""Reading fitted decision trees of Spark's ensembles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A binary tree as arrays by node; node 0 is the root and a leaf has feature -1.

    A row goes left when its value is at most the threshold.
    """
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray


def read_tree(model) -> Tree:
    """The structure of one fitted tree (numeric features only)."""
    rows: list[list] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([-1, 0.0, -1, -1, node.prediction()])
        if node.getClass().getSimpleName() != "LeafNode":
            rows[at][:2] = [node.split().featureIndex(), node.split().threshold()]
            rows[at][2] = add(node.leftChild())
            rows[at][3] = add(node.rightChild())
        return at

    add(model._call_java("rootNode"))
    return Tree(*(np.array(column) for column in zip(*rows)))


def evaluate(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """Prediction of each row of a feature matrix."""
    at = np.zeros(len(rows), np.int64)
    while True:
        inner = np.flatnonzero(tree.feature[at] >= 0)
        if not len(inner):
            return tree.prediction[at]
        node = at[inner]
        goes_left = rows[inner, tree.feature[node]] <= tree.threshold[node]
        at[inner] = np.where(goes_left, tree.left[node], tree.right[node])

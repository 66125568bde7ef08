"""Turn fitted Spark ML trees into Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One test of a path: feature index, threshold, and whether the value must be at most the threshold.
Condition = tuple[int, float, bool]
Rule = tuple[Condition, ...]


def _is_leaf(node) -> bool:
    return node.subtreeDepth() == 0


def node_rules(tree) -> set[Rule]:
    """The path to every node below the root, as a conjunction with one bound per feature and side."""
    rules: set[Rule] = set()

    def walk(node, path: dict[tuple[int, bool], float]) -> None:
        if path:
            rules.add(tuple(sorted((f, t, below) for (f, below), t in path.items())))
        if not _is_leaf(node):
            feature, threshold = node.split().featureIndex(), node.split().threshold()
            walk(node.leftChild(), path | {(feature, True): threshold})
            walk(node.rightChild(), path | {(feature, False): threshold})

    walk(tree._call_java("rootNode"), {})
    return rules


def rule_column(rule: Rule, features: Sequence[Column]) -> Column:
    """1.0 where all conditions hold, else 0.0."""
    tests = [features[f] <= t if below else features[f] > t for f, t, below in rule]
    return F.when(reduce(Column.__and__, tests), 1.0).otherwise(0.0)


def tree_column(tree, features: Sequence[Column]) -> Column:
    """The tree's prediction as nested conditions."""
    def build(node) -> Column:
        if _is_leaf(node):
            return F.lit(float(node.prediction()))
        test = features[node.split().featureIndex()] <= node.split().threshold()
        return F.when(test, build(node.leftChild())).otherwise(build(node.rightChild()))

    return build(tree._call_java("rootNode"))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

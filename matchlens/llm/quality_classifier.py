"""A quality score made of a few weighted rules, learned from labelled documents and run as column expressions."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.quality_rules import labelled_sample
from matchlens.llm.text_statistics import SHARES, document_statistics


@dataclass
class RuleModel:
    """Weighted rules; a rule is a tuple of conditions (statistic, at most, threshold) that hold together."""

    intercept: float
    rules: dict[tuple, float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of label 1, as an expression over the columns of ``document_statistics``."""
        total = reduce(add, (F.when(condition(rule), F.lit(w)).otherwise(0.0) for rule, w in self.rules.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def condition(rule: tuple) -> Column:
    return reduce(and_, (F.col(name) <= limit if low else F.col(name) > limit for name, low, limit in rule))


def tree_rules(node, path: tuple = ()) -> list[tuple]:
    """The conditions on the way to every node below the root of a fitted tree."""
    found = [tuple(sorted(path))] if path else []
    if node.subtreeDepth() == 0:
        return found
    split = node.split()
    step = (SHARES[split.featureIndex()], split.threshold())
    return found + tree_rules(node.leftChild(), (*path, (step[0], True, step[1]))) + tree_rules(node.rightChild(), (*path, (step[0], False, step[1])))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> RuleModel:
    """Learn rules from at most ``sample_rows`` labelled documents.

    A random forest proposes conjunctions of limits on text statistics.  A logistic regression with an L1 penalty
    weighs them and leaves most at 0.  With one label only, or none, the model is a constant.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    sample = document_statistics(labelled_sample(docs, labels, sample_rows), ["quality"]).select("quality", *SHARES)
    sample = sample.repartition(4).checkpoint()
    counts = {x["quality"]: x["count"] for x in sample.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -4.0, 1: 4.0}[min(counts)] if counts else 0.0)
    vectors = VectorAssembler(inputCols=SHARES, outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, maxBins=64, seed=7).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())))
    if not rules:
        return RuleModel({False: -1.0, True: 1.0}[counts[1] > counts[0]])
    held = sample.select("quality", *(F.when(condition(rule), 1.0).otherwise(0.0).alias(f"r{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("quality", "features").persist()
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    held.unpersist()
    return RuleModel(float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w})


def classify_quality(docs: DataFrame, model: RuleModel, keep: list[str] | None = None) -> DataFrame:
    """Score every text: doc_id, the columns named in ``keep``, score (0 to 1) and predicted (1 from 0.5 up).

    A null or empty text is scored like a text without words.
    """
    scored = document_statistics(docs, keep).withColumn("score", model.score())
    return scored.select("doc_id", *(keep or []), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

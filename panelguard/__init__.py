"""panelguard: find contaminated laboratory panels with Spark.

The library cleans, standardizes and splits eight-analyte chemistry panels,
augments them with synthetic rows from Gaussian mixtures and adversarial
generators, fits and tunes logistic, tree, forest, boosted and neural
classifiers, and reports diagnostic metrics, all as DataFrame operators that
run on a Spark cluster.
"""

ANALYTES = ["bun", "ca", "cl", "co2", "cret", "glu", "k", "na"]

__all__ = ["ANALYTES"]

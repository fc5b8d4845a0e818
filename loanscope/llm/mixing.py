"""Mix documents so that their domains' expected token totals match target weights.

A Bernoulli naive Bayes model, learned from labelled documents, gives every
document a probability for each domain instead of one domain. Document rates
start at 1 and follow the projected gradient of the squared distance between the
domains' expected totals and their targets; they never fall below 0. The gradient
reaches a document only through its probabilities, so a round is one sum over the
corpus. All of it is built-in column functions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.line_quality import SPACE
from loanscope.llm.staging import staged

# Labelled documents that the model learns from, at most about.
MAX_LABELLED = 20_000
# Words per domain that tell it best from the others; only they are looked up.
TELLING_WORDS = 100
MAX_ROUNDS = 30
TOLERANCE = 1e-4


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens``, its number of words, and ``features`` in place of ``text``.

    Features are the text's distinct lower-case words, and three traits in steps of a tenth.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.lower(text)
    for gap in SPACE[1:]:
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))  # splits at one character are cheap
    size = F.greatest(F.lit(1), F.length(text))

    def trait(name: str, part: Column) -> Column:
        return F.concat(F.lit(f" {name} "), F.least(F.lit(9), F.floor(10 * part)).cast("string"))

    # Words and distinct words are columns of their own, so that each is computed once.
    split = docs.withColumn("words", F.array_remove(F.split(spaced, " "), "")).withColumns({
        "tokens": F.size("words").cast("bigint"), "distinct": F.array_distinct("words")})
    return split.withColumn("features", F.concat("distinct", F.array(
        trait("symbols", F.regexp_count(text, F.lit("[#*$%&|<>!]")) * 2 / size),
        trait("capitals", F.regexp_count(text, F.lit("[A-Z]")) / size),
        trait("new words", F.size("distinct") / F.greatest(F.lit(1), "tokens"))))).drop(
        "text", "words", "distinct")


class DomainModel:
    """Naive Bayes over the features that tell the domains apart best."""

    def __init__(self, docs: DataFrame, labelled: DataFrame, domains: list[str],
                 max_labelled: int = MAX_LABELLED):
        """``labelled`` holds ``doc_id`` and ``domain``; other domains than ``domains`` are ignored."""
        self.domains = domains
        labelled = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
        share = min(1.0, max_labelled / max(1, labelled.count()))
        picked = labelled.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(10_000)) < math.ceil(10_000 * share))
        known = staged(with_features(docs.select("doc_id", "text").join(picked, "doc_id")).select(
            "domain", "features"), "labelled")
        totals = dict(known.groupBy("domain").count().collect())
        self.totals = [totals.get(d, 0) + 1 for d in domains]
        every = sum(self.totals)
        counts = staged(known.select("domain", F.explode("features").alias("feature")).groupBy(
            "feature").agg(*(F.sum((F.col("domain") == d).cast("int")).alias(f"n{i}")
                             for i, d in enumerate(domains))), "feature-counts")
        self.present: dict[str, list[float]] = {}
        for i, total in enumerate(self.totals):
            # How much surer a document's domain is for having the feature, over all documents.
            here = (F.col(f"n{i}") + 0.5) / (total + 1)
            others = (sum(F.col(f"n{j}") for j in range(len(domains)) if j != i) + 0.5) / (
                every - total + 1)
            gain = F.abs(here * F.log(here / others) + (1 - here) * F.log((1 - here) / (1 - others)))
            for row in counts.orderBy(F.desc(gain), "feature").limit(TELLING_WORDS).collect():
                self.present[row["feature"]] = [(row[f"n{j}"] + 0.5) / (t + 1)
                                                for j, t in enumerate(self.totals)]

    def posteriors(self, features: Column) -> Column:
        """Probabilities of the domains for a row's features, in the domains' order."""
        names = sorted(self.present)

        def shares(found: Column) -> Column:
            scores = []
            for i, total in enumerate(self.totals):
                p = {name: self.present[name][i] for name in names}
                start = math.log(total / sum(self.totals)) + sum(math.log(1 - x) for x in p.values())
                gains = F.map_from_arrays(F.lit(names).cast("array<string>"), F.lit(
                    [math.log(p[x] / (1 - p[x])) for x in names]).cast("array<double>"))
                each = F.transform(found, lambda f: gains[f])
                scores.append(F.aggregate(each, F.lit(start), lambda a, x: a + x))
            # Each domain's share of the likelihoods, without a power that could overflow.
            return F.element_at(F.transform(F.array(F.array(*scores)), lambda s: F.transform(
                s, lambda x: 1 / F.aggregate(s, F.lit(0.0), lambda a, y: a + F.exp(
                    F.least(F.lit(700.0), y - x))))), 1)

        # The one-element array names the words found, so that a text is read once.
        found = F.array_intersect(features, F.lit(names).cast("array<string>"))
        return F.element_at(F.transform(F.array(found), shares), 1)


def _rate(chances: Column, steps: list[list[float]]) -> Column:
    """A document's rate after all gradient steps, each followed by the projection to 0 or more."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.lit([x for step in steps for x in step]).cast("array<double>")
    n = len(steps[0])
    dots = F.transform(F.sequence(F.lit(0), F.lit(len(steps) - 1)), lambda k: sum(
        (F.get(chances, F.lit(i)) * F.get(moves, k * n + i) for i in range(n)), F.lit(0.0)))
    return F.aggregate(dots, rate, lambda r, d: F.greatest(F.lit(0.0), r - d))


class Mixture:
    """A domain model and the gradient steps that turn its probabilities into rates."""

    def __init__(self, docs: DataFrame, labelled: DataFrame, weights: dict[str, float],
                 anchor: str | None = None):
        """Fit rates to ``weights``, each domain's share of the tokens.

        ``docs`` needs ``doc_id`` and ``text``, ``labelled`` ``doc_id`` and ``domain``. The
        targets add up to the corpus's own size or, with ``anchor``, to the size at
        which that domain keeps its tokens.
        """
        domains, n = list(weights), len(weights)
        self.model = DomainModel(docs, labelled, domains)
        self.steps: list[list[float]] = []
        self.scored = staged(with_features(docs.select("doc_id", "text")).select(
            "doc_id", "tokens", self.model.posteriors(F.col("features")).alias("posteriors")),
            "posteriors")
        p, target, last = F.col("posteriors"), None, math.inf
        for _ in range(MAX_ROUNDS):
            free = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
            sums = self.scored.withColumn("rate", _rate(p, self.steps)).agg(
                *(F.sum(F.col("rate") * F.col("tokens") * p[i]) for i in range(n)),
                *(F.sum(free * p[i] * p[j]) for i in range(n) for j in range(n))).first()
            if sums[0] is None:
                return
            have = np.array(sums[:n], float)
            if target is None:
                shares = np.array(list(weights.values()), float) / sum(weights.values())
                at = domains.index(anchor) if anchor else None
                target = shares * (have[at] / shares[at] if anchor else have.sum())
            # Done, or as near as rates of 0 or more can get.
            apart = float(np.abs(have - target).max() / max(1.0, target.sum()))
            if apart <= TOLERANCE or apart > 0.99 * last:
                return
            last = apart
            # The domains' overlap scales the step, as a plain step would take many rounds.
            overlap = np.array(sums[n:], float).reshape(n, n)
            overlap += np.eye(n) * (1e-6 * np.trace(overlap) + 1e-9)
            self.steps.append(np.linalg.solve(overlap, have - target).tolist())


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float],
                   anchor: str | None = None) -> DataFrame:
    """How often to take each document so that domains get their share of the tokens.

    See ``Mixture`` for the arguments. Returns ``doc_id``, ``tokens``, ``posteriors`` and
    ``rate`` (0 or more), one row per input row. A null text has no words;
    without any labels, all domains are equally likely. Other columns are ignored.
    """
    mixture = Mixture(docs, labelled, weights, anchor)
    return mixture.scored.withColumn("rate", _rate(F.col("posteriors"), mixture.steps))


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float],
        anchor: str | None = None, slack: float = 0.05) -> DataFrame:
    """``docs`` with every row taken as often as its rate says, all columns kept.

    The whole part of a rate gives copies for certain, the rest with that chance,
    by the document's id alone. A rate up to ``slack`` below a whole number counts as
    that number, so rows that belong to a kept domain beyond doubt all stay.
    """
    rates = document_rates(docs, labelled, weights, anchor)
    chance = F.pmod(F.xxhash64("_doc", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    copies = staged(rates.groupBy(F.col("doc_id").alias("_doc")).agg(F.max("rate").alias("rate"))
                    .select("_doc", F.floor(F.col("rate") + slack + chance * (1 - slack)).cast(
                        "int").alias("_copies")), "copies").where("_copies > 0")
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_doc"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from quality and toxicity labels; rows lacking one are left out."""
    return labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", F.when(
        F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor").alias(
        "domain"))

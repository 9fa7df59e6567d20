"""Accuracies of voters without known answers, estimated by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 100
GOOD = "good"
# What is assumed before any vote is seen, worth PRIOR_ROWS rows for every voter: it passes good rows
# and those with a defect that it does not look for, and misses some of those that it does.
PRIOR_ROWS = 10
PASS_GOOD, PASS_OTHER, PASS_OWN = 0.95, 0.9, 0.4


@dataclass(frozen=True)
class VoteModel:
    """Shares of good rows and of each kind of defect, and how often every voter passes them.

    Rows of ``passes`` follow ``kinds``, of which the first is ``GOOD``.
    """

    kinds: tuple[str, ...]
    shares: np.ndarray
    passes: np.ndarray

    def posteriors(self, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Probability of every kind (column) given good and bad votes (1 where cast) of each row."""
        odds = np.log(self.shares) + good @ np.log(self.passes).T + bad @ np.log(1 - self.passes).T
        weights = np.exp(odds - odds.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def share(self, kind: str) -> float:
        return float(self.shares[self.kinds.index(kind)])

    def probability(self, votes: Sequence[Column], kind: str = GOOD) -> Column:
        """Posterior probability of a kind as a column over boolean vote columns; null abstains."""
        chosen = self.kinds.index(kind)

        def odds_against(other: int) -> Column:
            parts = [F.when(v, F.lit(log(a / b))).when(~v, F.lit(log((1 - a) / (1 - b)))).otherwise(F.lit(0.0))
                     for v, a, b in zip(votes, self.passes[other].tolist(), self.passes[chosen].tolist())]
            return reduce(Column.__add__, parts, F.lit(log(self.shares[other] / self.shares[chosen])))

        others = [F.exp(odds_against(k)) for k in range(len(self.kinds)) if k != chosen]
        return F.lit(1.0) / reduce(Column.__add__, others, F.lit(1.0))


def fit_votes(patterns: Sequence[tuple[Sequence[bool | None], int]],
              kinds: Mapping[str, Sequence[int]], voters: int | None = None) -> VoteModel:
    """Fit the model to vote patterns and the number of rows with each.

    A row is good or has one of several ``kinds`` of defects, each named with
    the voters that look for it.  Voters are independent given the kind.  The
    first guess follows the bad votes; each round re-estimates from the current
    posteriors how often every voter passes rows of every kind.  A voter that
    calls rows bad which its companions pass loses weight, and its lone vote
    no longer condemns a row.  Without rows, which need ``voters`` to be given,
    the model is what is assumed beforehand.
    """
    names = (GOOD, *kinds)
    voters = len(patterns[0][0]) if voters is None else voters
    good, bad = (np.array([[v is side for v in votes] for votes, _ in patterns], float).reshape(len(patterns), voters)
                 for side in (True, False))
    rows = np.array([n for _, n in patterns], float)[:, None]
    assumed = np.array([[PASS_GOOD] * voters, *(
        [PASS_OWN if v in own else PASS_OTHER for v in range(voters)] for own in kinds.values())])
    guess = np.column_stack([np.where(bad.any(axis=1), 0.2, 0.95), *(
        bad[:, list(own)].sum(axis=1) + 0.05 / len(kinds) for own in kinds.values())])
    posterior = guess / guess.sum(axis=1, keepdims=True)
    before = np.array([PRIOR_ROWS, *[1] * len(kinds)], float)
    for _ in range(ROUNDS):
        weight = posterior * rows
        shares = (weight.sum(axis=0) + before) / (rows.sum() + before.sum())
        passed, failed = weight.T @ good, weight.T @ bad
        model = VoteModel(names, shares, (passed + PRIOR_ROWS * assumed) / (passed + failed + PRIOR_ROWS))
        posterior = model.posteriors(good, bad)
    return model


def fit_vote_columns(rows: DataFrame, votes: Sequence[str], kinds: Mapping[str, Sequence[str]]) -> VoteModel:
    """Fit to all rows; only the distinct patterns, at most 3 per voter multiplied, are read."""
    return fit_votes([(tuple(r[:-1]), r[-1]) for r in rows.groupBy(*votes).count().collect()],
                     {kind: [list(votes).index(v) for v in own] for kind, own in kinds.items()}, len(votes))

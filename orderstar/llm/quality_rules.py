"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule rejects documents whose measure (for example symbols per word character) reaches a
cutoff.  Cutoffs are learnt per stratum, here the language, from labelled documents in two
parts.  The first part lays a path of ever stricter cutoffs for all rules together.  The second,
held-out part certifies the path step by step: an exact binomial (Clopper-Pearson) bound on the
share of good documents that any of the rules rejects must stay within the allowed risk.  The
first failure ends the path, so its steps need no correction among themselves; the error level
is divided over the strata.  Among certified steps the one that best separates good from bad
documents applies.  A stratum with too few examples to certify anything is left to the fixed
rules.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import stored
from orderstar.llm.text_statistics import counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_FALSE_REJECTION = 0.01
ERROR_LEVEL = 0.05
STEPS = 200
# The path raises the share of good documents that each rule rejects by this much a step.
PATH_STEP = 0.0005
PATH_STEPS = 100
PATH_PERCENT = 30  # of the labelled documents lay the path, the others certify it
RULES = ("symbols", "marks", "capitals", "repeated_words", "repeated_lines")


def base_failed(count: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated runs."""
    c = count.getField
    return (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > MAX_REPEATED_PERCENT * c("n_words"))


def measures(count: Column) -> list[Column]:
    """The measure of each of the ``RULES``, a share from 0 to 1, in whole steps."""
    c = count.getField
    shares = [
        (c("n_symbols"), c("word_chars")), (c("n_marks"), c("word_chars")), (c("n_capitals"), c("n_letters")),
        (c("n_repeat_words"), c("n_words")), (c("n_dup_lines"), c("n_lines")),
    ]
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0)))
    return [F.floor(share(*s) * STEPS).cast("int") for s in shares]


def binomial_tail(rejected: int, examples: int, risk: float) -> float:
    """Probability of at most ``rejected`` successes in ``examples`` trials at rate ``risk``.

    Terms are added from the largest on until they no longer matter, so the cost grows with the
    square root of ``examples`` at most."""
    if not 0 < risk < 1:
        return float(risk <= 0 or rejected >= examples)
    if rejected >= examples:
        return 1.0
    upper = rejected >= examples * risk  # then the other tail is the short one
    k, down = (rejected + 1, False) if upper else (rejected, True)
    odds = risk / (1 - risk)
    term = math.exp(
        math.lgamma(examples + 1) - math.lgamma(k + 1) - math.lgamma(examples - k + 1) + k * math.log(risk) + (examples - k) * math.log1p(-risk)
    )
    total = 0.0
    while term > total * 1e-17 and term > 0:
        total += term
        term *= k / ((examples - k + 1) * odds) if down else (examples - k) / (k + 1) * odds
        k += -1 if down else 1
    return 1.0 - total if upper else min(total, 1.0)


def path_positions(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """For each step of one measure, the step of the path from which on it is rejected.

    ``good`` and ``bad`` count documents by step.  A step of the measure can be a cutoff only if
    it rejects a larger share of the bad documents; ``PATH_STEPS`` stands for never rejected."""
    good_cut, bad_cut = np.cumsum(good[::-1])[::-1] / max(good.sum(), 1), np.cumsum(bad[::-1])[::-1] / max(bad.sum(), 1)
    position = np.ceil(good_cut / PATH_STEP).astype(int)
    position[(bad_cut <= good_cut) | (position > PATH_STEPS)] = PATH_STEPS
    return np.minimum.accumulate(position)  # a cutoff rejects all steps above it too


def certified_position(good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> int:
    """The certified step of the path that separates best, or -1.

    ``good`` and ``bad`` count held-out documents by the step of the path that first rejects
    them; the last count is that of documents no step rejects."""
    rejected, caught, best, gain = np.cumsum(good), np.cumsum(bad), -1, 0.0
    for step in range(len(good) - 1):
        if not good.sum() or binomial_tail(int(rejected[step]), int(good.sum()), risk) > level:
            break
        separates = caught[step] / max(bad.sum(), 1) - rejected[step] / good.sum()
        if separates > gain:
            best, gain = step, separates
    return best


def learn_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL
) -> DataFrame:
    """One row per stratum with ``cutoffs``: per rule the step from which it rejects, or
    ``STEPS`` + 1 if it never does.

    ``measured`` has doc_id, stratum and the array ``steps``; ``labels`` has doc_id and
    quality, 1 for good documents.  All labelled documents count."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "quality")
    labelled = measured.join(known, F.col("doc_id") == F.col("labelled_id"))
    lays_path = F.pmod(F.xxhash64(F.lit("path"), "doc_id"), F.lit(100)) < PATH_PERCENT
    labelled = stored(labelled.select("stratum", "steps", "quality", lays_path.alias("lays_path")), "labelled-measures")
    sums = [F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")]

    def by_step(rows: pd.DataFrame, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        good, bad = np.zeros(size, int), np.zeros(size, int)
        good[rows[column]], bad[rows[column]] = rows.good, rows.bad
        return good, bad

    def lay(rows: pd.DataFrame) -> pd.DataFrame:
        paths = [path_positions(*by_step(rows[rows.rule == r], "step", STEPS + 1)).tolist() for r in range(len(RULES))]
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "paths": [paths]})

    per_step = labelled.where("lays_path").select("stratum", "quality", F.posexplode("steps").alias("rule", "step"))
    paths = stored(
        per_step.groupBy("stratum", "rule", "step").agg(*sums).groupBy("stratum").applyInPandas(lay, "stratum string, paths array<array<int>>"),
        "paths",
    )
    strata = max(paths.count(), 1)

    def certify(rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = by_step(rows, "position", PATH_STEPS + 1)
        step = certified_position(good, bad, max_false_rejection, error_level / strata)
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "certified": [step]})

    first = F.least(*[F.col("paths")[r][F.col("steps")[r]] for r in range(len(RULES))])
    held_out = labelled.where("not lays_path").join(paths, "stratum").select("stratum", "quality", first.alias("position"))
    certified = held_out.groupBy("stratum", "position").agg(*sums).groupBy("stratum").applyInPandas(certify, "stratum string, certified int")
    cutoffs = F.expr(f"transform(paths, p -> size(filter(p, x -> x > certified or x = {PATH_STEPS})))")
    return stored(paths.join(certified, "stratum").select("stratum", cutoffs.alias("cutoffs")), "cutoffs")


def measured(documents: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """``document`` (the whole row), ``count`` (text counts), ``stratum`` and ``steps``.

    Null texts count as empty; null strata form one stratum."""
    made = documents.select(F.struct("*").alias("document"), counts(F.col(text).cast("binary")).alias("count"))
    key = F.coalesce(F.concat(F.lit("="), F.col("document").getField(stratum).cast("string")), F.lit("null"))
    return made.select("*", key.alias("stratum"), F.array(*measures(F.col("count"))).alias("steps"))


def judged(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``document``, ``count``, ``base_failed`` and ``kept`` for the result of ``measured``.

    Texts without words fail the fixed rules.  Repeated rows are judged alike.  Without labels
    only the fixed rules apply."""
    small = stored(measured.select(F.col("document").getField(doc_id).alias("doc_id"), "stratum", "steps"), "measures")
    cutoffs = learn_cutoffs(small, labels)
    rejected = F.coalesce(F.expr("exists(zip_with(steps, cutoffs, (s, c) -> s >= c), x -> x)"), F.lit(False))
    failed = base_failed(F.col("count"))
    return measured.join(cutoffs, "stratum", "left").select(
        "document", "count", failed.alias("base_failed"), (~failed & ~rejected).alias("kept")
    )

"""Quality rules whose cutoffs keep a stated risk of rejecting good documents.

A rule rejects a document if one of its ratios (symbols, repeated lines,
repeated word windows, ...) exceeds a cutoff.  Cutoffs are learned on documents
that people marked as good, for each length class in two steps:

1. A tenth of these documents proposes a cutoff for every rule.
2. On the others, all cutoffs are lowered together from "reject none" towards the
   proposed ones, as long as an exact binomial test shows that at most ``risk`` of
   the good documents exceed any of them.

Testing in this fixed order and stopping at the first failure needs no correction
for the number of steps or rules; the error level is divided by the number of
classes.  Neighbouring classes with too few marked documents to show anything are
tested as one; if all together have too few, nothing is rejected.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, written

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
RISK = 0.01
ERROR_LEVEL = 0.05
STEPS = 100
#: One in so many good documents proposes cutoffs, the others test them.
PROPOSING = 10
#: Rules: each a ratio between 0 and 1 that is high in poor text.
RATIOS = {
    "symbols": "least(n_symbols / greatest(word_chars, 1), 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "exclamations": "least(n_exclamations / greatest(n_words, 1), 1)",
}
#: Documents are tested among those of like length; the last class has no end.
LENGTH_CLASSES = 8
LENGTH_CLASS = f"least(cast(log(4, greatest(n_words, 1)) as int), {LENGTH_CLASSES - 1})"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclamations"]
UPPER = {c: None for c in range(ord("A"), ord("Z") + 1)}


def repeated_words(words: list[str], size: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``size`` words that the text holds more than once, the first time included."""
    if len(words) <= size:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(words) - size + 1 + i]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    if not len(starts):
        return 0
    # Each start covers `size` words, less those that the start before it covers already.
    return int(np.minimum(np.diff(starts, prepend=starts[0] - size), size).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.  Words are separated by ASCII white space."""
    plain = text
    for blank in WHITE_SPACE[1:]:
        plain = plain.replace(blank, " ")
    words = [w for w in plain.split(" ") if w]
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE_SPACE))
    return (len(words), len(text) - plain.count(" "), sum(map(text.count, SYMBOLS)), lines.total(),
            lines.total() - len(lines), repeated_words(words), len(text) - len(text.translate(UPPER)), text.count("!"))


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each whole text; a null text has no words."""
    def run(batches):
        for batch in batches:
            counted = [text_counts(text) for text in batch["text"].to_pylist()]
            columns = np.array(counted, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *COUNTS])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {ids}, " + ", ".join(f"{name} long" for name in COUNTS))


def risk_shown(exceed: int, good: int, risk: float, level: float) -> bool:
    """Whether ``exceed`` of ``good`` shows at ``level`` that at most ``risk`` of good documents exceed a cutoff.

    True if the exact binomial upper bound of the rate lies at or under ``risk``,
    that is, if so few would be seen with a chance of ``level`` at most.
    """
    if exceed >= risk * good:
        return False
    log_term = (math.lgamma(good + 1) - math.lgamma(exceed + 1) - math.lgamma(good - exceed + 1)
                + exceed * math.log(risk) + (good - exceed) * math.log1p(-risk))
    # The sum of the lower terms relative to the last, until they no longer count.
    total, term = 1.0, 1.0
    for k in range(exceed, 0, -1):
        term *= k * (1 - risk) / ((good - k + 1) * risk)
        total += term
        if term < 1e-12 * total:
            break
    return log_term + math.log(total) <= math.log(level)


def cutoff(histogram: dict[int, int], risk: float, level: float) -> int:
    """The lowest step such that every step from the highest down to it keeps the risk.

    ``histogram`` counts good documents by the step (0 to ``STEPS``) that their
    ratio reaches; those above the cutoff would be rejected.
    """
    good, exceed = sum(histogram.values()), 0
    for step in range(STEPS, 0, -1):
        exceed += histogram.get(step, 0)
        if not risk_shown(exceed, good, risk, level):
            return step
    return 0


def proposed_cutoff(histogram: dict[int, int], risk: float) -> int:
    """The lowest step that at most a share ``risk`` of the documents exceeds."""
    left = risk * sum(histogram.values())
    for step in range(STEPS, 0, -1):
        left -= histogram.get(step, 0)
        if left < 0 or not histogram:
            return step
    return 0


def merged_classes(good: dict[int, int], risk: float, error_level: float) -> list[list[int]]:
    """Neighbouring length classes joined into as many groups as can show that they keep the risk.

    Decided by the number of ``good`` documents alone, so that the tests stay valid.
    """
    for many in range(LENGTH_CLASSES, 1, -1):
        enough = math.log(error_level / many) / math.log1p(-risk)
        groups, held, left = [[]], 0, sum(good.values())
        for length in range(LENGTH_CLASSES):
            if held >= enough and left >= enough and len(groups) < many:
                groups.append([])
                held = 0
            groups[-1].append(length)
            held += good.get(length, 0)
            left -= good.get(length, 0)
        if len(groups) == many:
            return groups
    return [list(range(LENGTH_CLASSES))]


def learn_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = RISK, error_level: float = ERROR_LEVEL) -> dict:
    """Cutoffs by (length class, rule).  At most classes x rules x steps numbers reach the driver."""
    good = labels.filter("quality = 1").select("doc_id").distinct()
    proposes = F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSING)) == 0
    steps = {rule: F.ceil(F.expr(ratio) * STEPS).cast("int") for rule, ratio in RATIOS.items()}
    marked = counts.join(good, "doc_id", "left_semi").select(
        F.expr(LENGTH_CLASS).alias("length"), proposes.alias("proposes"), *[step.alias(rule) for rule, step in steps.items()])
    testing = {row.length: row["count"] for row in marked.filter("NOT proposes").groupBy("length").count().collect()}
    groups = merged_classes(testing, risk, error_level)
    group_of = {length: group[0] for group in groups for length in group}
    seen: dict = {}
    for length, rule, step, n in (marked.filter("proposes")
                                  .select("length", F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("step"))
                                                                       for rule in RATIOS])))
                                  .groupBy("length", "rule", "step").count().toLocalIterator()):
        seen.setdefault((group_of[length], rule), Counter())[step] += n
    proposed = {(length, rule): proposed_cutoff(seen.get((group, rule), {}), risk / len(RATIOS))
                for length, group in group_of.items() for rule in RATIOS}
    # How far, in steps from the proposed cutoff to the highest, a document is above: that of the rule where it is farthest.
    above = F.lit(0)
    for (length, rule), step in proposed.items():
        if step < STEPS:
            far = F.ceil((F.col(rule) - step) * STEPS / F.lit(STEPS - step)).cast("int")
            above = F.greatest(above, F.when(F.col("length") == length, far).otherwise(0))
    tested: dict = {}
    for length, step, n in marked.filter("NOT proposes").groupBy("length", above.alias("above")).count().toLocalIterator():
        tested.setdefault(group_of[length], Counter())[step] += n
    shown = {group: cutoff(histogram, risk, error_level / len(groups)) for group, histogram in tested.items()}
    return {(length, rule): step + (STEPS - step) * shown.get(group_of[length], STEPS) // STEPS
            for (length, rule), step in proposed.items() if group_of[length] in shown}


def exceeds_cutoff(cutoffs: dict):
    """A condition that holds for counts above any cutoff of their length class."""
    rejected = F.lit(False)
    for (length, rule), step in sorted(cutoffs.items()):
        rejected |= (F.expr(LENGTH_CLASS) == length) & (F.ceil(F.expr(RATIOS[rule]) * STEPS) > step)
    return rejected


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, whether it fails the fixed rules, and whether it is kept after the learned ones too."""
    counts = written(with_counts(documents(spark, tables_dir)), "text-counts")
    rejected = exceeds_cutoff(learn_cutoffs(counts, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))

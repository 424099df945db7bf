"""Rule-based quality verdicts on documents and on the hosts they come from.

Each document is measured by a few text rules. Failures are then counted per
host, and each host's failure rate is shrunk towards the corpus by a beta prior
fitted to the hosts themselves, so that a host with two bad pages out of three
isn't judged like one with two thousand out of three thousand. Documents of
hosts whose shrunk rate is too high are rejected along with those that fail by
themselves. Only DataFrame functions are used, so everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored
from fareflow.operators.joins import broadcast_if_small

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is rejected when its shrunk failure rate exceeds this.
MAX_HOST_FAILURE_RATE = 0.8
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def _covered(positions: Column) -> Column:
    """Words covered by the three-word windows that start at the given ascending positions."""
    gaps = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the rule measurements of every whole text as columns.

    ``n_words`` counts runs of characters other than ASCII white space,
    ``word_chars`` their code points, ``n_symbols`` the markup-like characters,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows found at least twice
    in the text. ``base_failed`` marks texts that are too short or repeat
    themselves too much. A null or blank text has zero of everything and fails.
    Columns of ``docs`` with these names are replaced.

    Repeated windows are found by sorting the windows' hashes with their positions.
    Neighbours with equal hashes are compared by their actual words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    out = docs.drop(*METRICS).withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
    window = F.transform(
        F.expr("slice(_words, 1, greatest(size(_words) - 2, 0))"),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")),
    )
    out = out.withColumn("_sorted", F.sort_array(window))

    def same(x: Column, y: Column) -> Column:
        equal = [F.get("_words", x["at"] + k) == F.get("_words", y["at"] + k) for k in range(3)]
        return F.coalesce((x["hash"] == y["hash"]) & equal[0] & equal[1] & equal[2], F.lit(False))

    repeated = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i + 1)) | same(x, F.get("_sorted", i - 1)))
    out = out.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    out = out.withColumn("_lines", lines)
    return (
        out.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered(F.col("_repeated")))
        .drop("_words", "_sorted", "_repeated", "_lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    )


def host_verdicts(measured: DataFrame, host_col: str, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and whether it is rejected.

    The prior is a beta distribution with the mean and variance of the hosts'
    own failure rates (method of moments, with the sampling variance taken off).
    With one host, or hosts that all fail alike, the prior is the corpus rate
    with the weight of one document. A null host is a host of its own.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    m = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("per_doc"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - noise * F.col("per_doc")
    weight = F.when((noise > 0) & (between > 0), F.greatest(noise / between - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    prior = m.select("mean", weight.alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # One row of prior parameters.
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk > max_rate).alias("host_rejected"))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE, keep_text: bool = True) -> DataFrame:
    """Documents with their measurements, ``host_failure_rate`` and ``kept``.

    Every row of ``docs`` comes back once, repeated ids and null values
    included, with all its other columns; pass only the columns worth keeping,
    because the measured table is written once (without the text if
    ``keep_text`` is off). An empty table stays empty.
    """
    measured = text_metrics(docs, text_col).drop("host_failure_rate", "kept")
    measured = stored(measured if keep_text else measured.drop(text_col), "measured")
    hosts = stored(host_verdicts(measured, host_col, max_rate), "hosts")
    hosts = hosts.select(F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"), F.col("host_rejected").alias("_rejected"))
    return (
        measured.join(broadcast_if_small(hosts), measured[host_col].eqNullSafe(hosts["_host"]), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("_rejected", F.lit(False)))
        .drop("_host", "_rejected")
    )

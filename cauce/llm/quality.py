"""Rules for text quality, with verdicts on whole hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.session import materialize

LEAST_WORDS = 10
#: Percentage of words in repeated runs of WINDOW words above which a text fails.
MOST_REPEATED = 20
WINDOW = 5
#: Symbols for each word above which a text breaks the rule on symbols.
MOST_SYMBOLS = 0.1
#: Mean length of words within which a text keeps the rule on word length.
WORD_LENGTHS = (3, 10)
#: A host is rejected where more than this share of its documents is expected to break a rule,
MOST_FAILING = 0.5
#: or where that share lies this many standard deviations above the hosts' mean,
OUTLYING = 3.0
#: and is at least this many times the mean: hosts that are all alike have a tiny deviation.
TIMES_MEAN = 2.0
_SPACE = r"[\x20\x09-\x0D]+"


def text_measures(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return (doc_id, source) with what the rules need of every whole text: n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id", "source",
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    starts = F.when(F.size("words") > window, F.sequence(F.lit(0), F.size("words") - window)).otherwise(
        F.array().cast("array<int>"))
    hashed = split.select(
        "doc_id", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        starts.alias("starts"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    runs = hashed.withColumn("runs", F.transform("starts", lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(window)))))
    # Only texts in which a run repeats need their runs sorted, to find the equal ones.
    placed = runs.withColumn("placed", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = placed.withColumn("repeated", F.sort_array(F.transform(
        F.filter("placed", lambda x, k: (F.get("placed", k - 1)["h"].eqNullSafe(x["h"]))
                 | (F.get("placed", k + 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"])))
    # Each repeated run adds its words up to the start of the next one.
    covered = F.aggregate("repeated", F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last")))
    return repeated.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_repeat_words"))


def broken_rules(least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED) -> dict[str, Column]:
    """Each rule by name, as a condition on the measures that holds where a text breaks it."""
    short, long = WORD_LENGTHS
    return {
        "words": F.col("n_words") < least_words,
        "repetition": 100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"),
        "symbols": F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "lines": F.col("n_dup_lines") > 0,
        "word_length": ~F.col("word_chars").between(short * F.col("n_words"), long * F.col("n_words")),
    }


def host_rates(broken: DataFrame, most_failing: float = MOST_FAILING, outlying: float = OUTLYING) -> DataFrame:
    """For rows of (source, one boolean column for each rule), return one row for each
    source and rule: source, rule, n_docs, rate, host_rate, limit and host_ok.

    A host with few documents says little about itself, so its share of texts that break a
    rule is drawn towards that of all hosts. Each rule has its own beta prior, fitted to the
    hosts' rates by their mean and by their variance less what chance alone gives hosts of
    their sizes; ``host_rate`` is the posterior mean. ``limit`` is ``most_failing``, or less
    where hosts agree so well that ``outlying`` standard deviations of their rates, and
    twice their mean, lie below it.
    """
    rules = [c for c in broken.columns if c != "source"]
    counts = broken.groupBy("source").agg(F.count("*").alias("n_docs"), *[F.count_if(r).alias(r) for r in rules])
    hosts = counts.select("source", "n_docs", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_broken")) for r in rules])).alias("r")).select(
        "source", "n_docs", "r.*", (F.col("r.n_broken") / F.col("n_docs")).alias("rate"))
    mean, var = F.col("mean"), F.col("var")
    chance = mean * (1 - mean)
    prior = hosts.groupBy("rule").agg(  # one row for each rule
        F.avg("rate").alias("mean"), F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("var"),
        F.avg(1 / F.col("n_docs")).alias("by_size"))
    between = F.greatest(var - chance * F.col("by_size"), chance / 10_000)
    weight = F.when(chance > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    limit = F.least(F.lit(most_failing), F.greatest(mean + outlying * F.sqrt(var), TIMES_MEAN * mean))
    fitted = prior.select("rule", "mean", weight.alias("weight"), limit.alias("limit"))
    shrunk = (F.col("n_broken") + mean * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return (hosts.join(F.broadcast(fitted), "rule").withColumn("host_rate", shrunk)
            .select("source", "rule", "n_docs", "rate", "host_rate", "limit", (F.col("host_rate") <= F.col("limit")).alias("host_ok")))


def judge_quality(docs: DataFrame, least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED,
                  most_failing: float = MOST_FAILING, outlying: float = OUTLYING) -> DataFrame:
    """Judge every row of (doc_id, text, source) by its own text and by its host.

    A document fails by itself if it has fewer than ``least_words`` words, or if more than
    ``most_repeated`` percent of them stand in repeated runs. ``kept`` also asks that its
    source breaks no rule too often (see :func:`host_rates`); symbols, repeated lines and
    word lengths count only there. Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and host_failed (the rules that the
    source breaks too often, in order of name), one row for each input row. Documents
    without a source form one host. Other columns are left out.
    """
    rules = broken_rules(least_words, most_repeated)
    judged = materialize(text_measures(docs))
    hosts = host_rates(judged.select("source", *[c.alias(r) for r, c in rules.items()]), most_failing, outlying)
    failed = hosts.groupBy(F.col("source").alias("host")).agg(
        F.sort_array(F.collect_list(F.when(~F.col("host_ok"), F.col("rule")))).alias("host_failed"))
    base_failed = rules["words"] | rules["repetition"]
    return (judged.join(failed, F.col("source").eqNullSafe(F.col("host")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (F.size("host_failed") == 0)).alias("kept"), "host_failed"))

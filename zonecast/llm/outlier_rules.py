"""Quality rules and robust multivariate outliers over document statistics.

Fixed rules reject documents that are too short or repeat themselves. The
rest are judged against their own kind: for each language and source, a
minimum-covariance-determinant estimate finds the centre and spread of the
three quarters of documents that lie closest together, and a document far
from that centre by Mahalanobis distance is rejected. The search has several
starts and runs until the determinant settles. Small groups lean on what is
common to all.

All work is on SQL functions. Statistics are made within each row; only
moments and quantile sketches per group are shuffled, so a source that holds
a third of all documents costs no more than the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.working import Scratch, read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

GROUP = ["lang", "source"]
# The share of a group's documents that an estimate rests on, and the factor
# by which their covariance falls short of the group's, for normal data.
CORE_SHARE = 0.75
CONSISTENCY = 1.486
# Documents like those of all groups that each group's estimate also counts.
BLEND = 50
# Starts of the search, steps taken from each, and steps after that at most;
# determinants that fall by less than this, as a logarithm, have settled.
STARTS = 3
TRIAL_STEPS = 2
MOST_STEPS = 20
SETTLED = 0.01
# Groups whose estimates are broadcast at most; beyond, each group is joined in so many shares.
MOST_BROADCAST = 10_000
SHARES = 32
# Squared distance beyond which a document is an outlier: far past the
# 99.99% point (23.5) of a chi-square with four degrees, for skewed tails.
MAX_DISTANCE = 40.0

# Statistics per document and the least spread each is taken to have, so that
# a group of nearly equal documents does not reject harmless differences.
LEAST_SPREAD = {"word_length": 1.0, "symbol_rate": 0.1, "repeat_rate": 0.05, "line_rate": 0.1}
# Words added to each rate's divisor, so that short texts have no extreme rates.
DAMPING = 20


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_in_repeated_windows(words: Column) -> Column:
    """Words covered by five-word windows that occur at least twice."""

    def next_of(items: Column) -> Column:
        return F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))

    def covered(places: Column) -> Column:
        # Each window covers up to where the next repeated one starts.
        steps = F.zip_with(places, next_of(places), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda code, place: F.struct(code.alias("code"), place.alias("place"))))
        return bound(
            placed,
            lambda items: F.array_sort(
                F.array_distinct(
                    F.flatten(
                        F.zip_with(
                            items,
                            next_of(items),
                            lambda a, b: F.when(a["code"] == b["code"], F.array(a["place"], b["place"])).otherwise(
                                F.array().cast("array<int>")
                            ),
                        )
                    )
                )
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    )
    count = bound(
        windows,
        lambda codes: F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0)).otherwise(
            bound(repeated(codes), covered)
        ),
    )
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def document_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, with its group columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    counts = bound(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            words_in_repeated_windows(w).alias("n_repeat_words"),
        ),
    )
    return (
        documents.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            counts.alias("counts"),
            F.char_length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        )
        .select(
            "id",
            "lang",
            "source",
            F.col("counts.n_words").cast("bigint").alias("n_words"),
            F.col("counts.word_chars").cast("bigint").alias("word_chars"),
            "n_symbols",
            "n_dup_lines",
            F.col("counts.n_repeat_words").cast("bigint").alias("n_repeat_words"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def transformed(statistics: DataFrame) -> DataFrame:
    """The statistics as comparable rates: means per word, damped for short texts."""
    words = F.col("n_words") + DAMPING
    return statistics.withColumns(
        {
            "word_length": (F.col("word_chars") + 5 * DAMPING) / words,
            "symbol_rate": F.log1p(10 * F.col("n_symbols") / words),
            "repeat_rate": F.col("n_repeat_words") / words,
            "line_rate": F.log1p(10 * F.col("n_dup_lines") / words),
        }
    )


def _start_distances(good: DataFrame, few: bool) -> DataFrame:
    """Good documents with their distance from the middle of their group, measured in each of the ``STARTS`` ways."""
    names = list(LEAST_SPREAD)
    quartiles = good.groupBy(*GROUP).agg(
        *[F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(f"quartiles_{n}") for n in names],
        *[F.avg(n).alias(f"mean_{n}") for n in names],
        *[F.var_pop(n).alias(f"variance_{n}") for n in names],
    )

    def distance(middle: Callable[[str], Column], spread: Callable[[str], Column]) -> Column:
        return sum((F.pow(F.col(n) - middle(n), 2) / spread(n) for n in names), F.lit(0.0))

    def median(name: str) -> Column:
        return F.col(f"quartiles_{name}")[1]

    def quartile_range(name: str) -> Column:
        return F.pow(F.col(f"quartiles_{name}")[2] - F.col(f"quartiles_{name}")[0], 2) + LEAST_SPREAD[name] ** 2

    ways = [
        distance(median, lambda n: F.lit(LEAST_SPREAD[n] ** 2)),
        distance(median, quartile_range),
        distance(lambda n: F.col(f"mean_{n}"), lambda n: F.col(f"variance_{n}") + LEAST_SPREAD[n] ** 2),
    ]
    return _with_group(good, quartiles, few).select(*good.columns, *[way.alias(f"distance{i}") for i, way in enumerate(ways)])


def _with_group(rows: DataFrame, of_groups: DataFrame, few: bool) -> DataFrame:
    """``rows`` with the columns of their group, without bringing a large group to one task."""
    if few:
        return rows.join(F.broadcast(of_groups), GROUP)
    spread = of_groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")).join(spread, [*GROUP, "share"]).drop("share")


def _estimates(near: DataFrame, starts: int, few: bool) -> DataFrame:
    """Each group's ``estimates`` from its closest documents, one per start.

    ``near`` has a column ``distance0``, ``distance1`` and so on per start. An
    estimate holds the logarithm of its determinant, the centre, and the
    Cholesky factor of the covariance by rows. Every group also counts
    ``BLEND`` documents like the closest ones of all groups, which carry a
    small group and hardly move a large one.
    """
    names = list(LEAST_SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    limits = near.groupBy(*GROUP).agg(
        *[F.percentile_approx(f"distance{s}", CORE_SHARE, 1000).alias(f"limit{s}") for s in range(starts)]
    )
    sums = []
    for s in range(starts):
        inside = F.col(f"distance{s}") <= F.col(f"limit{s}")
        sums.append(F.count(F.when(inside, 1)).cast("double").alias(f"n{s}"))
        sums += [F.sum(F.when(inside, F.col(n))).alias(f"s{s}_{i}") for i, n in enumerate(names)]
        sums += [F.sum(F.when(inside, F.col(names[i]) * F.col(names[j]))).alias(f"s{s}_{i}{j}") for i, j in pairs]
    own = _with_group(near, limits, few).groupBy(*GROUP).agg(*sums)
    added = [c for c in own.columns if c not in GROUP]
    both = own.withColumn("all", own.agg(F.struct(*[F.sum(c).alias(c) for c in added])).scalar())

    def mean(s: int, of: str) -> Column:
        return (F.col(f"s{s}_{of}") + BLEND * F.col(f"all.s{s}_{of}") / F.col(f"all.n{s}")) / (F.col(f"n{s}") + BLEND)

    for s in range(starts):
        both = both.withColumns({f"m{s}_{i}": mean(s, str(i)) for i in range(len(names))})
        for i, j in pairs:
            covariance = CONSISTENCY * (mean(s, f"{i}{j}") - F.col(f"m{s}_{i}") * F.col(f"m{s}_{j}"))
            rest = covariance - sum((F.col(f"l{s}_{i}{k}") * F.col(f"l{s}_{j}{k}") for k in range(j)), F.lit(0.0))
            # The added spread keeps the factor real and well away from zero.
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[names[i]] ** 2)
            both = both.withColumn(f"l{s}_{i}{j}", root if i == j else rest / F.col(f"l{s}_{j}{j}"))
    found = [
        F.struct(
            (2 * sum((F.log(F.col(f"l{s}_{i}{i}")) for i in range(len(names))), F.lit(0.0))).alias("log_determinant"),
            F.array(*[F.col(f"m{s}_{i}") for i in range(len(names))]).alias("centre"),
            F.array(*[F.col(f"l{s}_{i}{j}") for i, j in pairs]).alias("factor"),
        )
        for s in range(starts)
    ]
    return both.select(*GROUP, F.array(*found).alias("estimates"))


def _distance(estimate: Column) -> Column:
    """Squared Mahalanobis distance of a row from an estimate's centre."""
    steps: list[Column] = []
    for i, name in enumerate(LEAST_SPREAD):
        row = i * (i + 1) // 2
        rest = F.col(name) - estimate["centre"][i] - sum((estimate["factor"][row + k] * z for k, z in enumerate(steps)), F.lit(0.0))
        steps.append(rest / estimate["factor"][row + i])
    return sum((z * z for z in steps), F.lit(0.0))


def lowest_determinant_estimates(good: DataFrame, scratch: Scratch, few: bool) -> DataFrame:
    """Minimum-covariance-determinant ``estimate`` of every language and source.

    From each start, the closest documents give an estimate, whose closest
    documents give the next. After ``TRIAL_STEPS`` such steps each group goes
    on from its start with the lowest determinant, until no determinant falls
    any more.
    """
    near, starts = _start_distances(good, few), STARTS
    for step in range(TRIAL_STEPS):
        estimates = scratch.keep(_estimates(near, starts, few), f"trial{step}")
        near = _with_group(good, estimates, few).select(
            *good.columns, *[_distance(F.col("estimates")[s]).alias(f"distance{s}") for s in range(starts)]
        )
    # Structs compare by their first field, the determinant.
    best = scratch.keep(estimates.select(*GROUP, F.array_min("estimates").alias("estimate")), "best")
    for step in range(MOST_STEPS):
        near = _with_group(good, best, few).select(*good.columns, _distance(F.col("estimate")).alias("distance0"))
        following = _estimates(near, 1, few).select(*GROUP, F.col("estimates")[0].alias("next"))
        fallen = F.col("next.log_determinant") < F.col("estimate.log_determinant") - SETTLED
        compared = scratch.keep(
            best.join(following, GROUP).select(
                *GROUP, F.when(fallen, F.col("next")).otherwise(F.col("estimate")).alias("estimate"), fallen.alias("fallen")
            ),
            f"step{step}",
        )
        best = compared.drop("fallen")
        if compared.where("fallen").isEmpty():
            break
    return best


def reject_outliers(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``id_col``, the counts, ``base_failed`` (a fixed rule rejects it),
    ``distance`` (squared, from the centre of its language and source; null if
    no document there passes the fixed rules) and ``kept``. Null texts count as
    empty and fail for having no words; null languages and sources count as
    empty ones. Repeated rows are judged each on its own, and an empty table
    gives an empty table.
    """
    scratch = Scratch(documents.sparkSession)
    statistics = scratch.keep(transformed(document_statistics(documents, id_col, text_col)), "statistics")
    groups = scratch.keep(statistics.select(*GROUP).distinct(), "groups")
    few = groups.count() <= MOST_BROADCAST
    estimates = lowest_determinant_estimates(statistics.where(~F.col("base_failed")), scratch, few)
    # Groups without a good document have no estimate, and nothing left to judge.
    groups = groups.join(estimates, GROUP, "left")
    distance = _distance(F.col("estimate"))
    verdict = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return _with_group(statistics, groups, few).withColumn("distance", distance).select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "distance",
        verdict.alias("kept"),
    )


def document_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Which documents the fixed rules and the outlier test keep."""
    return reject_outliers(read_table(spark, source, "documents"))

"""Quality rules: text statistics, and robust outliers among them.

Every language and source has its own idea of a normal text. Its centre and
spread are the minimum-covariance-determinant estimates: those of the half of
its documents that lie closest together, found by concentration steps that
start from the shortest range of each statistic that holds half of them. Copies
of a text count once there, so that one text can't set the norm however often
it occurs; of the distinct texts, nearly half may be outliers. A document far
from that centre, by Mahalanobis distance, is an outlier. All of it is
DataFrame expressions; the matrices are factored in columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenchurn.llm.groups import join_groups
from listenchurn.llm.text import words
from listenchurn.session import durable

RUN = 8
SYMBOLS = r"[#*$%&|<>]"

#: Share of a group's distinct texts that its centre and spread come from, and how often that share is chosen anew.
KEPT, STEPS = 0.5, 4
#: Makes the covariance of the closest half of normal rows with four statistics that of all rows.
CONSISTENCY = 2.11
#: Parts into which a statistic's values are cut to find their shortest half; even.
CUTS = 20
#: A group with fewer distinct texts is judged by its language as a whole, or by the whole corpus.
FEWEST = 50
#: Squared distance beyond which a document is an outlier; far beyond what normal rows reach.
FARTHEST = 60.0
#: Words of average length that every text gets for its mean, so that a few words can't make it extreme.
PRIOR_WORDS, PRIOR_LENGTH = 20, 5

#: The statistics that are compared, and the least spread that each is given.
VECTOR = {"word_length": 0.06, "symbols": 0.3, "dup_lines": 0.6, "repeats": 0.6}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, computed once per row although `body` uses it several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(tokens: Column, window: int = RUN) -> Column:
    """How many of `tokens` lie in a run of `window` tokens that occurs at least twice."""
    def covered(runs: Column) -> Column:
        tagged = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def starts(tagged: Column) -> Column:
            pairs = F.zip_with(tagged, F.slice(tagged, 2, F.greatest(F.size(tagged) - 1, F.lit(0))),
                               lambda a, b: F.when(a.run == b.run, F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
            return F.array_sort(F.array_distinct(F.flatten(pairs)))

        # Each run covers its own tokens up to where the next repeated run starts.
        return bind(bind(tagged, starts), lambda at: F.aggregate(
            F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))),
            F.lit(0), lambda n, x: n + x))

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - window + 1),
                           lambda i: F.xxhash64(F.slice(hashes, i, window)))
        return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= window, 0).otherwise(bind(hashes, count)).cast("long")


def text_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Replace the text by counts of the whole text; a null or empty text has none of anything.

    `n_words`; `word_chars`, code points in words; `n_symbols`, characters that
    markup and tables leave behind; `n_dup_lines`, lines with a word that equal
    an earlier line; `n_repeat_words`, words in runs of eight that occur twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens, lines = F.col("_words"), F.col("_lines")
    staged = docs.withColumns({
        "_words": words(text_col),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")})
    return staged.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(tokens)}).drop(text_col, "_words", "_lines")


def statistic_vector() -> dict[str, Column]:
    """The counts of `text_statistics` on scales where ordinary texts lie close together."""
    n = F.col("n_words") + PRIOR_WORDS

    def share(count: str) -> Column:
        return F.log1p(100 * F.col(count) / n)

    return {"word_length": F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH) / n), "symbols": share("n_symbols"),
            "dup_lines": share("n_dup_lines"), "repeats": share("n_repeat_words")}


def _whitening(estimates: DataFrame, names: list[str]) -> DataFrame:
    """From covariances `c_i_j` to the inverse `w_i_j` of their Cholesky factor, column by column."""
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.lit(float(i == j)) - sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            estimates = estimates.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return estimates.select("group", "rows", *[f"m_{i}" for i in range(len(names))],
                            *[f"w_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row joined to its group's estimates."""
    off = [F.col(c) - F.col(f"m_{i}") for i, c in enumerate(names)]
    parts = [sum((F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    return sum((p * p for p in parts), F.lit(0.0))


def assign_groups(rows: DataFrame, total: int) -> DataFrame:
    """Add `group`: language and source, or a pool of rare sources, by language where those suffice.

    Rows with equal `same` are copies; sources are rare by their distinct texts.
    """
    def name(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))

    rows = rows.withColumns({"_lang": name("lang"), "_key": F.concat_ws("\n", name("lang"), name("source"))})
    sizes = rows.groupBy("_lang", "_key").agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("same").alias("_texts"))
    rare = F.when(F.col("_texts") < FEWEST, F.col("_texts"))
    pool = F.sum(rare).over(Window.partitionBy("_lang"))
    group = F.when(rare.isNull(), F.col("_key")).when(pool >= FEWEST, F.col("_lang")).otherwise("")
    sizes = sizes.select("_key", "_rows", group.alias("group"))
    return join_groups(rows.drop("_lang"), sizes, "_key", "_rows", total).drop("_key", "_rows")


def outlier_distances(rows: DataFrame, spreads: dict[str, float]) -> DataFrame:
    """Add `distance`: how far each row is from the bulk of its `group`, squared.

    `spreads` names the statistics to compare with their least spread, which
    also keeps the estimates of a constant statistic regular. Rows with equal
    `same` are copies, which count once in the estimates.
    """
    names, n = list(spreads), len(spreads)
    texts = durable(rows.select("group", "same", *names).dropDuplicates(["group", "same"]).drop("same"))
    total = texts.count()
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    ridge = [s * s for s in spreads.values()]
    cuts = texts.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), *[
        F.percentile_approx(c, [i / CUTS for i in range(CUTS + 1)]).alias(f"q_{i}") for i, c in enumerate(names)])
    halves = [F.array_min(F.zip_with(F.slice(f"q_{i}", 1, CUTS // 2 + 1), F.slice(f"q_{i}", CUTS // 2 + 1, CUTS // 2 + 1),
                                     lambda low, high: F.struct((high - low).alias("width"), ((low + high) / 2).alias("middle"))))
              for i in range(n)]
    # Half of normal rows lie within 0.67 standard deviations of their mean.
    estimates = cuts.select("group", "rows", *[h.middle.alias(f"m_{i}") for i, h in enumerate(halves)], *[
        (F.pow(halves[i].width / 1.35, 2) + ridge[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs])
    for _ in range(STEPS):
        far = join_groups(texts, durable(_whitening(estimates, names)), "group", "rows", total).select(
            "group", "rows", *names, _distance(names).alias("distance"))
        limits = far.groupBy("group").agg(F.percentile_approx("distance", KEPT).alias("limit"), F.first("rows").alias("rows"))
        near = join_groups(far.drop("rows"), durable(limits), "group", "rows", total).filter("distance <= limit")
        estimates = near.groupBy("group").agg(
            F.first("rows").alias("rows"), *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
            *[(CONSISTENCY * F.covar_pop(names[i], names[j]) + (ridge[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i, j in pairs])
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"))
    found = durable(_whitening(estimates, names).drop("rows").join(sizes, "group"))
    return join_groups(rows, found, "group", "rows", rows.count()).select(
        *rows.columns, _distance(names).alias("distance"))


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counts of `text_statistics`, `base_failed`, `distance` and `kept`.

    A text fails the base rules with fewer than 20 words, or when over 30% of
    its words lie in repeated runs. `kept` is false for those and for outliers
    among their language and source (`lang` and `source`; null is a value of
    its own). Null and empty texts fail; repeated rows are judged alike; an
    empty table gives no rows.
    """
    same = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("same")
    counted = text_statistics(docs.select(id_col, "lang", "source", text_col, same), text_col=text_col)
    rows = durable(counted.withColumns(statistic_vector()))
    total = rows.count()
    judged = outlier_distances(durable(assign_groups(rows, total)), VECTOR)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "distance",
                         (~failed & (F.col("distance") <= FARTHEST)).alias("kept"))

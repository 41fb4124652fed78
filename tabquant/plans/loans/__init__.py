"""Jobs over ``loan_records``: one mortgage application per row, 47 columns.

The records are the kind of wide file that arrives headerless, so the loan
summaries address columns by position (``V1..V47``); the other jobs use the
stored names. One lender holds a large share of the rows and text categories
arrive in several spellings; grouping keys are kept exactly as stored.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabquant.operators import frames
from tabquant.operators.classifiers import assemble, logistic_fit
from tabquant.session import new_work_folder
from tabquant.sources.sinks import store_step, write_documents
from tabquant.sources.tables import read_table
from tabquant.sources.text import scan_csv_headerless

# Positions kept by the loan summary, 1-based, position 22 twice.
SUMMARY_POSITIONS = [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 17, 18, 19, 20, 21, 22, 22,
                     38, 43, 44, 45, 46, 47]

# The numeric measure columns of a loan record.
MEASURE_COLUMNS = ["population", "minority_population", "tract_to_msamd_income",
                   "number_of_owner_occupied_units", "hud_median_family_income",
                   "number_of_1_to_4_family_units", "applicant_income_000s",
                   "loan_amount_000s", "rate_spread"]


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_records")


def select_loan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 summary columns chosen by position, named ``V<position>``, ``V22_1`` for the repeat."""
    return frames.select_positions(_loans(spark, tables_dir), SUMMARY_POSITIONS)


def mean_population_by_loan_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean census-tract population per loan type, over rows with both present."""
    return frames.complete_group_means(_loans(spark, tables_dir), "loan_type_name",
                                       ["population"], ["mean_population"])


def means_by_ethnicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minority share and median family income per applicant ethnicity, complete rows only."""
    return frames.complete_group_means(
        _loans(spark, tables_dir), "applicant_ethnicity_name",
        ["minority_population", "hud_median_family_income"],
        ["mean_minority_population", "mean_hud_median_family_income"])


def loan_column_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of every numeric measure column."""
    return frames.column_moments(_loans(spark, tables_dir), MEASURE_COLUMNS)


def loan_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's population, minority share and family income standardised on the table."""
    return frames.zscore_columns(
        _loans(spark, tables_dir),
        ["population", "minority_population", "hud_median_family_income"], keep=["record_id"])


def summarise_positional(records: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """The two loan summaries over records whose columns are named ``V1..Vn`` by position.

    ``population_by_loan_type``: mean of V3 per V19. ``income_by_ethnicity``:
    means of V4 and V8 per V44 over rows holding both. Rows are long:
    (summary, group_key, measure, mean_value, n); ``names`` maps positional
    names to the measure names reported (positional names when absent).
    """
    names = names or {}
    kept = frames.select_positions(records, SUMMARY_POSITIONS)

    def summary(label: str, key: str, measures: list[str]) -> DataFrame:
        means = frames.complete_group_means(kept, key, measures, measures)
        entries = F.array(*[F.struct(F.lit(names.get(m, m)).alias("measure"),
                                     F.col(m).cast("double").alias("mean_value")) for m in measures])
        return means.select(F.lit(label).alias("summary"), F.col(key).cast("string").alias("group_key"),
                            F.inline(entries), "n")

    return summary("population_by_loan_type", "V19", ["V3"]).unionByName(
        summary("income_by_ethnicity", "V44", ["V4", "V8"]))


def loan_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read records by position, keep the 24 summary columns and summarise two groupings.

    Measures are reported under the stored column names of their positions.
    """
    loans = _loans(spark, tables_dir)
    names = {f"V{i}": c for i, c in enumerate(loans.columns, start=1)}
    return summarise_positional(frames.positional(loans), names)


def loan_summaries_from_file(spark: SparkSession, path: str,
                             names: dict[str, str] | None = None) -> DataFrame:
    """The loan summaries of a headerless delimited file of records.

    Columns are named ``V1..Vn`` by position with types inferred and ``NA`` read
    as missing; an empty text key counts as missing, as in ``loan_summaries``.
    """
    return summarise_positional(scan_csv_headerless(spark, path), names)


def loan_document_import(spark: SparkSession, tables_dir: str,
                         target: str | None = None) -> DataFrame:
    """Store every record as one flat JSON document (NULL columns left out) in a JSON Lines folder."""
    target = target or new_work_folder(spark, "loan_documents")
    return write_documents(_loans(spark, tables_dir), target, "record_id")


#: The decisions that count, and those of them that are denials, in lower case.
DENIED = "application denied by financial institution"
DECIDED = ("loan originated", "application approved but not accepted", DENIED)


def _decided(spark: SparkSession, tables_dir: str, *numbers: str, **categories: str) -> DataFrame:
    """Each decided application once: ``denied``, the numbers above 0 and the categories, in lower case.

    Applications without one of them are left out.
    """
    plain = lambda c: F.lower(F.trim(c))
    rows = _loans(spark, tables_dir).select(
        "record_id", plain("action_taken_name").alias("action"), *numbers,
        *[plain(c).alias(name) for name, c in categories.items()]).where(F.col("action").isin(*DECIDED))
    for c in numbers:
        rows = rows.where(F.col(c) > 0)
    for c in categories:
        rows = rows.where(F.col(c) != "")
    return rows.dropDuplicates(["record_id"]).select((F.col("action") == DENIED).alias("denied"), *numbers, *categories)


def loan_denial_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often applications are denied per loan type and ethnicity, against the loan type's own rate.

    A ``rate_ratio`` of 1.2 means a fifth more denials than for the loan type as a whole.
    Copies of a record count once; case and padding of the categories don't matter.
    """
    decided = _decided(spark, tables_dir, loan_type="loan_type_name", ethnicity="applicant_ethnicity_name")
    counts = decided.groupBy("loan_type", "ethnicity").agg(
        F.count("*").alias("n_decided"), F.count_if("denied").alias("n_denied"))
    whole = Window.partitionBy("loan_type")  # over the counts: one row per ethnicity
    rate = F.col("n_denied") / F.col("n_decided")
    return counts.select("loan_type", "ethnicity", "n_decided", "n_denied", rate.alias("denial_rate"),
                         F.try_divide(rate, F.sum("n_denied").over(whole) / F.sum("n_decided").over(whole)).alias("rate_ratio"))


def loan_denial_odds(spark: SparkSession, tables_dir: str, reg: float = 0.0001) -> DataFrame:
    """How the odds of a denial differ between ethnicities, all else being equal.

    Logistic regression on income and loan amount (per doubling), loan type, purpose and
    ethnicity. An ``odds_ratio`` of 1.2 means a fifth higher odds than those of the most
    frequent value, whose ratio is 1. Equal applications are counted first and learnt from
    once, by weight.
    """
    numbers = {"income": "applicant_income_000s", "loan_amount": "loan_amount_000s"}
    categories = {"loan_type": "loan_type_name", "loan_purpose": "loan_purpose_name", "ethnicity": "applicant_ethnicity_name"}
    alike = store_step(_decided(spark, tables_dir, *numbers.values(), **categories).groupBy(
        *numbers.values(), *categories).agg(F.count("*").alias("n"), F.count_if("denied").alias("n_denied")), "alike-loans")
    counts = [F.sum("n").alias("n"), F.sum("n_denied").alias("n_denied")]
    values = alike.unpivot(["n", "n_denied"], list(categories), "feature", "value").groupBy("feature", "value").agg(*counts)
    levels = sorted(map(tuple, values.collect()), key=lambda v: (v[0], -v[2], v[1]))  # a few names per category
    result = "feature string, value string, n long, n_denied long, odds_ratio double"
    if not levels:
        return spark.createDataFrame([], result)
    bases = [v for i, v in enumerate(levels) if i == 0 or levels[i - 1][0] != v[0]]
    others = [v for v in levels if v not in bases]
    columns = [F.log2(c).alias(name) for name, c in numbers.items()] + [
        (F.col(feature) == value).cast("double").alias(f"is_{i}") for i, (feature, value, _, _) in enumerate(others)]
    outcomes = F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("n_denied").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("n_denied")).cast("double").alias("weight"))))
    points = alike.select(*columns, outcomes).where("weight > 0")
    features = [*numbers, *[f"is_{i}" for i in range(len(others))]]
    weights = logistic_fit(assemble(points, features), reg, intercept=True, weight="weight").coefficients.toArray()
    whole = tuple(alike.agg(*counts).first())
    rows = [(*v, exp(w)) for v, w in zip([*[(name, "", *whole) for name in numbers], *others], weights)]
    return spark.createDataFrame(rows + [(*v, 1.0) for v in bases], result)

"""Models over the claims: next-month forecasts, spending-profile clusters
and a disallowance classifier.

All three run as Spark plans: the forecast is a per-deputy least-squares
fit from aggregated sums; the clusters and the classifier use Spark MLlib
(k-means and logistic regression), which train over partitioned data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.keys import is_person_tax_id
from spendlake.functions.parsing import digits_int, issue_time, money
from spendlake.functions.text import category
from spendlake.operators.star import not_sentinel
from spendlake.plans.lake_jobs import claims
from spendlake.plans.reports import monthly_spend

HALF_LIFE_MONTHS = 12
# Category value for lines whose description is missing or blank.
NO_CATEGORY = "(none)"


def _month_text(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def spend_forecast(monthly: DataFrame, half_life: int = HALF_LIFE_MONTHS) -> DataFrame:
    """Net spend per deputy in the month after the latest one of the data.

    A least-squares line through (month, net) over the deputy's whole history
    is extended to that month. A month counts half as much as one ``half_life``
    months later; months without lines count as zero spend, so a deputy who
    left fades out. With one month of history the forecast is its spend."""
    m = monthly.select(
        "numeroDeputadoID",
        (F.col("ano") * 12 + F.col("mes") - 1).alias("_m"),
        F.coalesce(F.col("net_amount"), F.lit(0)).cast("double").alias("_y"),
    )
    last = m.agg(F.max("_m")).first()[0] or 0
    x = F.col("_m") - last
    decay = 0.5 ** (1 / half_life)
    w = F.pow(F.lit(decay), -x)
    sums = m.groupBy("numeroDeputadoID").agg(
        F.sum(w * F.col("_y")).alias("sy"),
        F.sum(w * x * F.col("_y")).alias("sxy"),
        F.count(F.lit(1)).alias("observed"),
        (last - F.min("_m") + 1).cast("int").alias("n"),
    )
    ages = F.sequence(F.lit(0), F.col("n") - 1)

    def weighted(power: int) -> F.Column:
        """Sum over all months, with lines or not, of weight times age to ``power``."""
        return F.aggregate(ages, F.lit(0.0), lambda total, age: total + F.pow(F.lit(decay), age) * F.pow(age, F.lit(power)))

    sums = sums.withColumns({"sw": weighted(0), "sx": -weighted(1), "sxx": weighted(2)})
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") > 1, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(0.0)
    mean = F.col("sy") / F.col("sw")
    return sums.select(
        "numeroDeputadoID",
        _month_text(F.lit(last + 1)).alias("forecast_month"),
        F.col("n").alias("history_months"),
        F.col("observed").alias("observed_months"),
        mean.alias("mean_net"),
        slope.alias("trend_per_month"),
        F.greatest(mean + slope * (1 - F.col("sx") / F.col("sw")), F.lit(0.0)).alias("forecast_net"),
    )


def monthly_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month net spend per deputy from the monthly history of a folder's claims."""
    return spend_forecast(monthly_spend(claims(spark, folder)))


CLUSTERS = 6
SEED = 7


def category_mix(lines: DataFrame) -> DataFrame:
    """Per deputy and year: positive net spend per category, one column per
    category (the expense catalogue, a few dozen entries)."""
    named = F.coalesce(F.nullif(category("descricao"), F.lit("")), F.lit(NO_CATEGORY))
    per = not_sentinel(lines).groupBy("numeroDeputadoID", "ano", named.alias("category")).agg(
        F.sum(money("valorLiquido")).cast("double").alias("net")
    ).where(F.col("net") > 0)
    return per.groupBy("numeroDeputadoID", "ano").pivot("category").agg(F.first("net")).na.fill(0.0)


def spend_clusters(mix: DataFrame, k: int = CLUSTERS, seed: int = SEED):
    """K-means over category shares (each row scaled to sum to 1). Returns
    the rows with ``cluster``, ``total_net``, ``top_category`` and
    ``top_share``, and the fitted model."""
    cats = [c for c in mix.columns if c not in ("numeroDeputadoID", "ano")]
    total = sum((F.col(f"`{c}`") for c in cats), F.lit(0.0))
    # Category texts can hold characters that the assembler reads as paths, so columns are numbered for it.
    numbered = [F.col(f"`{c}`").alias(f"_spend_{i}") for i, c in enumerate(cats)]
    with_total = mix.select("*", *numbered, total.alias("total_net")).where(F.col("total_net") > 0)
    assembled = VectorAssembler(inputCols=[f"_spend_{i}" for i in range(len(cats))], outputCol="_raw").transform(with_total)
    shares = Normalizer(inputCol="_raw", outputCol="features", p=1.0).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(shares)
    parts = [F.struct(F.col(f"`{c}`").alias("v"), F.lit(c).alias("name")) for c in cats]
    top = F.greatest(*parts) if len(parts) > 1 else parts[0]
    out = model.transform(shares).select(
        "numeroDeputadoID",
        "ano",
        "cluster",
        "total_net",
        top.getField("name").alias("top_category"),
        (top.getField("v") / F.col("total_net")).alias("top_share"),
        "features",
    )
    return out, model


def deputy_spend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Deputy-years grouped by the category mix of their net spend."""
    rows, _ = spend_clusters(category_mix(claims(spark, folder)))
    return rows.drop("features")


HOLDOUT_BUCKETS = 5


def disallowance_features(lines: DataFrame) -> DataFrame:
    """Per non-sentinel line with a positive gross amount: the label (part
    of the amount disallowed) and raw features. A line's split is fixed by a
    hash of its receipt id, so one receipt never sits in both."""
    t = issue_time("dataEmissao")
    month_start = F.try_make_timestamp_ntz("ano", "mes", F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    gross = money("valorDocumento")
    return not_sentinel(lines).where(F.col("valorDocumento") > 0).select(
        "idDocumento",
        "numeroDeputadoID",
        F.coalesce(F.nullif(category("descricao"), F.lit("")), F.lit(NO_CATEGORY)).alias("category"),
        "valorDocumento",
        (F.coalesce(money("valorGlosa"), F.lit(0)) > 0).cast("double").alias("label"),
        F.log1p(F.col("valorDocumento")).alias("log_gross"),
        F.coalesce(is_person_tax_id("cnpjCPF"), F.lit(False)).cast("double").alias("person_supplier"),
        F.coalesce(digits_int("tipoDocumento"), F.lit(-1)).cast("string").alias("document_type"),
        (gross % 100 == 0).cast("double").alias("round_amount"),
        F.coalesce(F.datediff(t, month_start), F.lit(0)).cast("double").alias("issue_gap_days"),
        t.isNull().cast("double").alias("no_issue_time"),
        F.when(F.abs(F.xxhash64("idDocumento")) % HOLDOUT_BUCKETS == 0, "test").otherwise("train").alias("split"),
    )


def disallowance_pipeline() -> Pipeline:
    """Index and one-hot encode categories and document types, assemble features, fit a logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["category", "document_type"], outputCols=["_cat_i", "_type_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cat_i", "_type_i"], outputCols=["_cat_v", "_type_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["_cat_v", "_type_v", "log_gross", "person_supplier", "round_amount", "issue_gap_days", "no_issue_time"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def disallowance_scores(lines: DataFrame):
    """Train on the ``train`` split and score every line; returns the scored
    rows (``disallow_probability``) and the fitted pipeline."""
    data = disallowance_features(lines)
    model = disallowance_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).select(
        "idDocumento",
        "numeroDeputadoID",
        "category",
        "valorDocumento",
        "label",
        "split",
        F.element_at(vector_to_array("probability"), 2).alias("disallow_probability"),
    )
    return scored, model


def disallowance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible line with its hold-out split and its modelled probability of a disallowance."""
    scored, _ = disallowance_scores(claims(spark, folder))
    return scored

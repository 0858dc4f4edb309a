"""Screens that rank claim lines and suppliers for review.

- :func:`anomaly_scores`: how unusual each line's gross amount is against
  three peer groups (the deputy's own lines in the category, the supplier's
  lines in the category, and the category in the year), as z-scores of the
  log amount. Lines without enough such peers are compared with all lines. Group statistics are aggregated and joined back; a hot group
  is a skewed join key, which adaptive execution splits.
- :func:`name_matches`: claim suppliers whose tax id is missing or malformed,
  matched to register companies of a like name. Lines are first reduced to one
  row per normalised name. Names meet companies on the rarest words of the
  company's name, one wrong letter in a word allowed, and edit distance scores the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.keys import company_key, supplier_key
from spendlake.functions.parsing import null_if_empty
from spendlake.functions.text import category, normalized_name
from spendlake.operators.quality import tax_id_verdicts
from spendlake.plans.lake_jobs import claims
from spendlake.sources.folder import load

#: Legal forms that end a company's name.
LEGAL_ENDINGS = r"(\s+(-\s*)?(LTDA|ME|MEI|EPP|EIRELI|CIA|SA|S/A|S\.A)\.?)+$"
#: Words of a company's name by which it is looked up, rarest first.
RARE_WORDS = 2
#: Shorter words must be spelt alike.
MIN_MISSPELT = 5
MIN_NAME_SCORE = 0.8
#: Parts into which the companies of one word are dealt.
WORD_PARTS = 16

PEER_GROUPS = {
    "z_deputy": ("numeroDeputadoID", "category"),
    "z_supplier": ("supplier_id", "category"),
    "z_category": ("category", "ano"),
}
MIN_PEERS = 5


def anomaly_scores(lines: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """One row per claim line: z-scores of the gross amount within each peer
    group (NULL when the group has fewer than ``min_peers`` lines or no
    spread) and ``anomaly_score``, the largest absolute z-score, or that among
    all lines if no group gives one.

    Amounts count by the logarithm of one more than their size, with their
    sign, so refunds are scored too; a missing amount counts as zero."""
    amount = F.coalesce("valorDocumento", F.lit(0.0))
    base = lines.select(
        "idDocumento",
        "numeroDeputadoID",
        supplier_key("cnpjCPF").alias("supplier_id"),
        category("descricao").alias("category"),
        "ano",
        "valorDocumento",
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("_x"),
    )
    mean, spread = base.agg(F.avg("_x"), F.stddev_pop("_x")).first()
    scored = base
    for name, keys in PEER_GROUPS.items():
        renamed = [F.col(k).alias(f"_{name}_{k}") for k in keys]
        stats = base.groupBy(*renamed).agg(
            F.avg("_x").alias(f"_{name}_mean"), F.stddev_pop("_x").alias(f"_{name}_std"), F.count(F.lit(1)).alias(f"_{name}_n")
        )
        cond = [scored[k].eqNullSafe(stats[f"_{name}_{k}"]) for k in keys]
        z = F.when(
            (F.col(f"_{name}_n") >= min_peers) & (F.col(f"_{name}_std") > 0),
            (F.col("_x") - F.col(f"_{name}_mean")) / F.col(f"_{name}_std"),
        )
        scored = scored.join(stats, cond, "left").withColumn(name, z).drop(*stats.columns)
    among_all = F.abs(F.col("_x") - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
    score = F.coalesce(F.greatest(*[F.abs(F.col(n)) for n in PEER_GROUPS]), among_all)
    return scored.select(
        "idDocumento", "numeroDeputadoID", "supplier_id", "category", "ano", "valorDocumento", *PEER_GROUPS, score.alias("anomaly_score")
    )


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly scores of every claim line of a folder."""
    return anomaly_scores(claims(spark, folder))


def _core(name: str) -> Column:
    """A normalised name without legal forms at its end."""
    return F.regexp_replace(normalized_name(name), LEGAL_ENDINGS, "")


def _words(core: str) -> Column:
    return F.array_distinct(F.filter(F.split(core, r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _spellings(word: Column) -> Column:
    """The word, and the word without each of its letters: two words that differ
    by a wrong, missing or extra letter, or by two swapped ones, have one in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    return F.when(F.length(word) < MIN_MISSPELT, F.array(word)).otherwise(F.array_distinct(F.concat(F.array(word), shorter)))


def _near_words(asked: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs (``near``, ``word``) of words in the two tables that are alike but for a letter."""
    near = asked.select(F.col("word").alias("near")).distinct().select("near", F.explode(_spellings(F.col("near"))).alias("key"))
    return near.join(words.select("word").distinct().select("word", F.explode(_spellings(F.col("word"))).alias("key")), "key").select("near", "word").distinct()


def similar_names(names: DataFrame, cores: DataFrame, min_score: float) -> DataFrame:
    """Pairs (``asked``, ``core``, ``score``) of texts in ``names`` (column
    ``asked``) and ``cores`` (column ``core``) that are equal or share one of
    the core's rarest words but for a letter, with at least ``min_score`` of their letters alike
    by edit distance.

    Spellings are compared once for each word, not for each name, and pairs are
    scored where they meet. The names of a frequent word are dealt out to many tasks."""
    words = cores.select("core", F.explode(_words("core")).alias("word"))
    counted = words.join(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word")
    rarest = counted.groupBy("core").agg(F.slice(F.array_sort(F.collect_list(F.struct("n", "word"))), 1, RARE_WORDS).alias("rarest"))
    keys = rarest.select("core", F.explode("rarest.word").alias("word"))
    asked = names.select("asked", F.explode(_words("asked")).alias("word"))
    meant = asked.withColumnRenamed("word", "near").join(_near_words(asked, keys), "near").select("asked", "word").distinct()
    # Few rows become many pairs, so the number of tasks is fixed and not left to the size of the rows.
    tasks = int(cores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.withColumn("part", F.pmod(F.xxhash64("core"), F.lit(WORD_PARTS))).repartition(tasks, "word", "part")
    meant = meant.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1)).cast("array<bigint>"))).repartition(tasks, "word", "part")
    longer = F.greatest(F.length("asked"), F.length("core"))
    close = (F.col("asked") != F.col("core")) & (F.least(F.length("asked"), F.length("core")) >= min_score * longer)
    pairs = meant.join(dealt.hint("shuffle_hash"), ["word", "part"]).where(close)
    scored = pairs.select("asked", "core", (1 - F.levenshtein("asked", "core") / longer).alias("score")).where(F.col("score") >= min_score)
    equal = names.select("asked").distinct().join(cores.select("core").distinct(), F.col("asked") == F.col("core"))
    return scored.distinct().unionByName(equal.withColumn("score", F.lit(1.0)))


def name_matches(lines: DataFrame, register: DataFrame, min_score: float = MIN_NAME_SCORE) -> DataFrame:
    """Supplier names on lines with an unusable tax id, with the register
    companies whose names are most like theirs, the score from ``min_score`` to 1
    (equal but for the legal form), and how many companies share that score
    (NULL company if none is alike)."""
    verdicts = tax_id_verdicts(lines)
    unusable = lines.join(verdicts, lines["cnpjCPF"].eqNullSafe(verdicts["_tax_text"]), "left").where(
        ~F.coalesce(F.col("_tax_ok"), F.lit(False)) & F.col("fornecedor").isNotNull()
    )
    names = unusable.groupBy(normalized_name("fornecedor").alias("supplier_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("fornecedor").alias("spellings")
    ).where(F.col("supplier_name") != "").withColumn("asked", _core("supplier_name"))
    companies = register.select(
        company_key(null_if_empty("cnpj_root")).alias("company_id"),
        F.col("corporate_name").alias("company_name"),
        _core("corporate_name").alias("core"),
    ).where(F.col("company_id").isNotNull() & F.col("core").isNotNull()).distinct()
    asked, cores = names.select("asked").distinct(), companies.select("core").distinct()
    # No other name is as good as an equal one, so only names without one are searched.
    equal = asked.join(cores, F.col("asked") == F.col("core")).withColumn("score", F.lit(1.0))
    others = asked.join(cores, F.col("asked") == F.col("core"), "left_anti")
    found = equal.unionByName(similar_names(others, cores, min_score)).join(companies, "core")
    counted = found.groupBy("asked", "score").agg(F.count_distinct("company_id").alias("n"))
    best = counted.groupBy("asked").agg(F.max("score").alias("score"), F.max_by("n", "score").alias("candidates"))
    return names.join(found.join(best, ["asked", "score"]), "asked", "left").select(
        "supplier_name",
        "lines",
        "spellings",
        "company_id",
        "company_name",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "score",
    )


def supplier_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Register candidates for the supplier names of lines with unusable tax ids in a folder."""
    return name_matches(claims(spark, folder), load(spark, folder, "company_register"))

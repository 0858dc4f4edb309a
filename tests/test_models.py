"""Screens and models against brute-force answers or held-out accuracy on
small made-up inputs."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from spendlake.plans.models import disallowance_scores, spend_clusters, spend_forecast
from spendlake.plans import screening
from spendlake.plans.screening import anomaly_scores, name_matches
from spendlake.schemas import CLAIM_LINE_COLUMNS, CLAIM_LINES


def _lines(spark, records):
    rows = []
    for rec in records:
        values = dict.fromkeys(CLAIM_LINE_COLUMNS)
        values.update(rec)
        rows.append(tuple(values[c] for c in CLAIM_LINE_COLUMNS))
    return spark.createDataFrame(rows, CLAIM_LINES)


def _random_lines(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        out.append(
            dict(
                idDocumento=i + 1,
                numeroDeputadoID=rng.randint(1, 4),
                cnpjCPF=rng.choice(["111.111.110/0010-0", "222.222.220/0010-0", None]),
                descricao=rng.choice(["FUEL", "MEAL", " meal "]),
                ano=rng.choice([2017, 2018]),
                mes=rng.randint(1, 12),
                valorDocumento=rng.choice([round(rng.lognormvariate(4, 1), 2), -5.0, 0.0]),
                valorLiquido=round(rng.uniform(1, 500), 2),
                fornecedor=rng.choice(["Posto Sol Ltda.", "POSTO  SOL LTDA", "Restaurante Lua"]),
            )
        )
    return out


def test_anomaly_scores_match_pandas(spark):
    records = _random_lines(400, 1)
    got = anomaly_scores(_lines(spark, records)).toPandas().set_index("idDocumento").sort_index()
    df = pd.DataFrame(records)
    df["category"] = df["descricao"].str.strip().str.upper()
    df["supplier_id"] = df["cnpjCPF"].map(lambda t: None if t is None else "J0" + t[0:3] + t[4:7] + t[8:10])
    df["x"] = np.sign(df["valorDocumento"]) * np.log1p(df["valorDocumento"].abs())
    for name, keys in {"z_deputy": ["numeroDeputadoID", "category"], "z_supplier": ["supplier_id", "category"], "z_category": ["category", "ano"]}.items():
        g = df.groupby(keys, dropna=False)["x"]
        stats = g.agg(["mean", "count", lambda s: s.std(ddof=0)]).rename(columns={"<lambda_0>": "std"}).reset_index()
        merged = df.merge(stats, on=keys, how="left")
        z = np.where((merged["count"] >= 5) & (merged["std"] > 0), (merged["x"] - merged["mean"]) / merged["std"], np.nan)
        want = pd.Series(z, index=merged["idDocumento"]).sort_index()
        assert np.allclose(got[name].astype(float).to_numpy(), want.to_numpy(), equal_nan=True, atol=1e-9)
    assert got["anomaly_score"].notna().all()


def test_lines_without_peers_are_scored_among_all(spark):
    records = [dict(idDocumento=i, descricao=f"KIND {i}", ano=2017, valorDocumento=v) for i, v in enumerate([10.0, 10.0, 10.0, -5.0, None, 9000.0])]
    scores = {r.idDocumento: r.anomaly_score for r in anomaly_scores(_lines(spark, records)).collect()}
    assert None not in scores.values() and max(scores, key=scores.get) == 5


def test_name_matches_brute_force(spark):
    records = [
        dict(idDocumento=1, cnpjCPF=None, fornecedor="Posto Sol Ltda."),
        dict(idDocumento=2, cnpjCPF="", fornecedor="POSTO  SOL LTDA"),
        dict(idDocumento=3, cnpjCPF="bad", fornecedor="Lua Bar"),
        dict(idDocumento=4, cnpjCPF="112.223.330/0018-1", fornecedor="Posto Sol Ltda"),
        dict(idDocumento=5, cnpjCPF=None, fornecedor="Padaria Estrella"),
        dict(idDocumento=6, cnpjCPF=None, fornecedor="Alfa Comércio"),
    ]
    register = spark.createDataFrame(
        [("1", "POSTO SOL LTDA", "s0"), ("2", "Posto Sol Ltda.", "s0"), ("3", "OUTRA", "s1"),
         ("4", "PADARIA ESTRELA ME", "s1"), ("5", "ALFA COMERCIO LTDA", "s1"), ("6", "PADARIA DA LUA", "s1"), ("7", None, "s1")],
        "cnpj_root string, corporate_name string, shard string",
    )
    got = sorted((tuple(r) for r in name_matches(_lines(spark, records), register).collect()), key=repr)
    assert got == sorted(
        [
            ("POSTO SOL LTDA", 2, 2, "J000000001", "POSTO SOL LTDA", 2, 1.0),
            ("POSTO SOL LTDA", 2, 2, "J000000002", "Posto Sol Ltda.", 2, 1.0),
            ("PADARIA ESTRELLA", 1, 1, "J000000004", "PADARIA ESTRELA ME", 1, 1 - 1 / 16),
            ("ALFA COMERCIO", 1, 1, "J000000005", "ALFA COMERCIO LTDA", 1, 1.0),
            ("LUA BAR", 1, 1, None, None, 0, None),
        ],
        key=repr,
    )


def test_misspelt_names_meet_their_company(spark):
    names = {"PETROBRAZ": "PETROBRAS", "CHURASCARIA": "CHURRASCARIA", "POSTO ALVORADDA": "POSTO ALVORADA", "HOTEL NACOINAL": "HOTEL NACIONAL"}
    records = [dict(idDocumento=i, fornecedor=name) for i, name in enumerate(names, 1)]
    register = spark.createDataFrame([(str(i), f"{name} SA", "s0") for i, name in enumerate([*names.values(), "PETROLINA", "SOL"])], "cnpj_root string, corporate_name string, shard string")
    found = {r.supplier_name: r.company_name for r in name_matches(_lines(spark, records), register).collect()}
    assert found == {name: f"{right} SA" for name, right in names.items()}


def test_forecast_matches_polyfit(spark):
    rng = random.Random(4)
    rows = []
    for dep in range(1, 6):
        months = sorted(rng.sample(range(2015 * 12, 2015 * 12 + 30), rng.randint(1, 20)))
        rows += [(dep, m // 12, m % 12 + 1, float(rng.randint(0, 1000))) for m in months]
    monthly = spark.createDataFrame(rows, "numeroDeputadoID long, ano int, mes int, net_amount double")
    got = {r.numeroDeputadoID: r.forecast_net for r in spend_forecast(monthly).collect()}
    last = max(y * 12 + m - 1 for _, y, m, _ in rows)
    for dep in range(1, 6):
        series = {y * 12 + m - 1: v for d, y, m, v in rows if d == dep}
        xs = np.arange(min(series), last + 1)
        ys = [series.get(x, 0.0) for x in xs]
        want = ys[0]
        if len(xs) >= 2:
            # polyfit squares its weights.
            slope, at_last = np.polyfit(xs - last, ys, 1, w=0.5 ** ((last - xs) / 24))
            want = slope + at_last
        assert math.isclose(got[dep], max(want, 0.0), rel_tol=1e-7, abs_tol=1e-6)


def test_clusters_assign_nearest_center(spark):
    rng = random.Random(2)
    rows = [(d, 2017, float(rng.randint(0, 100)), float(rng.randint(0, 100)), float(rng.randint(1, 100))) for d in range(60)]
    mix = spark.createDataFrame(rows, "numeroDeputadoID long, ano int, FUEL double, MEAL double, POST double")
    out, model = spend_clusters(mix, k=3, seed=1)
    centers = np.array(model.clusterCenters())
    for r in out.collect():
        v = r.features.toArray()
        assert r.cluster == int(np.argmin(((centers - v) ** 2).sum(axis=1)))


def test_disallowance_model_learns_a_planted_rule(spark):
    rng = random.Random(6)
    records = []
    for i in range(3000):
        cat = rng.choice(["FUEL", "MEAL", "HOTEL", "TAXI", "", None])
        gross = round(rng.uniform(10, 900), 2)
        disallowed = cat == "HOTEL" or (cat == "TAXI" and rng.random() < 0.1)
        records.append(
            dict(idDocumento=i + 1, numeroDeputadoID=1, descricao=cat, ano=2018, mes=3, valorDocumento=gross,
                 valorGlosa=round(gross / 2, 2) if disallowed else 0.0, valorLiquido=gross, tipoDocumento="0",
                 dataEmissao="2018-03-10")
        )
    scored, _ = disallowance_scores(_lines(spark, records))
    test = scored.where(F.col("split") == "test").withColumn("rawPrediction", F.col("disallow_probability"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    assert test.count() > 400
    assert auc > 0.9


def test_names_with_an_equal_company_are_not_searched(spark, monkeypatch):
    searched, search = [], screening.similar_names

    def recording(names, cores, min_score):
        searched.extend(r.asked for r in names.collect())
        return search(names, cores, min_score)

    monkeypatch.setattr(screening, "similar_names", recording)
    records = [dict(idDocumento=1, fornecedor="Posto Sol Ltda"), dict(idDocumento=2, fornecedor="Padaria Estrella")]
    register = spark.createDataFrame([("1", "POSTO SOL", "s0"), ("2", "PADARIA ESTRELA", "s0")], "cnpj_root string, corporate_name string, shard string")
    assert {r.company_name for r in name_matches(_lines(spark, records), register).collect()} == {"POSTO SOL", "PADARIA ESTRELA"}
    assert searched == ["PADARIA ESTRELLA"]

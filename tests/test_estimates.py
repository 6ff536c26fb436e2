"""Estimates, the forecast and the outlier flags against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from dimloom.operators.quantiles import kth_smallest
from dimloom.plans import catalog, estimates
from tests.conftest import assert_same_rows, data_folder


def source_pdf(spark, scale):
    return spark.read.parquet(f"{data_folder(scale)}/source_car_data.parquet").toPandas()


def lower_quantile(values, q):
    v = sorted(values)
    return v[math.ceil(q * len(v)) - 1]


def test_kth_smallest_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(None, float(rng.randint(0, 50))) for _ in range(41)]
    rows += [(f"g{i}", float(rng.randint(0, 9))) for i in range(40) for _ in range(rng.randint(1, 9))]
    rows += [("g0", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = kth_smallest(df, ["g"], "v", q, "out").collect()
        groups: dict = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        expected = [(g, lower_quantile(vs, q)) for g, vs in groups.items()]
        assert_same_rows([tuple(r) for r in got], expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_outliers_match_brute_force(spark, scale):
    pdf = source_pdf(spark, scale)
    ok = pdf["Model_ID"].notna() & pdf["Revenue"].notna() & (pdf["Units_Sold"] > 0)
    rows = pdf[ok].copy()
    rows["x"] = rows["Revenue"].astype(float) / rows["Units_Sold"].astype(float)
    expected = []
    for _, grp in rows.groupby("Model_ID"):
        m = lower_quantile(grp["x"].tolist(), 0.5)
        d = (grp["x"] - m).abs()
        mad = lower_quantile(d.tolist(), 0.5)
        if mad > 0:
            for (_, r), di in zip(grp.iterrows(), d):
                if di > 5 * mad:
                    expected.append(
                        tuple(None if pd.isna(r[c]) else r[c] for c in estimates.SOURCE_ALL) + (r["x"], m, di / mad)
                    )
    got = catalog.revenue_outlier_sales(spark, data_folder(scale))
    actual = [tuple(r) for r in got.collect()]
    def norm(t):
        return tuple(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v for v in t)

    assert_same_rows([norm(t) for t in actual], [norm(t) for t in expected])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_dealers_within_bounds(spark, scale):
    pdf = source_pdf(spark, scale)
    exact = pdf[pdf["Branch_ID"].notna()].groupby("Branch_ID")["Dealer_ID"].nunique()
    got = {r["Branch_ID"]: r["approx_dealers"] for r in catalog.approx_dealers_per_branch(spark, data_folder(scale)).collect()}
    assert set(got) == set(exact.index)
    for b, n in exact.items():
        if n < 10:
            assert got[b] == n
        else:
            assert abs(got[b] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_within_rank_error(spark, scale):
    pdf = source_pdf(spark, scale)
    ok = pdf["Revenue"].notna() & (pdf["Units_Sold"] > 0)
    rows = pdf[ok].copy()
    rows["x"] = rows["Revenue"].astype(float) / rows["Units_Sold"].astype(float)
    rows["cat"] = rows["Model_ID"].map(lambda m: None if m is None or pd.isna(m) else m.split("-")[0])
    got = catalog.approx_revenue_per_unit_quantiles(spark, data_folder(scale)).collect()
    assert len(got) == rows["cat"].nunique(dropna=False)
    for r in got:
        vals = sorted(rows[rows["cat"].isna() if r["Model_catagory"] is None else rows["cat"] == r["Model_catagory"]]["x"])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [j + 1 for j, v in enumerate(vals) if v == r[col]]
            assert positions and min(abs(j - target) for j in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_top_models_bounds(spark, scale):
    pdf = source_pdf(spark, scale)
    counts = pdf[pdf["Model_ID"].notna()].groupby("Model_ID").size()
    n = counts.sum()
    got = {r["Model_ID"]: r["est_sales"] for r in catalog.approx_top_models(spark, data_folder(scale)).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.002 * n


def test_sampled_revenue_close_on_large_years(spark):
    # Made-up sales: two years with 200,000 rows each.
    df = spark.range(400_000).selectExpr(
        "CAST(2023 + id % 2 AS INT) AS Year", "CAST(100 + id % 37 AS BIGINT) AS Revenue"
    )
    exact = {r["Year"]: r["s"] for r in df.groupBy("Year").agg({"Revenue": "sum"}).withColumnRenamed("sum(Revenue)", "s").collect()}
    got = estimates.sampled_revenue_by_year(df, seed=11).collect()
    for r in got:
        assert abs(r["est_revenue"] - exact[r["Year"]]) <= 0.05 * exact[r["Year"]]
        assert 1500 < r["sample_rows"] < 2500


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_matches_least_squares(spark, scale):
    pdf = source_pdf(spark, scale)
    rows = pdf[pdf["Branch_ID"].notna() & pdf["Year"].notna() & pdf["Month"].between(1, 12)].copy()
    rows["t"] = rows["Year"].astype(int) * 12 + rows["Month"].astype(int) - 1
    last = rows["t"].max()
    got = {r["Branch_ID"]: r for r in catalog.branch_units_forecast(spark, data_folder(scale)).collect()}
    assert set(got) == set(rows["Branch_ID"].unique())
    for b, grp in rows.groupby("Branch_ID"):
        per = grp.groupby("t")["Units_Sold"].sum()
        months = np.arange(grp["t"].min(), last + 1)
        y = np.array([float(per.get(t, 0) or 0) for t in months])
        slope, icpt = np.polyfit(months.astype(float), y, 1) if len(months) > 1 else (0.0, y[0])
        expected = max(0.0, icpt + slope * (last + 1))
        assert math.isclose(got[b]["forecast_units"], expected, rel_tol=1e-6, abs_tol=1e-6)
        assert got[b]["forecast_year"] * 12 + got[b]["forecast_month"] - 1 == last + 1

import math

import numpy as np
import pandas as pd
import pytest

from hourbank.operators import cohorts, stats

COLUMNS = ["bank_id", "bank_name", "n_members", "n_active_members", "avg_delay", "n_transf_tot", "amount_tot",
           "ntransf_per_member", "amount_per_member", "pc_active", "avg_seniority", "density",
           "median_centrality", "pc_inert", "npost_per_member", "avg_age", "pc_known_age", "pc_gender_null",
           "pc_females", "pc_males", "avg_centrality", "n_popular_members"]
SCHEMA = ("bank_id long, bank_name string, n_members long, n_active_members long, avg_delay double, "
          "n_transf_tot long, amount_tot long, ntransf_per_member double, amount_per_member double, "
          "pc_active double, avg_seniority double, density double, median_centrality double, pc_inert double, "
          "npost_per_member double, avg_age double, pc_known_age double, pc_gender_null double, "
          "pc_females double, pc_males double, avg_centrality double, n_popular_members long")


def _profiles():
    """Made-up wide profiles of 24 banks, with missing values and a few degenerate banks."""
    rng = np.random.RandomState(7)
    rows = []
    for b in range(1, 25):
        members = int(rng.randint(2, 400))
        transf = int(rng.randint(1, 5000))
        amount = -int(transf * rng.randint(1800, 7200))
        rows.append([b, f"bank {b}", members, int(rng.randint(0, members)),
                     None if b % 5 == 0 else float(rng.randint(0, 300)), transf, amount,
                     round(transf / members, 1), round(amount / members, 1), float(rng.randint(0, 10000)) / 100,
                     None if b % 7 == 0 else float(rng.randint(10, 2000)), float(rng.rand()), float(rng.rand() / 3),
                     float(rng.randint(0, 10000)) / 100, float(rng.randint(0, 50)) / 10,
                     None if b % 4 == 0 else float(rng.randint(20, 80)), 50.0, 10.0, 40.0, 50.0,
                     float(rng.rand()), int(rng.randint(0, 5))])
    rows[2][5], rows[2][6] = 0, 0            # bank 3: no exchanges
    rows[3][2] = 1                            # bank 4: a single member
    rows[5][13] = math.inf                    # bank 6: an infinite share
    rows[8][2] = None                         # bank 9: unknown member count
    return rows


@pytest.fixture(scope="module")
def profile_rows(spark):
    return spark.createDataFrame(_profiles(), SCHEMA)


@pytest.fixture(scope="module")
def frames(spark, profile_rows):
    raw = cohorts.functional_banks(cohorts.in_hours(profile_rows))
    imputed = cohorts.impute_profiles(raw)
    pdf = pd.DataFrame(_profiles(), columns=COLUMNS)
    pdf["amount_tot"] = -pdf["amount_tot"] / 3600
    pdf["amount_per_member"] = -pdf["amount_per_member"] / 3600
    func = pdf[(pdf.n_transf_tot > 0) & (pdf.n_members >= 2)].copy()
    return raw, imputed, func


def test_functional_and_active(spark, profile_rows):
    ids = {r.bank_id for r in cohorts.functional_banks(profile_rows).collect()}
    assert 3 not in ids and 4 not in ids and 9 not in ids and len(ids) == 21
    assert len({r.bank_id for r in cohorts.functional_banks(profile_rows, 0).collect()}) == 23
    active = {r.bank_id for r in cohorts.active_banks(profile_rows).collect()}
    assert active <= ids


def test_impute_matches_pandas(frames):
    _, imputed, func = frames
    exp = func.replace([math.inf, -math.inf], np.nan).set_index("bank_id")[cohorts.IMPUTED_COLUMNS].astype(float)
    for c in cohorts.MEAN_IMPUTED:
        exp[c] = exp[c].fillna(exp[c].mean())
    exp = exp.fillna(0.0)
    got = imputed.toPandas().set_index("bank_id").loc[exp.index, cohorts.IMPUTED_COLUMNS]
    assert np.allclose(got.values, exp.values)


def test_transform_features(frames):
    _, imputed, _ = frames
    feats = cohorts.transform_features(imputed).toPandas().set_index("bank_id")
    imp = imputed.toPandas().set_index("bank_id").loc[feats.index]
    assert list(feats.columns) == cohorts.FEATURE_COLUMNS

    def abslog(x):
        return math.log10(x) if x > 1 else (-math.log10(-x) if x < -1 else 0.0)
    assert np.allclose(feats["abslog_amount_tot"], imp["amount_tot"].map(abslog))
    assert np.allclose(feats["sqrt_pc_inert"], np.sqrt(np.abs(imp["pc_inert"])))


def test_pca_scores_properties(frames):
    _, imputed, _ = frames
    feats = cohorts.transform_features(imputed)
    scores = cohorts.pca_scores(feats, 3).toPandas().set_index("bank_id")
    x = feats.toPandas().set_index("bank_id").loc[scores.index, cohorts.FEATURE_COLUMNS].values
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1][:3]
    s = scores[["pc1", "pc2", "pc3"]].values
    assert np.allclose(s.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(s.var(axis=0, ddof=1), eig, rtol=1e-6)
    c = np.cov(s, rowvar=False)
    assert abs(c[0, 1]) < 1e-9 * eig[0] and abs(c[0, 2]) < 1e-9 * eig[0]


def test_kmeans_is_a_fixed_point(frames):
    _, imputed, _ = frames
    scores = cohorts.pca_scores(cohorts.transform_features(imputed), 3)
    for k in (3, 4):
        labels = cohorts.kmeans_labels(scores, k).toPandas()
        pts = scores.toPandas().merge(labels, on="bank_id")
        assert sorted(pts.cluster.unique()) == list(range(k))
        means = pts.groupby("cluster")[["pc1", "pc2", "pc3"]].mean()
        for _, p in pts.iterrows():
            d = ((means - p[["pc1", "pc2", "pc3"]].astype(float)) ** 2).sum(axis=1)
            assert d[p.cluster] <= d.min() * (1 + 1e-6) + 1e-12


def _labels(spark, imputed):
    return imputed.selectExpr("bank_id", "cast(pmod(bank_id, 3) as int) as cluster")


def test_cluster_summary_and_normalise(spark, frames):
    _, imputed, _ = frames
    labels = _labels(spark, imputed)
    summary = cohorts.cluster_summary(imputed, labels).toPandas().set_index(["variable", "cluster"])
    imp = imputed.toPandas()
    imp["cluster"] = imp.bank_id % 3
    for v in ["n_members", "avg_delay", "density"]:
        g = imp.groupby("cluster")[v]
        for cl in g.groups:
            row = summary.loc[(v, cl)]
            assert row["n"] == g.count()[cl]
            assert row["mean"] == pytest.approx(g.mean()[cl])
            assert row["median"] == pytest.approx(g.median()[cl])
            assert row["std"] == pytest.approx(g.std()[cl])
    norm = cohorts.min_max_normalise(imputed).toPandas().set_index("bank_id")
    vals = norm[cohorts.ANALYSIS_VARIABLES].values
    assert np.nanmin(vals) >= 0 and np.nanmax(vals) <= 1
    y = np.log10(1 + imp.set_index("bank_id").loc[norm.index, "n_members"])
    assert np.allclose(norm["n_members"], (y - y.min()) / (y.max() - y.min()))
    prof = cohorts.cluster_profile(cohorts.min_max_normalise(imputed), labels).toPandas().set_index("cluster")
    norm["cluster"] = norm.index % 3
    assert np.allclose(prof.loc[norm.groupby("cluster").median().index, "density"],
                       norm.groupby("cluster")["density"].median())


def test_typical_banks_match_sequential_trimming(spark, frames):
    raw, imputed, func = frames
    labels = _labels(spark, imputed)
    got = {(r.cluster, r.bank_id) for r in cohorts.typical_banks(raw, imputed, labels).collect()}
    imp = imputed.toPandas().set_index("bank_id")
    rawp = func.set_index("bank_id").replace([math.inf, -math.inf], np.nan)
    expected = set()
    for cl in range(3):
        s = rawp[rawp.index % 3 == cl]
        for v in cohorts.ANALYSIS_VARIABLES:
            stat = imp.loc[s.index, v] if v in ("avg_delay", "avg_seniority") else s[v]
            m, sd = stat.mean(), stat.std()
            s = s[(s[v] >= m - sd) & (s[v] <= m + sd)]
        expected |= {(cl, b) for b in s.index}
    assert expected and got == expected


def test_atypical_rules(spark, frames):
    raw, imputed, func = frames
    labels = _labels(spark, imputed)
    got = {(r.rule, r.bank_id) for r in cohorts.atypical_banks(raw, labels, extra_id=7).collect()}
    f = func.set_index("bank_id")
    cl = f.index % 3
    expected = {("small_inactive", b) for b in f[(cl == 2) & (f.n_members <= 10) & (f.pc_active == 0)
                                                 & (f.n_transf_tot < 5)].index}
    expected |= {("active", b) for b in f[(cl == 1) & ((f.pc_active != 0) | (f.index == 7))].index}
    expected |= {("low_inert", b) for b in f[(cl == 0) & (f.pc_inert <= 10)].index}
    expected |= {("large", b) for b in f[(cl == 0) & (f.n_members > 200)].index}
    assert got == expected


def test_histogram_matches_numpy(spark, profile_rows):
    rows = cohorts.functional_banks(profile_rows, 0)
    hist = stats.histogram(rows, ["n_members", "avg_delay", "pc_known_age"], 20).toPandas()
    pdf = rows.toPandas()
    for v in ["n_members", "avg_delay", "pc_known_age"]:
        x = pdf[v].dropna().astype(float).values
        lo, hi = x.min(), x.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(x, bins=20, range=(lo, hi))
        h = hist[hist.variable == v].sort_values("bin")
        assert list(h.n) == list(counts)
        assert np.allclose(h.lower, edges[:-1]) and np.allclose(h.upper, edges[1:])


def test_histogram_compare_densities(spark, frames):
    raw, _, _ = frames
    a, b = raw.where("pmod(bank_id, 3) = 1"), raw.where("pmod(bank_id, 3) = 2")
    out = stats.histogram_compare(a, b, ["avg_seniority"], 20).toPandas().sort_values("bin")
    xa = a.toPandas()["avg_seniority"].dropna().values
    xb = b.toPandas()["avg_seniority"].dropna().values
    rng = (min(xa.min(), xb.min()), max(xa.max(), xb.max()))
    da, _ = np.histogram(xa, bins=20, range=rng, density=True)
    db, _ = np.histogram(xb, bins=20, range=rng, density=True)
    assert np.allclose(out.density_a, da) and np.allclose(out.density_b, db)


def test_cluster_profile_mean_and_median(spark, frames):
    _, imputed, _ = frames
    normalised = cohorts.min_max_normalise(imputed)
    labels = imputed.select("bank_id", (imputed.bank_id % 2).cast("int").alias("cluster"))
    pdf = normalised.toPandas()
    pdf["cluster"] = pdf.bank_id % 2
    for stat in ("median", "mean"):
        got = {r.cluster: r for r in cohorts.cluster_profile(normalised, labels, stat=stat).collect()}
        want = getattr(pdf.groupby("cluster"), stat)(numeric_only=True)
        for c in (0, 1):
            for v in cohorts.ANALYSIS_VARIABLES:
                w = want.loc[c, v]
                assert (got[c][v] is None and pd.isna(w)) or got[c][v] == pytest.approx(w)
    with pytest.raises(ValueError):
        cohorts.cluster_profile(normalised, labels, stat="mode")

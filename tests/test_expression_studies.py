"""Studies of stored runs against a plain reading of the same rules in numpy."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from countvault import jobs
from countvault.functions.statistics import two_sided_t
from tests.brute_force import read


def t_tail(t, df):
    """The density of Student's t, integrated from |t| on as a power of the sine of an angle."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    angle = math.atan2(math.sqrt(df), abs(t))
    s = (nodes + 1) / 2
    under = np.sin(angle * s ** 4) ** (df - 1) * 4 * s ** 3 * angle * weights / 2
    return 2 * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi) * under.sum()


def test_student_t(spark):
    cases = [(t, df) for t in (0.0, 1e-9, 0.3, -1.0, 2.5, 7.0, 60.0, 1e6) for df in (1.0, 1.01, 1.5, 2.0, 3.7, 9.99, 40.0, 397.3)]
    found = spark.createDataFrame(cases, "t double, df double").select("t", "df", two_sided_t(F.col("t"), F.col("df")).alias("p")).collect()
    for r in found:
        assert r.p == pytest.approx(t_tail(r.t, r.df), abs=1e-10), r


class Runs:
    """y of every complete run, as matrices of genes by samples with counts."""

    def __init__(self, folder):
        genes, samples, cells = defaultdict(set), defaultdict(dict), defaultdict(dict)
        for r in read(folder, "stored_genes"):
            genes[r["run_no"]].add(r["gene_id"])
        for r in read(folder, "stored_samples"):
            samples[r["run_no"]][r["sample_id"]] = r
        for r in read(folder, "stored_expression"):
            cells[r["run_no"]][r["gene_id"], r["sample_id"]] = r["expression_value"]
        self.runs = {}
        for run, found in cells.items():
            if min(found.values()) < 0 or found.keys() != {(g, s) for g in genes[run] for s in samples[run]}:
                continue
            ids = sorted(genes[run])
            counts = {s: [found[g, s] for g in ids] for s in sorted(samples[run])}
            counts = {s: c for s, c in counts.items() if sum(c)}
            y = np.array([[math.log2(1 + 1e6 * v / sum(c)) for v in c] for c in counts.values()]).T
            self.runs[run] = ids, [samples[run][s] for s in counts], y


@pytest.fixture(scope="module")
def runs(small_dir):
    found = Runs(small_dir)
    assert len(found.runs) > 3
    return found.runs


def test_differential_expression(spark, small_dir, runs):
    expected = {}
    for run, (ids, samples, y) in runs.items():
        groups = defaultdict(list)
        for i, s in enumerate(samples):
            groups[s["cell_type"], s["status"]].append(i)
        for cell, a in groups:
            for other, b in groups:
                if cell != other or a >= b or min(len(groups[cell, a]), len(groups[cell, b])) < 2:
                    continue
                ya, yb = y[:, groups[cell, a]], y[:, groups[cell, b]]
                ps = []
                for ga, gb in zip(ya, yb):
                    if max(np.ptp(ga), np.ptp(gb)) <= 1e-9:
                        ps.append(None)
                        continue
                    ea, eb = ga.var(ddof=1) / len(ga), gb.var(ddof=1) / len(gb)
                    df = (ea + eb) ** 2 / (ea ** 2 / (len(ga) - 1) + eb ** 2 / (len(gb) - 1))
                    ps.append(t_tail((gb.mean() - ga.mean()) / math.sqrt(ea + eb), df))
                ranked = sorted((p for p in ps if p is not None), reverse=True)
                least, adjusted = 1.0, {}
                for i, p in enumerate(ranked):
                    least = min(least, p * len(ranked) / (len(ranked) - i))
                    adjusted[p] = least
                for g, p, fold in zip(ids, ps, yb.mean(axis=1) - ya.mean(axis=1)):
                    expected[run, cell, a, b, g] = (fold, p, adjusted.get(p))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.differential_expression(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9), key


def test_sample_components(spark, small_dir, runs):
    expected, close = {}, set()
    for run, (_, samples, y) in runs.items():
        centred = (y - y.mean(axis=1, keepdims=True)).T
        u, s, _ = np.linalg.svd(centred, full_matrices=False)
        shares = s ** 2 / (s ** 2).sum()
        for k in range(min(2, len(s))):
            if any(0 <= k + d < len(s) and abs(shares[k] - shares[k + d]) < 0.01 * max(shares[k], shares[k + d]) for d in (-1, 1)):
                close.add((run, k + 1))
            if shares[k] < 1e-9:
                continue
            scores = u[:, k] * s[k]
            lead = next(v for v in scores if abs(v) >= abs(scores).max() * (1 - 1e-6))
            for sample, v in zip(samples, scores * np.sign(lead)):
                expected[run, sample["sample_id"], k + 1] = (v, shares[k])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.sample_components(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key][1] == pytest.approx(values[1], abs=1e-6)
        if (key[0], key[2]) not in close:
            assert found[key] == pytest.approx(values, abs=1e-6), key


def test_mislabelled_samples(spark, small_dir, runs):
    expected = {}
    for run, (_, samples, y) in runs.items():
        varied = [i for i in range(len(samples)) if np.ptp(y[:, i]) > 0]
        for i in varied:
            near = defaultdict(list)
            for j in varied:
                if i != j:
                    near[samples[j]["group_name"]].append(np.corrcoef(y[:, i], y[:, j])[0, 1])
            near, own = {g: np.mean(r) for g, r in near.items()}, samples[i]["group_name"]
            tied = sorted(g for g, r in near.items() if r >= max(near.values()) - 1e-9)
            best = own if own in tied else next(iter(tied), None)
            expected[run, samples[i]["sample_id"]] = (own, near.get(own), best, near.get(best), own in near and best != own)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.mislabelled_samples(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and found
    for key, (own, own_r, best, best_r, suspect) in expected.items():
        assert (found[key][0], found[key][2], found[key][4]) == (own, best, suspect), key
        assert (found[key][1], found[key][3]) == pytest.approx((own_r, best_r), abs=1e-9), key

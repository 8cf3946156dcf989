"""Test sketch estimates against exact counts, and PageRank against a reference implementation."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.comparing import query
from wardhouse.definitions import load_job_sql
from wardhouse.reports.patients import approx_unique_patients
from wardhouse.reports.providers import provider_referral_rank


@pytest.fixture(params=["awkward", "large", "empty"])
def source(request, data_dir) -> str:
    if request.param == "large":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(f"{request.param}_source")


def test_patient_estimates_stay_within_three_percent(spark, source):
    sql = f"""
        SELECT grain, date_trunc(grain, encounter_date)::DATE AS period_start, specialty_name,
            count(*), count(DISTINCT patient_id)
        FROM (
            SELECT *, unnest(['month', 'quarter', 'year']) AS grain
            FROM ({load_job_sql("specialty_encounters")})
            WHERE encounter_date IS NOT NULL AND patient_id IS NOT NULL
                AND specialty_name IS NOT NULL
        )
        GROUP BY grain, period_start, ROLLUP (specialty_name)
    """
    exact_counts = {row[:3]: row[3:] for row in query(source, sql)}
    estimates = approx_unique_patients(spark, source).collect()
    assert len(estimates) == len(exact_counts)
    for *key, encounters, patients in estimates:
        true_encounters, true_patients = exact_counts[tuple(key)]
        assert encounters == true_encounters
        assert abs(patients - true_patients) <= 0.03 * true_patients + 1


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_referral_rank_matches_reference_pagerank(request, spark, kind):
    source = request.getfixturevalue(f"{kind}_source")
    visits = query(
        source,
        "FROM (SELECT patient_id, encounter_date, encounter_id, provider_id FROM encounters) "
        "WHERE COLUMNS(*) IS NOT NULL ORDER BY ALL",
    )
    referrals = [
        (prev[3], curr[3])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0]
        and prev[3] != curr[3]
        and curr[1] - prev[1] <= timedelta(days=30)
    ]
    out_degree = Counter(src for src, _ in referrals)
    in_degree = Counter(dst for _, dst in referrals)
    providers = {visit[3] for visit in visits}
    scores = {provider: 1 / len(providers) for provider in providers}
    for _ in range(20):
        dangling_mass = sum(
            score for provider, score in scores.items() if not out_degree[provider]
        )
        contribs = Counter()
        for src, dst in referrals:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            p: (0.15 + 0.85 * dangling_mass) / len(providers) + 0.85 * contribs[p]
            for p in providers
        }

    ranks = provider_referral_rank(spark, source).collect()
    assert {r.provider_id: r.score for r in ranks} == pytest.approx(scores, rel=1e-10)
    assert all(
        r[1:3] == (in_degree[r.provider_id], out_degree[r.provider_id]) for r in ranks
    )

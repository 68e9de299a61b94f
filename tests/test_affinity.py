from itertools import combinations

import pytest

from caisse.jobs import reference_sql, sales as sales_jobs
from caisse.jobs.purchases import landed_purchases
from tests.helpers import assert_same


@pytest.mark.parametrize("module,name", [(sales_jobs, "product_pair_affinity")])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, module, name, scale):
    base = request.getfixturevalue(scale)
    assert_same(getattr(module, name)(spark, base), reference_sql(name), base)


def _brute(spark, base, min_support):
    baskets = [sorted({line.produit_id for line in r.details})
               for r in landed_purchases(spark, base).select("details").collect()]
    n = len(baskets)
    counts = {}
    for items in baskets:
        for k in range(1, len(items) + 1):
            for s in combinations(items, k):
                counts[s] = counts.get(s, 0) + 1
    need = min_support * n
    return n, {s: c for s, c in counts.items() if c >= need}


def test_frequent_itemsets_and_rules_match_brute_force(spark, odd):
    n, frequent = _brute(spark, odd, 0.0002)
    got = {tuple(r.items): r.n_purchases for r in sales_jobs.frequent_itemsets(spark, odd).collect()}
    assert got == frequent
    rules = {(tuple(r.antecedent), r.consequent): r.confidence
             for r in sales_jobs.association_rules(spark, odd).collect()}
    want = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / frequent[x]
            if conf >= 0.1:
                want[(x, y)] = conf
    assert rules.keys() == want.keys()
    assert all(abs(rules[k] - want[k]) < 1e-9 for k in want)

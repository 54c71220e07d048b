import os

import pytest

from tessera.operators.components import clusters
from tessera.plans import entities, entities_sql

from sqlcheck import assert_same

CASES = [
    "customer_history_scd2",
    "vendor_history_scd2",
    "promotion_tier_lookup",
    "promotion_overlaps",
    "january_promotion_fanout",
    "calendar_fiscal_coverage",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf, name):
    got = getattr(entities, name)(spark, sf)
    assert_same(got, getattr(entities_sql, name.upper() + "_SQL"), sf)


def union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for rec, tok in links:
        find(rec)
        if tok:
            by_token.setdefault(tok, []).append(rec)
    for recs in by_token.values():
        for r in recs[1:]:
            a, b = find(recs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    # made-up links: a chain through two tokens, a hub token, an isolated record
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, "c"), (7, "z"), (8, None), (9, "")]
    df = spark.createDataFrame(links, "rec long, token string")
    got = {r["rec"]: (r["cluster_id"], r["cluster_size"]) for r in clusters(df, "rec", "token").collect()}
    assert got == union_find([(r, t) for r, t in links if t])


def test_long_chain_settles(spark):
    # made-up chain: record i shares token t_i with record i + 1, written in reverse order
    n = 300
    links = [(i, f"t{i}") for i in range(n)] + [(i + 1, f"t{i}") for i in range(n)]
    df = spark.createDataFrame(list(reversed(links)), "rec long, token string")
    got = {r["rec"]: (r["cluster_id"], r["cluster_size"]) for r in clusters(df, "rec", "token").collect()}
    assert got == {i: (0, n + 1) for i in range(n + 1)}


@pytest.mark.parametrize("name", ["customer_duplicate_clusters", "party_duplicate_clusters"])
def test_duplicate_clusters_on_odd_rows(spark, data_dir, name):
    import duckdb

    odd = os.path.join(data_dir, "odd")
    got = {r[0]: (r[1], r[2]) for r in getattr(entities, name)(spark, odd).collect()}
    con = duckdb.connect()
    ws = "'^[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+|[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+$'"
    if name == "customer_duplicate_clusters":
        rows = con.sql(
            f"SELECT CustomerId, lower(regexp_replace(Email, {ws}, '', 'g')), lower(regexp_replace(CustomerName, {ws}, '', 'g')),"
            f" regexp_replace(ZipCode, {ws}, '', 'g') FROM '{odd}/cust_table.parquet' WHERE CustomerId IS NOT NULL"
        ).fetchall()
        links = [(r[0], "e:" + r[1] if r[1] else None) for r in rows]
        links += [(r[0], "n:" + r[2] + "|" + r[3] if r[2] and r[3] else None) for r in rows]
    else:
        rows = con.sql(
            f"SELECT PartyId, lower(regexp_replace(PartyEmailId, {ws}, '', 'g')), regexp_replace(TaxId, {ws}, '', 'g')"
            f" FROM '{odd}/parties.parquet' WHERE PartyId IS NOT NULL"
        ).fetchall()
        links = [(r[0], "e:" + r[1] if r[1] else None) for r in rows] + [(r[0], "t:" + r[2] if r[2] else None) for r in rows]
    expected = union_find(links)
    assert expected, "the odd rows hold duplicates"
    assert got == expected
